"""Parse search interest data from stored exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.csv_text import csv_cells, csv_records
from solemart.functions.dates import parse_iso_date
from solemart.functions.numbers import parse_integer
from solemart.market import HOME_GEO
from solemart.operators.frames import with_pushdown_barrier

SKIP_REASONS = ("bad_export", "partial", "bad_line")

_BYTE_ORDER_MARK = chr(0xFEFF)


def get_complete_points(pulls: DataFrame) -> DataFrame:
    """Return one row per data point that has a date and a value and covers a complete period.

    Pulls are deduplicated by ``pull_id``. ``position`` is the point's index within its pull.
    Duplicate dates within or across pulls are preserved.
    """
    return (
        pulls.dropDuplicates(["pull_id"])
        .select("*", F.posexplode("points").alias("position", "point"))
        .filter("""point.point_date IS NOT NULL AND point.interest IS NOT NULL
               AND point.is_partial IS NOT TRUE""")
        .select(
            "pull_id",
            "position",
            "search_term",
            "point.point_date",
            "point.interest",
            F.coalesce("geo", F.lit(HOME_GEO)).alias("geo"),
            "fetched_at",
        )
    )


def parse_wide_exports(exports: DataFrame) -> DataFrame:
    """Parse each CSV ``body`` into one typed row per line, with a null ``position`` for headers.

    Each export has its own header: "date", the search term, and optionally "isPartial".
    ``skip_reason`` is null for valid points and headers. Exports are deduplicated by ``pull_id``.
    """
    records = csv_records(F.regexp_replace("body", f"^{_BYTE_ORDER_MARK}", ""))
    deduplicated_df = exports.dropDuplicates(["pull_id"])
    parsed_df = with_pushdown_barrier(
        deduplicated_df, lines=F.transform(records, csv_cells)
    ).selectExpr(
        "pull_id",
        "geo",
        "get(lines, 0) AS header",
        "posexplode_outer(lines) AS (line, cells)",
    )

    def get_cell_expr(column: str, index: int) -> str:
        return f"trim(get({column}, {index}))"

    typed_df = with_pushdown_barrier(
        parsed_df,
        search_term=f"IF(lower({get_cell_expr('header', 0)}) = 'date', get(header, 1), NULL)",
        point_date=parse_iso_date(get_cell_expr("cells", 0)),
        interest=parse_integer(get_cell_expr("cells", 1)),
    )
    return typed_df.selectExpr(
        "pull_id",
        "nullif(line - 1, -1) AS position",
        "search_term",
        "point_date",
        "interest",
        f"coalesce(geo, '{HOME_GEO}') AS geo",
        f"""CASE WHEN search_term IS NULL THEN 'bad_export'
                 WHEN line = 0 THEN NULL
                 WHEN lower({get_cell_expr("header", 2)}) = 'ispartial'
                  AND lower({get_cell_expr("cells", 2)}) IN ('true', '1') THEN 'partial'
                 WHEN point_date IS NULL OR interest IS NULL THEN 'bad_line'
            END AS skip_reason""",
    ).filter("search_term IS NOT NULL OR position IS NULL")
