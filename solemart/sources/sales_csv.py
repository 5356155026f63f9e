"""Read sales export CSV files of any size in parallel, including multiline values.

Spark's multiline CSV reader uses one task per file, normalizes line endings inside quotes, and
applies the first file's header to all files. This module reads the files as plain text splits
instead. For each line it computes the ending quote state for both possible starting states. Each
split then derives its starting state and record offset from one summary row per preceding split.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.csv_text import csv_cells, ends_in_quotes, is_empty_line
from solemart.functions.text import WHITE_SPACE, decode_uri_path
from solemart.operators.frames import with_pushdown_barrier
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import broadcast_if_small
from solemart.schemas import EXPORT_COLUMNS
from solemart.sources.scratch import materialize

_SPLIT_KEY = ["file", "piece"]


def read_sales_csv(
    spark: SparkSession,
    path: str,
    *,
    limit: int | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Read a CSV file, folder or glob as ``row_index`` and the export's eight string columns.

    Each file's header is trimmed, lowercased and matched by name, so files may have reordered,
    extra or missing columns. Lines end in LF or CRLF, and empty lines are skipped. ``row_index``
    numbers data rows from 0 in file name order, and ``limit`` caps the number of raw rows.
    The result is backed by intermediate files, which are written under ``scratch`` if given.
    """
    lines = materialize(_scan_lines(spark, path), "csv-lines", scratch)
    splits = materialize(_summarize_splits(lines), "csv-pieces", scratch)
    records = materialize(_assemble_records(lines, splits), "csv-records", scratch)

    normalized_header = F.transform(
        "cells", lambda cell: F.lower(F.btrim(cell, F.lit(WHITE_SPACE)))
    )
    positions = {
        name: F.array_position(normalized_header, name.replace("_", " "))
        for name in EXPORT_COLUMNS
    }
    headers = records.filter("is_header").select("file", *alias_columns(**positions))
    headers = materialize(headers, "csv-headers", scratch)

    value_exprs = {
        name: f"nullif(get(cells, int({name}) - 1), '')" for name in EXPORT_COLUMNS
    }
    df = join_lookup(
        records.filter("NOT is_header"), headers, ["file"], spread_by=["row_index"]
    )
    df = df.select("row_index", *alias_columns(**value_exprs))
    return df if limit is None else df.filter(F.col("row_index") < limit)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line and compute whether it ends inside quotes for both starting states."""
    return spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            file="_metadata.file_path",
            piece="_metadata.file_block_start",
            line="monotonically_increasing_id()",
            text="value",
            is_empty=is_empty_line(F.col("value")),
            from_outside=ends_in_quotes(F.col("value"), False),
            from_inside=ends_in_quotes(F.col("value"), True),
        )
    )


def _with_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether each row starts inside quotes, for both initial states of the window partition.

    Each row is a transition that preserves, toggles or resets the quote state. A row's starting
    state is the value set by the last reset, inverted once for each toggle since.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.expr("count_if(from_outside AND NOT from_inside)").over(
        preceding_window
    )
    last_reset = F.expr(
        "last(IF(from_outside = from_inside, from_outside <> flipped, NULL), true)"
    )
    return (
        transitions.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("settled", last_reset.over(preceding_window))
        .withColumn("open_if_outside", F.expr("coalesce(settled, false) <> flipped"))
        .withColumn("open_if_inside", F.expr("coalesce(settled, true) <> flipped"))
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split with its starting quote state and its record and row offsets."""
    aggregations = {}
    for state in ("outside", "inside"):
        aggregations[f"from_{state}"] = (
            f"max_by(IF(open_if_{state}, from_inside, from_outside), line)"
        )
        aggregations[f"records_if_{state}"] = (
            f"count_if(NOT (open_if_{state} OR is_empty))"
        )
    splits = (
        _with_quote_states(lines, _split_window())
        .groupBy(*_SPLIT_KEY)
        .agg(*alias_columns(**aggregations))
    )

    file_window = Window.partitionBy("file").orderBy("piece")
    # An unpartitioned window is safe here: it has one row per split, which Spark already lists.
    global_window = Window.orderBy(decode_uri_path("file"), "piece")
    return (
        _with_quote_states(splits, file_window)
        .withColumn(
            "records",
            F.expr("IF(open_if_outside, records_if_inside, records_if_outside)"),
        )
        .withColumn(
            "records_before", F.sum("records").over(file_window) - F.col("records")
        )
        .withColumn("rows", F.expr("records - int(records > 0 AND records_before = 0)"))
        .select(
            *_SPLIT_KEY,
            F.col("open_if_outside").alias("starts_open"),
            "records_before",
            (F.sum("rows").over(global_window) - F.sum("rows").over(file_window)).alias(
                "rows_before_file"
            ),
        )
    )


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Parse each record into ``cells``. Only multiline records are shuffled for reassembly."""
    running_window = _split_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_record_count = F.expr("count_if(NOT continues)").over(running_window)
    numbered_df = (
        _with_quote_states(lines, _split_window())
        .join(broadcast_if_small(splits), _SPLIT_KEY)
        .withColumn(
            "continues", F.expr("IF(starts_open, open_if_inside, open_if_outside)")
        )
        .filter("continues OR NOT is_empty")
        .withColumn("record", F.col("records_before") + running_record_count)
    )
    record_key = ["file", "rows_before_file", "record"]
    single_line_df = numbered_df.filter("NOT (continues OR from_outside)").select(
        *record_key, "text"
    )
    multiline_df = (
        numbered_df.filter("continues OR from_outside")
        .groupBy(*record_key)
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(piece, line, text))).text, '\n')"
            )
        )
    )
    return with_pushdown_barrier(
        single_line_df.union(multiline_df), cells=csv_cells(F.col("text"))
    ).selectExpr(
        "file",
        "record = 1 AS is_header",
        "rows_before_file + record - 2 AS row_index",
        "cells",
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEY).orderBy("line")
