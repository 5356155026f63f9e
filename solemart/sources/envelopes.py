"""Wrap records in JSON envelopes and parse them back from landing zone documents.

An envelope contains ``source``, ``search_term``, ``ingested_at``, ``record_count`` and
``records``. Envelopes written by this library also include ``feed_ids``, each record's id in its
raw feed, which is used to restore arrival order across all the envelopes of a run.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solemart.functions.columns import ColumnOrName, alias_columns, evaluate_once
from solemart.functions.dates import parse_iso_date, parse_iso_instant
from solemart.functions.documents import parse_json_object
from solemart.functions.numbers import parse_decimal, parse_integer
from solemart.functions.text import slugify
from solemart.market import (
    EXPORT_SOURCE,
    INTEREST_SOURCE,
    LISTING_SOURCE,
    POST_SOURCE,
    SOURCES,
)
from solemart.operators.frames import with_pushdown_barrier, observe_counts
from solemart.operators.ordering import with_running_sums
from solemart.operators.sizes import repartition_small_input
from solemart.schemas import DATE, INSTANT, INT, LANDED_RECORDS, PRICE, SIZE, TEXT
from solemart.sources.scratch import materialize, new_scratch_path
from solemart.sources.tables import KeyedTable

log = logging.getLogger(__name__)

# Sort key that restores arrival order within a single source.
ARRIVAL_COLUMNS = ("run", "feed_id", "file_name", "position")

IS_UNREADABLE = "unreadable_body IS NOT NULL"

# Per source: the sort columns, and the maximum number of values of the first sort column per
# envelope. A single response or pull contains up to about a hundred records.
_CHUNKING_BY_SOURCE = {
    EXPORT_SOURCE: (("row_id",), 2000),
    LISTING_SOURCE: (("response_id", "position"), 32),
    POST_SOURCE: (("result_id",), 2000),
    INTEREST_SOURCE: (("pull_id", "position"), 32),
}

_ENVELOPE_SCHEMA_TEMPLATE = """struct<
    search_term: string, ingested_at: string, record_count: bigint,
    records: array<{item}>, feed_ids: array<bigint>
>"""

# Applied in two steps because a single generated method is too large for the JVM to compile.
_NUMBER_PARSERS = {
    PRICE: partial(parse_decimal, kind=PRICE),
    SIZE: partial(parse_decimal, kind=SIZE),
    INT: parse_integer,
}
_TIME_PARSERS = {DATE: parse_iso_date, INSTANT: parse_iso_instant}

_FIELDS = {
    field.name: field.dataType for schema in LANDED_RECORDS.values() for field in schema
}
# When parsed as a string, a number with this many decimal places would first be rounded to a
# double, and an object or array would be returned as raw JSON.
_LONG_NUMBER = r"-?(?:0|[1-9][0-9]*+)\.[0-9]{8,}+(?:[eE][+-]?[0-9]++)?"
_NESTED = r"[\[{]"


def wrap_records(
    records: DataFrame,
    source: str,
    expected_terms: DataFrame,
    term: ColumnOrName = "search_term",
) -> DataFrame:
    """Group a source's records into envelopes, with one batch of envelopes per ``term``.

    Each envelope covers a bounded range of feed ids, so large batches are split across many
    envelopes. Each term in ``expected_terms`` that has no records gets one empty envelope.
    """
    sort_columns, ids_per_envelope = _CHUNKING_BY_SOURCE[source]
    id_column = sort_columns[0]
    entry = F.struct(
        *sort_columns, F.struct(*LANDED_RECORDS[source].names).alias("record")
    )
    envelopes = (
        records.groupBy(
            *alias_columns(batch=term, block=f"{id_column} div {ids_per_envelope}")
        )
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            "batch AS search_term",
            "entries.record AS records",
            f"entries.{id_column} AS feed_ids",
        )
    )
    present_terms = records.select(*alias_columns(search_term=term)).distinct()
    missing_terms = (
        expected_terms.select("search_term")
        .distinct()
        .join(present_terms, "search_term", "left_anti")
    )
    return envelopes.unionByName(
        missing_terms.withColumns({"records": F.array(), "feed_ids": F.array()})
    )


def parse_envelopes(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``envelope`` and its ``records``, both null for unrecognized or unreadable documents.

    Record ``fields`` are parsed as strings so that an invalid value does not affect other values.
    """
    record_schema = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    envelope = evaluate_once(
        F.when(F.isnotnull("source"), _sanitize_json_body(F.col("body"))),
        lambda body: parse_json_object(
            body, _ENVELOPE_SCHEMA_TEMPLATE.format(item=record_schema)
        ),
    )
    parsed_df = with_pushdown_barrier(
        repartition_small_input(documents, "body"), envelope=envelope
    )
    return parsed_df.select("*", "envelope.records")


def _sanitize_json_body(body: Column) -> Column:
    """Quote high-precision numbers in record fields, and rename nested fields to skip them."""
    field_pattern = rf'(?<!\\)"((?:{"|".join(_FIELDS)})"\s*+:\s*+)'
    quoted = F.regexp_replace(body, f"{field_pattern}({_LONG_NUMBER})", '"$1"$2"')
    sanitized = F.regexp_replace(quoted, f"{field_pattern}(?={_NESTED})", '"nested_$1')
    may_need_sanitizing = body.rlike(
        rf':\s*+(?:{_LONG_NUMBER}|{_NESTED}(?<!(?:records|_ids)": ?.))'
    )
    return F.when(may_need_sanitizing, sanitized).otherwise(body)


def scan_documents(documents: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return one row per record of the given sources, plus one per unreadable document.

    Record rows contain ``source``, the ``ARRIVAL_COLUMNS`` and the sources' typed fields. If a
    document is not a single complete JSON object, its raw text goes in ``unreadable_body`` instead.
    """
    field_types = {
        field.name: field.dataType
        for source in sources
        for field in LANDED_RECORDS[source]
    }
    fields = [
        f"record.{name}" if dtype == TEXT else name
        for name, dtype in field_types.items()
    ]
    df = (
        parse_envelopes(
            documents.filter(F.col("source").isin(*sources)), list(field_types)
        )
        .withColumn("unreadable_body", F.expr("IF(envelope IS NULL, body, NULL)"))
        .selectExpr("*", "posexplode_outer(records) AS (position, record)")
        .filter(f"position IS NOT NULL OR {IS_UNREADABLE}")
        .withColumn(
            "feed_id", F.expr("IF(run = 0, 0, get(envelope.feed_ids, position))")
        )
    )
    for parsers in (_NUMBER_PARSERS, _TIME_PARSERS):
        typed_columns = {
            name: parsers[dtype](f"record.{name}")
            for name, dtype in field_types.items()
            if dtype in parsers
        }
        df = with_pushdown_barrier(df, **typed_columns)
    return df.select("source", *ARRIVAL_COLUMNS, *fields, "unreadable_body")


def landed_records(documents: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return only the record rows from ``scan_documents``, without materializing them."""
    return _select_records(scan_documents(documents, sources))


def read_records(documents: DataFrame, unreadable_dir: str | None = None) -> DataFrame:
    """Eagerly parse the documents, report any unreadable ones, and return the records."""
    scanned_df, counts = observe_counts(
        scan_documents(documents), {"unreadable": IS_UNREADABLE}
    )
    scanned_df = materialize(scanned_df, "landed-records")
    unreadable_dir = unreadable_dir or new_scratch_path(
        documents.sparkSession, "unreadable-files"
    )
    report_unreadable(scanned_df, counts.get["unreadable"], unreadable_dir)
    return _select_records(scanned_df)


def unreadable_files(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of ``source`` and ``file_name`` written by ``report_unreadable``."""
    schema = StructType().add("source", TEXT).add("file_name", TEXT)
    return KeyedTable(spark, location, ["file_name"], schema)


def report_unreadable(scanned_df: DataFrame, count: int, location: str) -> None:
    """Upsert the file names of unreadable documents, and log their count and the table location."""
    if count:
        unreadable_df = (
            scanned_df.filter(IS_UNREADABLE).select("source", "file_name").distinct()
        )
        unreadable_files(scanned_df.sparkSession, location).upsert(unreadable_df)
        log.warning("Unreadable landed files: %d, listed in %s", count, location)


def batch_records(documents: DataFrame, source: str) -> DataFrame:
    """Return the records of a source batched by term, with a zero-based ``position`` per batch."""
    records = landed_records(documents, [source]).withColumn("one", F.lit(1))
    numbered_df = with_running_sums(
        records, ["run", "search_term"], ARRIVAL_COLUMNS, number="one"
    )
    other_columns = (
        name for name in LANDED_RECORDS[source].names if name != "search_term"
    )
    return numbered_df.selectExpr(
        "search_term", "number - 1 AS position", *other_columns
    )


def summarize_batches(documents: DataFrame) -> DataFrame:
    """Return the record count and date range of each landed batch, across all its envelopes."""
    aggregations = {
        "record_count": "count(position)",
        "first_date": "min(day)",
        "last_date": "max(day)",
    }
    batch_columns = alias_columns(
        slug=slugify("search_term"), ingested_at=parse_iso_instant("ingested_at")
    )
    return (
        parse_envelopes(documents, ["sold_date", "point_date"])
        .filter("envelope IS NOT NULL")
        .selectExpr("*", "posexplode_outer(records) AS (position, record)")
        .withColumn(
            "day", parse_iso_date("coalesce(record.sold_date, record.point_date)")
        )
        .groupBy("source", "envelope.search_term", "envelope.ingested_at")
        .agg(*alias_columns(**aggregations))
        .select("source", "search_term", *batch_columns, *aggregations)
    )


def _select_records(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.filter("position IS NOT NULL").drop("unreadable_body")
