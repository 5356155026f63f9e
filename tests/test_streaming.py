"""Tests that streaming jobs match batch results regardless of arrival order, restarts and replays."""

import os
import random
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from solemart.definitions import get_definition
from solemart.market import TRIAL_RUN_TIME
from solemart.operators.frames import run_concurrently
from solemart.plans.ingest import ingest_post_results
from solemart.sources.dataset import SCHEMAS, table_path
from solemart.sources.landing import LandingZone, expand_run_markers
from solemart.sources.tables import KeyedTable
from solemart.streaming import queries
from solemart.streaming.bursts import PostBurstsJob
from solemart.streaming.feeds import LandingLoadJob, WatchlistJob
from solemart.streaming.job import stream_table
from solemart.warehouse.store import create_scratch_warehouse
from tests import golden
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    envelope,
    make_df,
    open_dataset,
    run_sql,
    texts,
)

STREAMED_TABLES = {
    "stream_watchlist": ["sales_export"],
    "stream_listing_dedup": ["listing_responses"],
    "stream_rolling_premium": ["fact_sales"],
    "stream_shoe_performance": ["fact_sales"],
    "stream_post_bursts": ["fact_social_posts"],
    "stream_sales_with_interest": ["fact_sales", "fact_search_interest"],
}
NUM_BATCHES = 3


def write_input_batch(input_dir, table_name, rows):
    table_dir = Path(table_path(input_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / f"{file_index}.parquet")
    # Backdate each file a year earlier than the previous one to simulate a restore from backup.
    mtime = time.time() - file_index * 365 * 86_400
    os.utime(table_dir / f"{file_index}.parquet", (mtime, mtime))


def drop_last_commit(job_dir):
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = Path(job_dir, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def streamed(spark, awkward_dir, tmp_path_factory):
    """Return each job's result after out-of-order batches, with restarts and one batch replay."""
    root = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        input_dir = str(root / name / "inbox")
        job_dir = str(root / name / "job")
        for table in ("dim_shoes", "dim_drops"):
            write_input_batch(
                input_dir, table, pq.read_table(table_path(awkward_dir, table))
            )
        for batch_index in range(NUM_BATCHES):
            for table in STREAMED_TABLES[name]:
                rows = pq.read_table(table_path(awkward_dir, table))
                shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
                write_input_batch(
                    input_dir,
                    table,
                    rows.take(shuffled_indices[batch_index::NUM_BATCHES]),
                )
            if batch_index == NUM_BATCHES - 1:
                drop_last_commit(job_dir)
            result_df = getattr(queries, name)(spark, input_dir, job_dir)
        return result_df.toArrow()

    return run_concurrently(
        spark, {name: partial(run_stream, name) for name in STREAMED_TABLES}
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result(streamed, awkward_dir, name):
    with open_dataset(awkward_dir) as conn:
        expected = run_sql(conn, get_definition(name))
    assert len(expected)
    assert_same_rows(streamed[name], expected)


def test_late_post_merges_two_bursts(spark, tmp_path):
    def process_posts(*times):
        posts = [
            {"shoe_key": 1, "score": 1, "created_utc": f"2024-01-01T{time}"}
            for time in times
        ]
        write_input_batch(
            tmp_path,
            "fact_social_posts",
            make_arrow_table(SCHEMAS["fact_social_posts"], posts),
        )
        job = PostBurstsJob(
            stream_table(spark, tmp_path, "fact_social_posts"), str(tmp_path / "job")
        )
        return texts(job.catch_up().result(), "post_count")

    assert process_posts("00:00", "01:00", "01:00", "13:00", "14:00", "15:00") == [
        (3,),
        (3,),
    ]
    assert process_posts("07:00", "21:00:00.000001") == [(7,)]


def test_late_sale_updates_only_affected_rolling_windows(spark, tmp_path):
    def process_sales(*sales):
        write_input_batch(
            tmp_path, "fact_sales", make_arrow_table(SCHEMAS["fact_sales"], sales)
        )
        result_df = queries.stream_rolling_premium(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        return [count for _, count in texts(result_df, "sold_date", "sales_7d")]

    for name in ("dim_shoes", "dim_drops"):
        write_input_batch(
            tmp_path, name, make_arrow_table(SCHEMAS[name], golden.TABLES[name])
        )
    on_time_sales = [
        golden.make_sale(day, 1, f"2020-01-{day}", 100) for day in (10, 11, 23, 24)
    ]
    assert process_sales(*on_time_sales) == [1, 2, 1, 2]
    assert process_sales(golden.make_sale(17, 1, "2020-01-17", 100)) == [1, 2, 2, 2, 2]


def test_watchlist_is_published_and_invalid_rows_are_counted(spark, tmp_path):
    valid_fields = {"order_date": "1/1/24", "sale_price": "1"}
    rows = [
        {"row_id": row_id, "sneaker_name": name, **valid_fields}
        for row_id, name in enumerate("AB-B-")
    ]
    write_input_batch(
        tmp_path, "sales_export", make_arrow_table(SCHEMAS["sales_export"], rows)
    )
    job = WatchlistJob(
        stream_table(spark, tmp_path, "sales_export"), str(tmp_path / "job"), size=1
    )
    job.catch_up()
    assert texts(job.published.read()) == [(1, "B", 2)]
    assert job.skipped_rows() == 2


def test_skewed_join_key_is_spread_across_state_partitions(spark, tmp_path):
    sales = [golden.make_sale(key, 1, "2020-01-01", 100) for key in range(200)]
    tables = {
        "fact_sales": sales,
        "fact_search_interest": [(1, 1, "2020-01-01", 7, "US", None)],
    }
    for name, rows in tables.items():
        write_input_batch(tmp_path, name, make_arrow_table(SCHEMAS[name], rows))
    joined_df = queries.stream_sales_with_interest(
        spark, str(tmp_path), str(tmp_path / "job")
    )
    rows_per_file = [
        count for _, count in joined_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 200 and max(rows_per_file) <= 100


def test_run_is_streamed_only_after_success_marker(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    streamed_rows = []

    def process_available():
        writer = landing.stream({}).writeStream.option(
            "checkpointLocation", str(tmp_path / "job")
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: streamed_rows.extend(
                expand_run_markers(batch_df).collect()
            )
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return streamed_rows

    # Simulate a run that is still in progress.
    run_dir = Path(landing.folder, "_runs", "ebay", "000001-20250101T000000Z")
    run_dir.mkdir(parents=True)
    (run_dir / "part-0.json").write_text("{}")
    assert process_available() == landing.documents().collect() == []
    (run_dir / "_SUCCESS").touch()
    assert process_available() == landing.documents().collect() != []


def test_landing_files_and_runs_are_loaded_incrementally(spark, golden_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, golden_dir)
    job_dir = str(tmp_path / "job")
    landing = LandingZone(spark, str(tmp_path / "landing"))

    def process_available():
        return LandingLoadJob(landing.stream({}), warehouse, job_dir).catch_up()

    process_available()
    # Synthetic files: one with a valid and an out-of-range point, and one that is truncated.
    point = {"search_term": "Zeta", "point_date": "2024-01-01", "geo": "US"}
    trends_json = envelope(
        "trends", [point | {"interest": 101}, point | {"interest": 3}]
    )
    Path(landing.folder, "trends_a.json").write_text(trends_json)
    Path(landing.folder, "ebay_cut.json").write_text("{")
    process_available()
    drop_last_commit(job_dir)
    post_result = (1, "Zeta", "sneakers", "2024-10-01", "p", "title", 1, 1, 0.0)
    ingest_post_results(
        landing, make_df(spark, "post_results", [post_result]), run_time=TRIAL_RUN_TIME
    )
    job = process_available()

    assert texts(warehouse.read("fact_search_interest"), "interest") == [(3,)]
    assert texts(warehouse.read("fact_social_posts"), "source_post_id") == [("p",)]
    assert warehouse.read("dim_shoes").count() == 6
    quarantined_df = KeyedTable(spark, job.quarantine_dir, ["file_name"]).read()
    assert texts(quarantined_df, "broken_rules") == [
        ("bad_interest",),
        ("unreadable_file",),
    ]
