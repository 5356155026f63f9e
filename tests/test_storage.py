"""Tests for table storage, recovery from interrupted writes, and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from solemart.sources.parted_table import PartitionedTable
from solemart.sources.scratch import new_scratch_path, scratch_root
from solemart.sources.tables import KeyedTable, Table
from tests.support import make_df, texts


def rows(spark, *values):
    return make_df(spark, "key int, value string", values)


def test_table_can_be_replaced_by_query_on_itself(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(rows(spark, (1, "a")))
    table.append(rows(spark, (2, "b")))
    before_df = table.read()
    table.replace(before_df.withColumn("value", F.upper("value")))
    assert texts(table.read()) == [(1, "A"), (2, "B")]
    assert texts(before_df) == [(1, "a"), (2, "b")]
    assert [Path(path).name for path in table.superseded_paths()] == [
        "000001-added",
        "000002-added",
    ]


def test_uncommitted_write_is_ignored_and_does_not_block_next_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "a")))
    # Simulate the partial output of a job killed mid-write.
    (tmp_path / "000002-full").mkdir()
    (tmp_path / "000002-full" / "part-0.parquet").write_text("half a file")
    assert texts(table.read()) == [(1, "a")]
    table.append(rows(spark, (2, "b")))
    assert texts(table.read()) == [(1, "a"), (2, "b")]


def test_shallow_clone_shares_files_but_isolates_writes(spark, tmp_path):
    original, clone = (
        Table(spark, str(tmp_path / name)) for name in ("original", "copy")
    )
    original.replace(rows(spark, (1, "a")))
    clone.start_from(original.current_paths())
    clone.append(rows(spark, (2, "b")))
    original.append(rows(spark, (3, "c")))
    assert texts(clone.read(), "key") == [(1,), (2,)]
    assert texts(original.read(), "key") == [(1,), (3,)]
    with pytest.raises(FileExistsError):
        clone.start_from(original.current_paths())


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), rows(spark).schema).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upserts_replace_all_rows_for_key_and_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_updates=3)
    table.upsert(rows(spark, (1, "a"), (1, "b"), (2, "a"), (3, "a")))
    table.upsert(rows(spark, (1, "c"), (2, "c")))
    expected = [(1, "c"), (2, "d"), (2, "e"), (3, "a")]
    for _ in range(3):
        table.upsert(rows(spark, (2, "d"), (2, "e")))
        assert texts(table.read()) == expected
    assert len(table.current_paths()) == 2


def test_partitioned_table_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), ["key"], rows(spark).schema, F.expr("key div 10"), 2
    )
    table.upsert(rows(spark, (1, "a"), (11, "a"), (12, "a")))
    unaffected_files = table.read({0}).inputFiles()
    for value in "bcd":
        table.upsert(rows(spark, (11, value)))
    # Simulate the last write being interrupted before its manifest was written.
    max(tmp_path.glob("*/_manifest")).unlink()

    assert texts(table.read()) == [(1, "a"), (11, "d"), (12, "a")]
    assert table.read({0}).inputFiles() == unaffected_files
    affected_files = table.read(table.parts_of(rows(spark, (19, "")))).inputFiles()
    assert {Path(file).parents[1].name for file in affected_files} == {
        "000004-merged",
        "000005-added",
    }


def test_monthly_table_appends_to_partitions_and_prunes_by_date_range(spark, tmp_path):
    def make_dates_df(*values):
        return make_df(spark, "day date", [(value,) for value in values])

    table = Table(spark, str(tmp_path), day=F.col("day"))
    assert (
        table.replace(make_dates_df(), monthly=True).isEmpty()
        and table.read().isEmpty()
    )
    table.replace(
        make_dates_df("2024-01-31", "2024-02-01", "2024-02-02", "2024-04-01"),
        monthly=True,
    )
    table.append(make_dates_df("2024-02-29", "2024-03-31"))
    assert (table.read().columns, table.read().count()) == (["day"], 6)

    # Corrupt the April partition so the read fails unless it is pruned.
    for file in tmp_path.glob("*/month=2024-04-01/part-*"):
        file.write_text("not Parquet")
    date_range_df = table.read_between(date(2024, 2, 2), date(2024, 3, 30))
    assert texts(date_range_df) == [("2024-02-02",), ("2024-02-29",)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
