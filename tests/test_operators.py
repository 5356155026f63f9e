"""Test the generic operators against their plain Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from solemart.operators.components import connected_components
from solemart.operators.dedup import prefilter_for_join, find_new_rows
from solemart.operators.frames import run_concurrently
from solemart.operators.joins import find_hot_keys, join_lookup
from solemart.operators.ordering import (
    number_rows,
    rank_rows,
    with_id_rank,
    with_previous_value,
    with_running_sums,
)
from solemart.operators.quantiles import (
    discrete_quantile,
    median,
    quantile,
    cumulative_value_counts,
)
from solemart.operators.sizes import fits_broadcast, input_bytes
from solemart.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, settings, texts


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: half of the rows have key 0, a quarter a null key, and the rest rare keys."""
    df = spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 97 + 1 END AS key",
        "nullif(pmod(hash(id), 9), 8) AS value",
    )
    return materialize(df, "skewed")


def test_find_hot_keys_returns_keys_exceeding_partition_size(skewed, cluster_like):
    assert texts(find_hot_keys(skewed, ["key"]), "key") == [(None,), (0,)]
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, cluster_like, how):
    lookup = spark.range(0, 200, 2).selectExpr("id AS key", "id * 10 AS found")
    salted = join_lookup(skewed, lookup, ["key"], how, spread_by=["id"])
    assert_same_rows(salted, skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, cluster_like):
    lookup = spark.range(200).selectExpr("id AS key")
    joined = join_lookup(skewed, lookup, ["key"], "left", spread_by=["id"])
    partition_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4000 / 4


def test_fits_broadcast_respects_session_threshold(spark, skewed):
    size_bytes = input_bytes(skewed)
    for threshold, expected in (
        (size_bytes, True),
        (size_bytes - 1, False),
        (-1, False),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            assert fits_broadcast(skewed.groupBy("key").count()) is expected


def test_small_batch_is_deduplicated_against_large_table(spark, skewed):
    batch = make_df(spark, "id bigint, arrival int", [(5, 1), (9000, 3), (9000, 2)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert fits_broadcast(batch) and not fits_broadcast(skewed)
        assert texts(find_new_rows(batch, skewed, ["id"], ["arrival"])) == [(9000, 2)]


def test_rows_are_numbered_across_partitions(skewed, cluster_like):
    order_by = [F.desc_nulls_first("value"), "id"]
    numbered = number_rows(skewed, order_by)
    assert numbered.rdd.getNumPartitions() > 1
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    assert_same_rows(numbered, skewed.select(position.alias("position"), "*"))


def test_dense_sparse_and_negative_ids_are_ranked(skewed, cluster_like):
    df = skewed.selectExpr("(id - 1000) * abs(id - 1000) AS id")
    rank = F.row_number().over(Window.orderBy("id")).cast("long") - 1
    assert_same_rows(with_id_rank(df, "id", "rank"), df.withColumn("rank", rank))


def test_tied_rows_share_a_rank(skewed, cluster_like):
    df = skewed.dropna(subset="value")
    rank = F.rank().over(Window.orderBy(F.desc("value"))).cast("long")
    assert_same_rows(
        rank_rows(df, "value", "rank", ["id"]), df.withColumn("rank", rank)
    )


def test_previous_values_cross_partition_boundaries(skewed, cluster_like):
    previous = F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    actual = with_previous_value(skewed, ["key"], ["id"], "value", "previous")
    assert_same_rows(actual, skewed.withColumn("previous", previous))


def test_running_sums_cross_partition_boundaries(skewed, cluster_like):
    df = skewed.dropna()
    expected = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    actual = with_running_sums(df, ["key"], ["id"], total="value")
    assert_same_rows(actual.select(*expected.columns), expected)


def test_quantiles_from_counts_match_builtin_percentiles(skewed):
    from_counts = (
        cumulative_value_counts(skewed, ["key"], "value")
        .groupBy("key")
        .agg(
            quantile("value", 25).cast("double").alias("low"),
            median("value").cast("double").alias("middle"),
            discrete_quantile("value", 90).cast("double").alias("high"),
        )
    )
    from_rows = skewed.groupBy("key").agg(
        F.expr("percentile(value, 0.25) AS low"),
        F.expr("median(value) AS middle"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY value) AS high"),
    )
    assert_same_rows(from_counts, from_rows)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        *[(301, 302), (302, 303), (303, 301), (302, 301), (400, 400), (401, None)],
    ]
    actual = dict(connected_components(make_df(spark, "a int, b int", edges)).collect())
    components = {0: range(1, 150), 200: range(201, 300), 301: (302, 303)}
    assert actual == {
        node: min_node for min_node, nodes in components.items() for node in nodes
    }


def test_run_concurrently_raises_after_all_actions_finish(spark):
    completed = []
    actions = {
        "fails": lambda: 1 / 0,
        "works": lambda: completed.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions)
    assert completed == [3]


def test_large_batch_prefilters_larger_table_without_shuffling_it(
    spark, cluster_like, capsys
):
    incoming = spark.range(0, 50_000, 100).selectExpr("int(id) AS id")
    prefiltered = prefilter_for_join(spark.range(100_000), incoming, ["id"])
    assert set(incoming.collect()) <= set(prefiltered.collect())
    assert prefiltered.count() < 520
    prefiltered.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
