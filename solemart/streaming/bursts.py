"""Streaming detection of bursts of forum posts about a shoe."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.sources.parted_table import PartitionedTable, hash_partition
from solemart.streaming.job import NUM_HASH_PARTITIONS, RunningTotalsJob

_MICROS_PER_HOUR = 3_600_000_000


class PostBurstsJob(RunningTotalsJob):
    """Sessionize posts into bursts of at least ``min_posts`` with no gap over ``gap_hours``.

    Posts are pre-aggregated into tumbling windows of ``gap_hours``. A session cannot split within
    a window, so sessions are built by merging windows, of which a shoe has only a few per day at
    any volume. Each batch replaces the affected shoes' bursts, so a late post can merge sessions.
    """

    def __init__(
        self,
        posts: DataFrame,
        folder: str,
        gap_hours: int = 6,
        min_posts: int = 3,
        num_partitions: int = NUM_HASH_PARTITIONS,
    ):
        self.gap_micros = gap_hours * _MICROS_PER_HOUR
        self.min_posts = min_posts
        created_micros = F.unix_micros("created_utc")
        window_start = created_micros - F.pmod(created_micros, F.lit(self.gap_micros))
        window_totals_df = posts.groupBy("shoe_key", window_start.alias("slot")).agg(
            *alias_columns(
                first_post="min(created_utc)",
                last_post="max(created_utc)",
                posts="count(*)",
                score="sum(score)",
                comments="sum(num_comments)",
            )
        )
        partition_expr = hash_partition("shoe_key", num_partitions)
        super().__init__(window_totals_df, ["shoe_key", "slot"], folder, partition_expr)
        schema = self._chain(self.totals.read()).schema
        self.bursts = PartitionedTable(
            self.spark, f"{folder}/bursts", ["shoe_key"], schema, partition_expr
        )

    def after_batch(self, updates_df: DataFrame) -> None:
        affected_shoes_df = updates_df.select("shoe_key").distinct()
        window_totals_df = self.totals.read(self.totals.parts_of(updates_df))
        self.bursts.upsert(
            self._chain(
                window_totals_df.join(affected_shoes_df, "shoe_key", "left_semi")
            )
        )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _chain(self, window_totals_df: DataFrame) -> DataFrame:
        shoe_window = Window.partitionBy("shoe_key").orderBy("slot")
        idle_micros = F.unix_micros("first_post") - F.unix_micros(
            F.lag("last_post").over(shoe_window)
        )
        return (
            window_totals_df.withColumn("after_pause", idle_micros > self.gap_micros)
            .withColumn("run", F.count_if("after_pause").over(shoe_window))
            .groupBy("shoe_key", "run")
            .agg(
                *alias_columns(
                    burst_start="min(first_post)",
                    burst_end="max(last_post)",
                    post_count="sum(posts)",
                    total_score="sum(score)",
                    total_comments="sum(comments)",
                )
            )
            .filter(F.col("post_count") >= self.min_posts)
            .drop("run")
        )
