"""Streaming jobs that consume sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from solemart.functions.columns import alias_columns
from solemart.functions.figures import mean, volatility
from solemart.marts.trajectory import (
    ROLLING_DAYS,
    aggregate_daily_totals,
    compute_rolling_metrics,
)
from solemart.operators.dedup import prefilter_for_join, find_new_rows
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import estimate_task_count
from solemart.schemas import FRACTION
from solemart.sources.parted_table import PartitionedTable
from solemart.sources.scratch import staged
from solemart.sources.tables import Table
from solemart.streaming.job import RunningTotalsJob, StreamJob

_SHOE_DAY_KEY = ("shoe_key", "sold_date")
_SALE_COLUMNS = ("sale_key", *_SHOE_DAY_KEY, "sold_price")
_INTEREST_COLUMNS = (*_SHOE_DAY_KEY, "interest")

# Compact a table once it exceeds this many folders, to keep file listing cheap.
_MAX_FOLDERS = 64


class ShoePerformanceJob(RunningTotalsJob):
    """Maintain each shoe's premium metrics and last price from a stream of enriched sales."""

    def __init__(self, enriched_df: DataFrame, folder: str):
        last_sale = F.max(F.struct("sold_date", "sale_key", "sold_price"))
        metrics_df = enriched_df.groupBy("shoe_key", "search_term").agg(
            *alias_columns(
                sales_count="count(*)",
                avg_pct_premium=mean("pct_premium").cast(FRACTION),
                peak_pct_premium="max(pct_premium)",
                premium_volatility=volatility("pct_premium"),
                last_sold_date=last_sale["sold_date"],
                last_sold_price=last_sale["sold_price"],
            )
        )
        super().__init__(metrics_df, ["shoe_key"], folder)


class RollingPremiumJob(RunningTotalsJob):
    """Maintain each shoe's daily and rolling seven-day premium from a stream of enriched sales.

    A late sale changes its own day's total and the rolling metrics of the next six days. Each
    batch recomputes and rewrites only the affected date range per shoe, and reads only the
    monthly partitions needed for those ranges.
    """

    def __init__(self, enriched_df: DataFrame, folder: str):
        key = ["shoe_key", "sold_date"]
        partition_expr = F.expr("year(sold_date) * 100 + month(sold_date)")
        super().__init__(
            aggregate_daily_totals(enriched_df), key, folder, partition_expr
        )
        schema = compute_rolling_metrics(self.totals.read()).schema
        self.figures = PartitionedTable(
            self.spark, f"{folder}/figures", key, schema, partition_expr
        )

    def after_batch(self, updates_df: DataFrame) -> None:
        lookback_days = ROLLING_DAYS - 1
        stale_ranges_df = updates_df.groupBy("shoe_key").agg(
            F.expr("min(sold_date) AS first_stale"),
            F.expr(f"max(sold_date) + {lookback_days} AS last_stale"),
        )
        months_sql = f"sequence(trunc(first_stale - {lookback_days}, 'month'), last_stale, INTERVAL 1 MONTH)"
        partitions = self.totals.parts_of(
            stale_ranges_df.selectExpr(f"explode({months_sql}) AS sold_date")
        )
        daily_totals_df = (
            self.totals.read(partitions)
            .join(stale_ranges_df, "shoe_key")
            .filter(f"sold_date BETWEEN first_stale - {lookback_days} AND last_stale")
        )
        recomputed_df = compute_rolling_metrics(daily_totals_df).filter(
            "sold_date >= first_stale"
        )
        self.figures.upsert(recomputed_df.drop("first_stale", "last_stale"))

    def result(self) -> DataFrame:
        return self.figures.read()


class SalesInterestJoinJob(StreamJob):
    """Join sales to search interest by shoe and date, appending each match once both sides arrive.

    ``interest`` must cover a single region. Only the first data point per shoe and date is used,
    so a redelivered point does not produce duplicate matches.

    Neither side expires, so interest (``points``) and unmatched sales (``waiting``) are stored in
    tables and joined per batch instead of using the state store. A batch reads only its own date
    range. A live batch is mostly one day, so even a small one is split into ``num_partitions``.
    """

    def __init__(
        self,
        sales: DataFrame,
        interest: DataFrame,
        folder: str,
        num_partitions: int = 8,
    ):
        sales = sales.selectExpr(*_SALE_COLUMNS, "true AS is_sale")
        points_df = interest.selectExpr(
            "shoe_key", "point_date AS sold_date", "interest", "false AS is_sale"
        )
        super().__init__(
            union_all([sales, points_df]).dropna(subset=list(_SHOE_DAY_KEY)), folder
        )
        self.ways = num_partitions
        self.output_dir = f"{folder}/matched"

        def build_table(location: str, *columns: str) -> Table:
            schema = self.stream.select(*columns).schema.add("batch", "long")
            return Table(self.spark, location, schema)

        self.points = build_table(f"{folder}/points", *_INTEREST_COLUMNS)
        self.waiting = build_table(f"{folder}/waiting", *_SALE_COLUMNS)
        self.matched = build_table(self.output_dir, *_SALE_COLUMNS, "interest")

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        """Return the joined rows from all completed batches."""
        return self.matched.read().select(*_SALE_COLUMNS, "interest")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join one batch. Pending sales match only in the batch that first stores their point."""
        with staged(
            batch_df.withColumn("arrival", F.monotonically_increasing_id())
        ) as staged_df:
            sales_df = staged_df.filter("is_sale").select(*_SALE_COLUMNS)
            points_df = staged_df.filter("NOT is_sale")
            deduped_df = find_new_rows(
                points_df,
                _read_matching_date_range(self.points, points_df),
                _SHOE_DAY_KEY,
                ["arrival"],
            )
            new_points_df = _append_idempotent(self.points, deduped_df, batch_id)
            pending_df = (
                _read_matching_date_range(self.waiting, new_points_df)
                .filter(F.col("batch") < batch_id)
                .drop("batch")
            )
            late_matches_df = self._paired(
                prefilter_for_join(pending_df, new_points_df, _SHOE_DAY_KEY),
                new_points_df,
                "inner",
            )

            stored_points_df = prefilter_for_join(
                _read_matching_date_range(self.points, sales_df),
                sales_df,
                _SHOE_DAY_KEY,
            )
            with staged(self._paired(sales_df, stored_points_df, "left")) as joined_df:
                is_matched = F.isnotnull("batch")
                _append_idempotent(
                    self.matched,
                    union_all([joined_df.filter(is_matched), late_matches_df]),
                    batch_id,
                )
                _append_idempotent(
                    self.waiting, joined_df.filter(~is_matched), batch_id
                )
        for table in (self.points, self.waiting, self.matched):
            if len(table.current_paths()) > _MAX_FOLDERS:
                table.compact()

    def _paired(self, sales_df: DataFrame, points_df: DataFrame, how: str) -> DataFrame:
        num_tasks = estimate_task_count(sales_df, points_df)
        joined_df = join_lookup(
            sales_df,
            points_df,
            _SHOE_DAY_KEY,
            how,
            spread_by=["sale_key"],
            tasks=num_tasks,
        )
        return (
            joined_df if num_tasks > 1 else joined_df.repartition(self.ways, "sale_key")
        )


def _read_matching_date_range(table: Table, df: DataFrame) -> DataFrame:
    """Read the rows of ``table`` that fall within the ``sold_date`` range of ``df``."""
    date_bounds = df.selectExpr(
        "unix_date(min(sold_date))", "unix_date(max(sold_date))"
    ).first()
    min_date, max_date = (
        F.date_from_unix_date(F.lit(day).cast("int")) for day in date_bounds
    )
    return table.read().filter(F.col("sold_date").between(min_date, max_date))


def _append_idempotent(table: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch unless an earlier attempt already wrote it; return the written rows."""
    existing_df = table.read().filter(F.col("batch") == batch_id)
    if not existing_df.isEmpty():
        return existing_df
    batch_df = df.withColumn("batch", F.lit(batch_id).cast("long"))
    return table.append(batch_df.select(*table.schema.names))
