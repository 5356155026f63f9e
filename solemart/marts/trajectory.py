"""Price trajectory mart: the rolling premium, premium rank and premium delta of each sale."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.figures import safe_divide
from solemart.marts.enriched import with_premiums
from solemart.operators.dedup import prefilter_for_join
from solemart.operators.frames import union_all
from solemart.operators.joins import find_hot_keys, join_lookup
from solemart.operators.sizes import (
    broadcast_if_small,
    repartition_by_keys,
    measured,
    estimate_task_count,
)
from solemart.schemas import FRACTION
from solemart.sources.scratch import materialize
from solemart.sources.tables import KeyedTable

ROLLING_DAYS = 7

SALE_COLUMNS = (
    "sale_key",
    "shoe_key",
    "search_term",
    "brand",
    "silhouette",
    "size",
    "sold_date",
    "sold_price",
    "pct_premium",
)
WINDOW_COLUMNS = (
    "rolling_7d_avg_pct_premium",
    "premium_rank_in_shoe",
    "premium_delta_vs_prev_sale",
)

_DAILY_AGGREGATES = {
    "sales_count": "count(*)",
    "premium_sum": "sum(pct_premium)",
    "premium_count": "count(pct_premium)",
}
_BLOCK_BITS = 18


def aggregate_daily_totals(
    enriched_sales: DataFrame, shoe_col: str = "shoe_key"
) -> DataFrame:
    """Aggregate sale count, premium sum and premium count per shoe and day. Supports streaming."""
    return enriched_sales.groupBy(shoe_col, "sold_date").agg(
        *alias_columns(**_DAILY_AGGREGATES)
    )


def compute_rolling_metrics(daily_totals: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day counts and mean premiums from ``aggregate_daily_totals``."""
    date_window = Window.partitionBy("shoe_key").orderBy(F.unix_date("sold_date"))
    week_window = date_window.rangeBetween(1 - ROLLING_DAYS, Window.currentRow)
    rolling_avg = safe_divide(
        F.sum("premium_sum").over(week_window), F.sum("premium_count").over(week_window)
    )
    metrics = {
        "avg_pct_premium": safe_divide("premium_sum", "premium_count").cast(FRACTION),
        "sales_7d": F.sum("sales_count").over(week_window),
        "rolling_7d_avg_pct_premium": rolling_avg.cast(FRACTION),
    }
    return daily_totals.withColumns(metrics).drop("premium_sum", "premium_count")


def with_rolling_premium(sales: DataFrame) -> DataFrame:
    """Add the rolling mean premium, using daily totals to avoid a window over individual sales."""
    day_keys = ["shoe_key", "sold_date"]
    rolling_premiums = compute_rolling_metrics(aggregate_daily_totals(sales)).select(
        *day_keys, "rolling_7d_avg_pct_premium"
    )
    return join_lookup(
        sales, measured(rolling_premiums), day_keys, spread_by=["sale_key"]
    )


class SaleHistories:
    """Skew-aware window metrics over each shoe's sales history.

    Sales on the same day share the rolling mean, equal premiums share a rank, and the previous
    sale is determined by date and then sale key.

    Sales are first split by whether their shoe is a hot key (too large for one task). Non-hot keys
    are shuffled once for both the ``catalog`` join and all windows, with the task count scaled to
    the input. Hot keys are joined and materialized once, and get the same metrics from aggregates
    per day and per premium. Omit ``catalog`` if the sales already have premiums.
    """

    def __init__(self, sales: DataFrame, catalog: DataFrame | None = None):
        def enrich(
            df: DataFrame, prepare_catalog: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            if catalog is None:
                return df
            return with_premiums(df.join(prepare_catalog(catalog), "shoe_key")).select(
                *SALE_COLUMNS
            )

        def filter_by_hot_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return df.join(F.broadcast(hot_keys), "shoe_key", how).select(*df.columns)

        task_count = estimate_task_count(sales)
        hot_keys = find_hot_keys(sales, ["shoe_key"])
        self._heavy = None
        if hot_keys is not None:
            hot_key_sales = enrich(
                filter_by_hot_keys(sales),
                lambda shoes: F.broadcast(filter_by_hot_keys(shoes)),
            )
            self._heavy = materialize(hot_key_sales, "best-sellers")
            sales = filter_by_hot_keys(sales, "left_anti")
        self._ordinary = enrich(
            repartition_by_keys(sales, ["shoe_key"], task_count), broadcast_if_small
        )

    def trajectory(self) -> DataFrame:
        """Return each sale with its rolling premium, rank and delta from the previous sale."""
        return self._with(
            WINDOW_COLUMNS,
            lambda sales: _with_blockwise_metrics(sales, _with_rank_from_counts(sales)),
        )

    def ranks(self) -> DataFrame:
        """Return each sale with only the premium rank added."""
        return self._with(["premium_rank_in_shoe"], _with_rank_from_counts)

    def deltas(self) -> DataFrame:
        """Return each sale with only the premium delta added."""
        return self._with(
            ["premium_delta_vs_prev_sale"],
            lambda sales: _with_blockwise_metrics(sales, sales),
        )

    def _with(
        self,
        metric_cols: Sequence[str],
        hot_key_transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        dfs = [_with_window_metrics(self._ordinary)]
        if self._heavy is not None:
            dfs.append(hot_key_transform(self._heavy))
        return union_all(df.select(*self._ordinary.columns, *metric_cols) for df in dfs)


def build_price_trajectory(enriched_sales: DataFrame) -> DataFrame:
    """Build the price trajectory from already enriched sales."""
    return SaleHistories(enriched_sales.select(*SALE_COLUMNS)).trajectory()


def refresh_trajectory(mart: KeyedTable, incoming_sales: DataFrame) -> DataFrame:
    """Upsert newly loaded enriched sales, including late-arriving ones, into the trajectory mart.

    Only shoes with new sales are recomputed and only changed rows are written. Those rows
    are returned, with ``change`` set to "inserted" or "updated". Sales already in the mart
    are ignored, so the refresh is idempotent and safe to retry.
    """
    existing_sales = mart.read()
    incoming_sales = measured(incoming_sales.select(*SALE_COLUMNS))
    new_sales = measured(
        incoming_sales.join(
            prefilter_for_join(existing_sales, incoming_sales, ["sale_key"]),
            "sale_key",
            "left_anti",
        )
    )
    affected_shoes = new_sales.select("shoe_key").distinct()
    affected_sales = join_lookup(
        existing_sales,
        affected_shoes,
        ["shoe_key"],
        "left_semi",
        spread_by=["sale_key"],
    )
    sales = union_all(
        [
            affected_sales.select(
                *SALE_COLUMNS, F.struct(*WINDOW_COLUMNS).alias("before")
            ),
            new_sales,
        ]
    )
    changes = (
        SaleHistories(sales)
        .trajectory()
        .filter(f"before IS DISTINCT FROM struct({', '.join(WINDOW_COLUMNS)})")
        .withColumn("change", F.expr("IF(before IS NULL, 'inserted', 'updated')"))
    )
    return mart.upsert(changes.drop("before"))


def _with_window_metrics(sales: DataFrame) -> DataFrame:
    """Add the rolling mean, rank and delta using windows, for shoes whose sales fit in one task."""
    shoe_window = Window.partitionBy("shoe_key")

    def rolling_total(aggregate: Column) -> Column:
        # Subtract running totals, since a sliding frame would re-aggregate the whole week each day.
        cumulative_window = shoe_window.orderBy("day").rangeBetween(
            Window.unboundedPreceding, 0
        )
        lagged_window = shoe_window.orderBy("day").rangeBetween(
            Window.unboundedPreceding, -ROLLING_DAYS
        )
        return aggregate.over(cumulative_window) - F.zeroifnull(
            aggregate.over(lagged_window)
        )

    rolling_avg = safe_divide(
        rolling_total(F.sum("pct_premium")), rolling_total(F.count("pct_premium"))
    )
    rank = F.rank().over(shoe_window.orderBy(F.desc("pct_premium")))
    # Rank first so the lag and rolling windows can share one sort.
    ranked = sales.withColumn("premium_rank_in_shoe", rank.cast("long"))
    previous_premium = F.lag("pct_premium").over(shoe_window.orderBy("day", "sale_key"))
    sales_with_delta = _with_premium_delta(
        ranked.withColumn("day", F.unix_date("sold_date")), previous_premium
    )
    return sales_with_delta.withColumn(
        "rolling_7d_avg_pct_premium", rolling_avg.cast(FRACTION)
    )


def _with_rank_from_counts(sales: DataFrame) -> DataFrame:
    """Add the rank by windowing over counts per premium instead of sales, to handle hot keys."""
    premium_keys = ["shoe_key", "pct_premium"]
    rank_window = Window.partitionBy("shoe_key").orderBy(F.desc("pct_premium"))
    higher_count = F.sum("count").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offsets = (
        sales.groupBy(*premium_keys)
        .count()
        .select(*premium_keys, higher_count.alias("above"))
    )
    ranked = join_lookup(
        sales, measured(rank_offsets), premium_keys, "left", spread_by=["sale_key"]
    )
    return ranked.withColumn("premium_rank_in_shoe", F.zeroifnull("above") + 1)


def _with_blockwise_metrics(sales: DataFrame, target: DataFrame) -> DataFrame:
    """Add the rolling mean and delta to ``target``, which must hold the same sales as ``sales``.

    To handle hot keys, each day is split into blocks by sale key range. Keys are unique, so block
    size is bounded. Block totals give the rolling mean, and each block's last premium is carried
    forward as the lag value for the first sale of the next block.
    """
    day_keys = ["shoe_key", "sold_date"]
    block_keys = [*day_keys, "block"]
    block_id = F.shiftright("sale_key", _BLOCK_BITS)
    block_aggs = alias_columns(
        **_DAILY_AGGREGATES, last_premium="max_by(pct_premium, sale_key)"
    )
    block_totals = measured(
        sales.withColumn("block", block_id).groupBy(*block_keys).agg(*block_aggs)
    )
    daily_totals = block_totals.groupBy(*day_keys).agg(
        *(F.sum(name).alias(name) for name in _DAILY_AGGREGATES),
        F.max_by("last_premium", "block").alias("closing"),
    )
    previous_day_premium = F.lag("closing").over(
        Window.partitionBy("shoe_key").orderBy("sold_date")
    )
    previous_block_premium = F.expr("lag(last_premium, 1, opening)")
    block_metrics = (
        block_totals.join(
            compute_rolling_metrics(daily_totals).withColumn(
                "opening", previous_day_premium
            ),
            day_keys,
        )
        .withColumn(
            "handed",
            previous_block_premium.over(Window.partitionBy(*day_keys).orderBy("block")),
        )
        .select(*block_keys, "handed", "rolling_7d_avg_pct_premium")
    )
    block_window = Window.partitionBy(*block_keys).orderBy("sale_key")
    partitioned = repartition_by_keys(
        target.withColumn("block", block_id), block_keys, estimate_task_count(sales)
    )
    joined = partitioned.join(broadcast_if_small(block_metrics), block_keys)
    return _with_premium_delta(
        joined, F.expr("lag(pct_premium, 1, handed)").over(block_window)
    )


def _with_premium_delta(sales: DataFrame, previous_premium: Column) -> DataFrame:
    delta = (F.col("pct_premium") - previous_premium).cast(FRACTION)
    return sales.withColumn("premium_delta_vs_prev_sale", delta)
