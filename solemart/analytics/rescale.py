"""Rescaling of search interest pulls, each normalized to its own peak, onto a common scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.operators.dedup import first_per_key
from solemart.operators.joins import join_lookup
from solemart.operators.ordering import with_previous_value, with_running_sums
from solemart.operators.sizes import repartition_by_keys, estimate_task_count
from solemart.sources.scratch import materialize

_SERIES_KEYS = ("search_term", "geo")
_PULL_ORDER = ("fetched_at", "pull_id")


def rescale_pulls(points: DataFrame) -> DataFrame:
    """Rescale pulls to a common scale, keeping the earliest pull's row per term, geo and date.

    Each pull is scaled so that its total matches the previous pull's on their overlapping dates.
    A pull with no overlap starts a new ``segment`` at its own scale. The cumulative scale factor
    is computed as a distributed running sum of log ratios.

    Intermediate steps use one row per pull, with its points in a map. Points compress so well
    that Spark would broadcast millions of them, so their joins use sort-merge hints.
    """
    valid_points = points.filter("interest BETWEEN 0 AND 100")
    num_tasks = estimate_task_count(valid_points)
    point_keys = [*_SERIES_KEYS, "point_date"]
    partitioned = repartition_by_keys(valid_points, ["pull_id"], num_tasks)
    deduplicated = first_per_key(partitioned, ["pull_id", "point_date"], ["position"])
    points_map = F.expr(
        "map_from_entries(collect_list(struct(point_date, interest))) AS points"
    )
    pulls = materialize(
        deduplicated.groupBy(*_SERIES_KEYS, *_PULL_ORDER).agg(points_map), "pulls"
    )
    points_with_factors = pulls.join(
        _compute_cumulative_scales(_compute_log_scale_ratios(pulls)).hint("merge"),
        "pull_id",
    ).selectExpr("* EXCEPT (points)", "explode(points) AS (point_date, interest)")
    return (
        first_per_key(
            repartition_by_keys(points_with_factors, point_keys, num_tasks),
            point_keys,
            _PULL_ORDER,
        )
        .withColumn("scaled_interest", F.expr("interest * factor"))
        .select(*point_keys, "pull_id", "segment", "interest", "scaled_interest")
    )


def _compute_log_scale_ratios(pulls: DataFrame) -> DataFrame:
    """Compute each pull's log scale ratio relative to the previous pull and flag segment starts."""

    def build_overlap_sum_sql(side: str) -> str:
        overlap_sql = f"map_zip_with(points, last_points, (_, own, last) -> nvl2(own + last, {side}, 0))"
        return f"aggregate(map_values({overlap_sql}), 0L, (total, interest) -> total + interest)"

    pull_pairs = with_previous_value(
        pulls.drop("points"), _SERIES_KEYS, _PULL_ORDER, "pull_id", "last_id"
    )
    current = pulls.select("pull_id", "points").hint("merge")
    previous = pulls.selectExpr("pull_id AS last_id", "points AS last_points").hint(
        "merge"
    )
    log_ratio = F.expr(
        f"ln(try_divide({build_overlap_sum_sql('last')}, {build_overlap_sum_sql('own')}))"
    )
    log_ratios = (
        pull_pairs.join(current, "pull_id")
        .join(previous, "last_id")
        .select("pull_id", log_ratio.alias("step"))
    )
    links = pull_pairs.join(log_ratios, "pull_id", "left").selectExpr(
        *_SERIES_KEYS,
        *_PULL_ORDER,
        "int(step IS NULL) AS starts",
        "zeroifnull(step) AS step",
    )
    return materialize(links, "pull-links")


def _compute_cumulative_scales(links: DataFrame) -> DataFrame:
    """Compute each pull's segment and the cumulative product of scale ratios within it."""
    running_sums = with_running_sums(
        links, _SERIES_KEYS, _PULL_ORDER, segment="starts", level="step"
    )
    running_sums = materialize(running_sums, "pull-levels")
    segment_keys = [*_SERIES_KEYS, "segment"]
    segment_starts = running_sums.filter("starts = 1").selectExpr(
        *segment_keys, "level AS start_level"
    )
    joined = join_lookup(
        running_sums,
        segment_starts,
        segment_keys,
        spread_by=["pull_id"],
        tasks=estimate_task_count(running_sums),
    )
    return joined.selectExpr(
        "pull_id", "int(segment)", "exp(level - start_level) AS factor"
    )
