"""Test analytics that have no SQL definition against brute-force results or error bounds."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from solemart.analytics import queries
from solemart.analytics.price_index import compute_monthly_price_index
from solemart.analytics.prices import compute_price_ewma
from solemart.analytics.sketches import (
    find_heavy_hitters,
    estimate_market_breadth,
    sample_per_shoe,
)
from solemart.definitions import get_definition
from solemart.marts.queries import stg_sales
from tests import golden
from tests.support import (
    assert_same_rows,
    make_df,
    open_dataset,
    records,
    run_sql,
    texts,
)


def test_price_index_matches_least_squares_solution(spark, data_dir, duck):
    sales = duck.sql(
        f"FROM ({get_definition('dollar_sales')}) WHERE source = 'stockx'"
    ).df()
    months = pd.get_dummies(sales.sale_month.dt.date)
    base_month = months.sum().idxmax()
    design = pd.concat(
        [months.drop(columns=base_month), pd.get_dummies(sales.shoe_key)], axis=1
    )
    effects = np.linalg.lstsq(design.to_numpy(float), np.log(sales.sold_price))[0]
    expected = {
        base_month: 100.0,
        **dict(zip(design.columns, 100 * np.exp(effects), strict=True)),
    }

    actual = sorted(queries.market_price_index(spark, data_dir).collect())
    assert actual == [
        (month, n, pytest.approx(expected[month], rel=1e-9))
        for month, n in months.sum().items()
    ]


def test_price_index_covers_only_months_connected_by_repeat_sales(spark):
    rows = [
        (1, 1, 10),
        (1, 2, 20),
        (2, 2, 500),
        (2, 3, 1500),
        (3, 4, 7),
        (3, 5, 8),
        (4, 3, 1),
    ]
    sales = [
        golden.make_sale(key, shoe, f"2020-0{month}-09", price)
        for key, (shoe, month, price) in enumerate(rows)
    ]
    index = compute_monthly_price_index(make_df(spark, "fact_sales", sales))
    assert [row.price_index for row in sorted(index.collect())] == pytest.approx(
        [50, 100, 300, None, None]
    )
    assert texts(
        compute_monthly_price_index(make_df(spark, "fact_sales", sales[:1]))
    ) == [("2020-01-01", 1, 100)]
    assert compute_monthly_price_index(make_df(spark, "fact_sales", [])).isEmpty()


def test_ewma_carries_over_between_time_buckets(spark):
    sales = [
        golden.make_sale(1, 1, "1969-12-25", 100),
        golden.make_sale(2, 1, "1970-01-08", 400),
        golden.make_sale(3, 1, "9999-12-31", 5),
    ]
    smoothed = sorted(compute_price_ewma(make_df(spark, "fact_sales", sales)).collect())
    assert [row.smoothed_price for row in smoothed] == pytest.approx([100, 300, 5])


def chain_sequentially(duck):
    points_sql = f"""SELECT search_term, geo, pull_id, point_date, interest
                 FROM ({get_definition("interest_normalize")})
                 JOIN (SELECT DISTINCT pull_id, fetched_at FROM interest_pulls) USING (pull_id)
                 WHERE interest BETWEEN 0 AND 100 ORDER BY fetched_at, pull_id, position"""
    series = defaultdict(lambda: defaultdict(dict))
    for term, geo, pull_id, day, interest in duck.sql(points_sql).fetchall():
        series[term, geo][pull_id].setdefault(day, interest)
    chained = {}
    for key, pulls in series.items():
        previous, segment, factor = {}, 0, 1
        for pull_id, current in pulls.items():
            old_sum, new_sum = (
                sum(pull[day] for day in current if day in previous)
                for pull in (previous, current)
            )
            factor, segment = (
                (factor * old_sum / new_sum, segment)
                if old_sum and new_sum
                else (1, segment + 1)
            )
            for day, interest in current.items():
                chained.setdefault(
                    (*key, day),
                    (
                        pull_id,
                        segment,
                        interest,
                        pytest.approx(interest * factor, rel=1e-12),
                    ),
                )
            previous = current
    return chained


@pytest.mark.parametrize("dataset", ["data_dir", "awkward_dir", "empty_dir"])
def test_interest_rescale_matches_sequential_chaining(request, spark, dataset):
    if dataset != "data_dir":
        request.getfixturevalue("cluster_like")
    data_dir = request.getfixturevalue(dataset)
    with open_dataset(data_dir) as duck:
        expected = chain_sequentially(duck)
    actual = queries.interest_rescale(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row[3:] for row in actual} == expected


def test_premium_quantiles_are_within_one_percent_rank_error(spark, data_dir, duck):
    premiums_sql = f"""SELECT shoe_key, list(pct_premium) FROM ({get_definition("sales_enriched")})
                  WHERE pct_premium IS NOT NULL GROUP BY ALL"""
    premiums = dict(duck.sql(premiums_sql).fetchall())
    quantile_rows = queries.approx_premium_quantiles(spark, data_dir).collect()
    assert sorted(row.shoe_key for row in quantile_rows) == sorted(premiums)
    for shoe_key, count, *estimates in quantile_rows:
        values = premiums[shoe_key]
        assert (
            count == len(values)
            and estimates == sorted(estimates)
            and set(estimates) <= set(values)
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * count - 1
            )


def test_market_breadth_is_within_five_percent(spark):
    sales = spark.range(60_000).selectExpr(
        "pmod(xxhash64(id), 40000) AS shoe_key",
        "date'1969-10-01' + int(id % 150 + IF(id % 150 > 120, 100, 0)) AS sold_date",
    )
    shoes_by_date = defaultdict(set)
    for row in records(sales):
        shoes_by_date[row["sold_date"]].add(row["shoe_key"])
    breadth = estimate_market_breadth(sales).collect()
    assert sorted(row.sold_date for row in breadth) == sorted(shoes_by_date)
    for window_end, count, *estimates in breadth:
        windows = (
            [
                shoes
                for day, shoes in shoes_by_date.items()
                if 0 <= (window_end - day).days < days
            ]
            for days in (1, 30, 90)
        )
        assert count == 400
        assert estimates == pytest.approx(
            [len(set().union(*window)) for window in windows], rel=0.05
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Shoe 1 has 0.5% of the known sales, shoe 2 just under 0.4%, and shoe -1 is unknown.
    sales = spark.range(300_000).selectExpr(
        "id AS sale_key",
        """CASE WHEN id >= 200000 THEN -1 WHEN id % 200 = 0 THEN 1 WHEN id % 252 = 1 THEN 2
                ELSE id + 10 END AS shoe_key""",
    )
    shoes = spark.range(250_000).selectExpr(
        "id AS shoe_key", "string(id) AS search_term"
    )
    assert texts(find_heavy_hitters(sales, shoes)) == [
        (1, "1", pytest.approx(1000, abs=200), 200_000)
    ]


def test_approx_best_sellers_are_within_error_bounds(spark, data_dir, duck):
    counts = dict(
        duck.sql(
            f"SELECT shoe_key, sales_count FROM ({get_definition('median_premium')})"
        ).fetchall()
    )
    total = sum(counts.values())
    rows = queries.approx_best_sellers(spark, data_dir).collect()
    assert {row.shoe_key for row in rows} >= {
        key for key in counts if counts[key] >= 0.005 * total
    }
    for row in rows:
        assert row.total_sales == total and counts[row.shoe_key] >= 0.004 * total
        assert abs(row.estimated_sales - counts[row.shoe_key]) <= 0.001 * total


def test_sample_is_unbiased_and_independent_of_row_order(spark, data_dir, duck):
    sample = queries.trajectory_sample(spark, data_dir).toArrow()
    assert_same_rows(sample, sample_per_shoe(stg_sales(spark, data_dir).repartition(5)))

    population = (
        run_sql(duck, get_definition("stg_sales")).to_pandas().groupby("shoe_key")
    )
    sample_by_shoe = sample.to_pandas().groupby("shoe_key")
    assert sample_by_shoe.size().equals(population.size().clip(upper=200))
    assert sample_by_shoe.shoe_sales.max().equals(population.size())
    best_seller = population.size().idxmax()
    for column in ("sold_date", "sold_price"):
        values = sorted(population.get_group(best_seller)[column])
        lower_half = (
            sample_by_shoe.get_group(best_seller)[column] <= values[len(values) // 2]
        )
        assert lower_half.mean() == pytest.approx(0.5, abs=0.15)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_premium_quantiles,
        queries.approx_active_shoes,
        queries.approx_best_sellers,
        queries.trajectory_sample,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
