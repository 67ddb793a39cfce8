"""Compare sketch-based approximate queries with exact results computed in plain Python."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    at,
    make_envelope,
    collect_sorted_rows,
    make_sale_json,
    write_tables,
)
from tillflow.jobs import sketches
from tillflow.plans.sales import queries
from tillflow.plans.streams.queries import approx_watermark_advice
from tillflow.sources.tables import TILL_RECORDS


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate enough records, products and costs to exceed sketch capacity, with half in one shop."""
    rng = random.Random(11)
    event_times = [at("09:00")] * 12 + [at("2024-10-22 23:59:59.999999")] * 3 + [None]
    rows = []
    for record_id in range(60_000):
        shop = rng.choice([1, 1, 1, 2, -3, None])
        product = rng.choice(
            [int(rng.paretovariate(0.7)), rng.randrange(10**6), rng.randrange(10**6)]
        )
        cost = rng.choice(
            [rng.lognormvariate(2, 1) - 3] * 30 + [9.99, None, math.nan, math.inf]
        )
        row = (
            record_id,
            at("09:00"),
            rng.choice(event_times),
            shop,
            product % 99_991 or None,
            1,
            cost,
        )
        rows += [row] * rng.choice([1] * 30 + [3])
    return rows + [(-1, at("09:00"), at("2000-01-01 00:00"), 2**40, None, None, -1.0)]


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("estimates"), till_records=records)


def assert_within_rank_error(
    values: list, estimate: float, probability: float, rank_error: float
) -> None:
    values = sorted(values)
    assert bisect_right(values, estimate) >= (probability - rank_error) * len(values)
    assert bisect_left(values, estimate) <= (probability + rank_error) * len(values) + 1
    assert estimate in values


def test_distinct_counts_are_within_tolerance_at_every_grouping_level(
    spark, records, data_dir
):
    groups = defaultdict(list)
    for record_id, _, event_time, shop, product, *_ in records:
        if event_time and shop:
            for key in (
                (event_time.date(), shop),
                (event_time.date(), None),
                (None, shop),
                (None, None),
            ):
                groups[key].append((record_id, product))
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_distinct_sales(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, (n_rows, *estimates) in actual.items():
        assert n_rows == len(groups[key])
        exact_counts = [len(set(values) - {None}) for values in zip(*groups[key])]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, data_dir, tmp_path):
    def collect_estimates(df, name):
        sketches_df = sketches.store_distinct_sketches(df, f"{tmp_path}/{name}")
        return collect_sorted_rows(
            sketches.estimate_distinct(sketches_df).drop("n_rows")
        )

    sales_df = TILL_RECORDS.read(spark, data_dir)
    assert collect_estimates(sales_df, "once") == collect_estimates(
        sales_df.union(sales_df).repartition(5), "twice"
    )


def test_cost_quantiles_are_within_rank_error(spark, records, data_dir):
    groups = defaultdict(list)
    for _, _, event_time, shop, _, _, cost in records:
        if event_time and cost is not None and math.isfinite(cost):
            groups[event_time.date(), shop].append(cost)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_cost_quantiles(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, (n_sales, *quantiles) in actual.items():
        assert n_sales == len(groups[key])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert_within_rank_error(groups[key], estimate, probability, 0.005)


@pytest.mark.parametrize("order", ["as stored", "frequent pairs last"])
def test_finds_all_best_sellers_in_any_row_order(spark, records, data_dir, order):
    pair_counts = Counter(
        (row[2].date(), *row[3:5]) for row in records if None not in row[2:5]
    )
    daily_counts = Counter(key[0] for key in pair_counts.elements())
    if order == "as stored":
        result_df = queries.approx_best_sellers(spark, data_dir)
    else:
        sales_df = TILL_RECORDS.read(spark, data_dir).repartition(3)
        result_df = sketches.estimate_best_sellers(
            sales_df.sortWithinPartitions(-sales_df.product_id)
        )
    actual = {row[:3]: row[3:] for row in collect_sorted_rows(result_df)}
    heavy_hitters = {
        key
        for key, count in pair_counts.items()
        if count >= 0.002 * daily_counts[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for key, (day_sales, estimate) in actual.items():
        assert day_sales == daily_counts[key[0]]
        assert pair_counts[key] >= 0.001 * day_sales
        assert abs(estimate - pair_counts[key]) <= 0.001 * day_sales


def test_recommended_watermark_delays_are_within_rank_error(spark, tmp_path):
    rng = random.Random(12)
    delays = {
        at("12:00"): [round(rng.lognormvariate(8, 2)) - 500 for _ in range(30_000)],
        at("2024-10-22 00:00"): [-5, -1],
    }
    messages = [
        (
            make_sale_json(received_at - timedelta(milliseconds=delay), 1, 1.0),
            received_at,
        )
        for received_at in delays
        for delay in delays[received_at]
    ]
    messages += [(None, at("12:00")), (b"{}", at("2024-10-23 12:00"))]
    data_dir = write_tables(
        tmp_path, shop_messages=(make_envelope(n, *m) for n, m in enumerate(messages))
    )
    expected = {
        received_at.date(): [max(0, delay) for delay in values]
        for received_at, values in delays.items()
    }
    actual = collect_sorted_rows(approx_watermark_advice(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, n) for day in expected for n in (900, 950, 990, 999)
    ]
    for day, per_mille, n_sales, estimate in actual:
        assert n_sales == len(expected[day])
        assert_within_rank_error(expected[day], estimate, per_mille / 1000, 0.0005)
