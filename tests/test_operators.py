"""Compare the shared operators with plain Python reference implementations on skewed data."""

import math
import random
import re
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    collect_sorted_rows,
    till_records,
)
from tillflow.functions.times import MINUTE, floor_time, millis_between
from tillflow.operators import lookup as lookups
from tillflow.operators.draws import weighted_choice
from tillflow.operators.lateness import greatest_before
from tillflow.operators.preceding import (
    assign_balanced_blocks,
    with_preceding_aggregates,
)
from tillflow.operators.quantiles import exact_percentiles
from tillflow.operators.skew import with_group_aggregates
from tillflow.operators.windows import assign_windows


@pytest.fixture(params=["broadcast", "salted"])
def strategy(request, monkeypatch):
    """Run a test with a broadcast join, then with the broadcast threshold lowered to force a salted join."""
    if request.param == "salted":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    return request.param


def test_lookup_join_preserves_all_rows_with_either_strategy(spark, strategy, capsys):
    keys = [1] * 60 + [2, 3, 9, None] * 10
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None), (4, "d")], "key int, name string"
    )
    joined_df = lookups.lookup_join(df, lookup_df, ["key"])
    last_join = re.search(r"\w+Join", get_physical_plan(joined_df, capsys))[0]
    assert (
        last_join
        == {"broadcast": "BroadcastHashJoin", "salted": "SortMergeJoin"}[strategy]
    )
    expected = [
        (row_id, key, {1: "a", 2: "b"}.get(key)) for row_id, key in enumerate(keys)
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(spark):
    df = spark.range(3_000_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 7, id % 1000) AS key"
    )
    salted_df, replicated_lookup_df = lookups._salt_join_inputs(
        df, spark.range(1000).toDF("key"), ["key"]
    )
    assert 1005 < replicated_lookup_df.count() < 1015
    assert max(
        collect_sorted_rows(salted_df.groupBy("key", "_salt").count(), "count")
    ) < (150_000,)
    assert salted_df.join(replicated_lookup_df, ["key", "_salt"]).count() == 3_000_000


def test_group_aggregates_are_added_to_all_rows_of_matching_groups(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 1002, id DIV 1000, id) AS key")
    actual = with_group_aggregates(
        df, "key", "id", F.col("n") > 1, n=F.count("*"), last=F.max("id")
    )
    expected = [(n, 1000, 999) for n in range(1000)] + [
        (1000, 2, 1001),
        (1001, 2, 1001),
    ]
    assert collect_sorted_rows(actual, "id", "n", "last") == expected


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_lagged_running_max_carries_across_days_with_varying_batch_counts(
    spark, distance
):
    rng = random.Random(distance)
    days = [
        day for day in range(1, 29) for _ in range(rng.choice([0, 1, 1, 2, 3, 4, 9]))
    ]
    values = [rng.choice([None, n + rng.randrange(4)]) for n in range(len(days))]
    batch_starts = [
        str(at(f"2024-10-{day:02} 00:00") + n * MINUTE) for n, day in enumerate(days)
    ]
    batches = spark.createDataFrame(
        zip(batch_starts, values), "batch_start string, value int"
    )
    actual = collect_sorted_rows(
        greatest_before(batches, distance, {"value": F.col("value")})
    )
    window_frames = [
        [v for v in values[: max(0, n + 1 - distance)] if v is not None]
        for n in range(len(days))
    ]
    assert actual == [
        (start, max(frame, default=None))
        for start, frame in zip(batch_starts, window_frames)
    ]


def test_weighted_choice_picks_first_item_whose_cumulative_weight_reaches_draw(
    spark, strategy
):
    rng = random.Random(3)
    weights_by_shop = {
        1: [0.0, 0.25, 0.0, 0.5, 0.25],
        2: [0.9] + [0.001] * 50,
        3: [0.5, -0.25, 0.125, 0.5],
        4: [0.0],
        5: [rng.random() / 20 for _ in range(40)],
    }
    cumulative_weights = {
        shop: list(accumulate(weights)) for shop, weights in weights_by_shop.items()
    }
    edge_cases = [None, math.nan, -math.inf, math.inf, -1.0, 0.0, 1.0]
    draws = [
        (shop, draw)
        for shop in [*weights_by_shop, 6, None]
        for draw in edge_cases
        + cumulative_weights.get(shop, [])
        + [rng.random() for _ in range(50)]
    ]

    def get_expected_item(shop, draw):
        candidates = (
            n
            for n, total in enumerate(cumulative_weights.get(shop, []))
            if total >= draw
        )
        return None if draw is None else next(candidates, None)

    weight_rows = [
        (shop, *entry)
        for shop, weights in weights_by_shop.items()
        for entry in enumerate(weights)
    ]
    weights_df = spark.createDataFrame(
        weight_rows[::-1], "shop int, item int, weight double"
    )
    draws_df = spark.createDataFrame(draws, "shop int, draw double")
    actual = weighted_choice(draws_df, "draw", weights_df, "item", within=["shop"])
    assert_same_rows(
        collect_sorted_rows(actual),
        [(*draw, get_expected_item(*draw)) for draw in draws],
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), n, rng.choice([None, *range(-5, 50)]))
        for n in range(300)
    ]
    actual = with_preceding_aggregates(
        spark.createDataFrame(rows, "key int, position int, value int"),
        ["key"],
        ["position"],
        F.shiftright("position", 4),
        {"greatest": (F.max, F.col("value")), "n_before": (F.sum, F.lit(1))},
    )

    def build_expected_row(key, position, value):
        preceding_values = [row[2] for row in rows[:position] if row[0] == key]
        preceding_max = max(
            (v for v in preceding_values if v is not None), default=None
        )
        return key, position, value, preceding_max, len(preceding_values) or None

    assert_same_rows(
        collect_sorted_rows(actual), [build_expected_row(*row) for row in rows]
    )


def test_balanced_blocks_split_a_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    df = session.range(1000).select(F.lit("hot").alias("key"), "id")
    blocks = [
        block
        for _, block in collect_sorted_rows(
            assign_balanced_blocks(df, ["key", "id"]), "id", "block"
        )
    ]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < 400


def test_percentiles_are_exact_at_every_magnitude(spark):
    rng = random.Random(5)
    groups = {
        "spread": [
            round(rng.choice([-1, 1, 1]) * math.exp(rng.uniform(0, 40)))
            for _ in range(900)
        ],
        "one bucket": [10**15 + rng.randrange(10**9) for _ in range(101)],
        "ties": [7] * 95 + [8] * 5,
        None: [-(2**63), 2**63 - 1],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value long")

    def get_nearest_rank_percentiles(values):
        return [
            sorted(values)[-(-len(values) * percentile // 100) - 1]
            for percentile in percentiles.values()
        ]

    expected = [
        (key, len(values), *get_nearest_rank_percentiles(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_percentiles(df, ["key"], "value", percentiles)),
        expected,
    )


@pytest.mark.parametrize("length, slide", [(MINUTE, None), (7 * MINUTE, 2 * MINUTE)])
def test_windows_are_half_open_and_epoch_aligned(spark, length, slide):
    times = [
        at("08:50"),
        at("08:50:59.999999"),
        at("2024-03-10 02:30:01"),
        at("1969-12-31 23:59:30"),
    ]
    sales = till_records(
        spark, [(at("09:00"), time, 1, 1, 1, 1.0) for time in [*times, None]]
    )
    step = slide or length
    epoch = at("1970-01-01 00:00")
    expected = [
        (time, start, start + length)
        for time in times
        for start in (
            time - (time - epoch) % step - steps_back * step for steps_back in range(5)
        )
        if time < start + length
    ]
    actual = collect_sorted_rows(
        assign_windows(sales, length, slide),
        "transaction_ts",
        "window_start",
        "window_end",
    )
    assert_same_rows(actual, expected)


def test_time_arithmetic_rounds_down_and_ignores_session_time_zone(spark):
    dst_gap_time = at("2024-03-10 02:30:59")
    sales = till_records(
        spark, [(dst_gap_time - timedelta(microseconds=1), dst_gap_time, 1, 1, 1, 1.0)]
    )
    actual = sales.select(
        floor_time("transaction_ts", MINUTE),
        millis_between("transaction_ts", "received_at"),
    )
    assert collect_sorted_rows(actual) == [(at("2024-03-10 02:30"), -1)]
