import math
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_rows
from tillflow.functions.money import cents, cast_decimals_to_double, money_sum


def rounded(cost: float | None) -> int | None:
    if cost is None or not math.isfinite(cost) or abs(cost) >= 1e16:
        return None
    return int((Decimal(repr(cost)) * 100).to_integral_value(ROUND_HALF_UP))


def make_costs_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "position int, cost double")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e13, 1e13)
        | st.integers(-(10**12), 10**12).map(lambda mills: mills / 1000),
        min_size=100,
        max_size=200,
    )
)
@example(
    [0.125, -0.125, 1.005, 2.675, 59.849999999999994, -0.0, 0.004999, 999999999.995]
)
@example([None, math.nan, math.inf, -math.inf, 1e16, -1e16, 9999999999999998.0, 1e300])
def test_cents_rounds_half_away_from_zero(spark, values):
    actual = collect_sorted_rows(
        make_costs_df(spark, values).select("position", cents("cost"))
    )
    assert dict(actual) == dict(enumerate(map(rounded, values)))


def test_money_sum_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    values = [9.99 * rng.randrange(-3, 9) for _ in range(2000)] + [1e15, -1e15]
    expected = Decimal(sum(map(rounded, values))) / 100
    for n_partitions in (1, 7):
        assert (
            make_costs_df(spark, values)
            .repartition(n_partitions)
            .agg(money_sum("cost"))
            .first()[0]
            == expected
        )


def test_money_sum_does_not_overflow_at_64_bits(spark):
    total = (
        make_costs_df(spark, [9e15] * 100 + [0.01]).agg(money_sum("cost")).first()[0]
    )
    assert total == Decimal("900000000000000000.01")


def test_money_sum_is_null_without_valid_costs(spark):
    total = make_costs_df(spark, [None, math.nan]).agg(money_sum("cost").alias("total"))
    assert cast_decimals_to_double(total).dtypes == [("total", "double")]
    assert collect_sorted_rows(total) == [(None,)]
