"""Tests for physical plan properties that query results on small tables would not reveal."""

import re

import pytest

from tests.support import get_physical_plan
from tillflow.functions.wire import decode_sales
from tillflow.operators.windows import window_totals
from tillflow.plans.catalog import discover_queries
from tillflow.plans.inputs import sales_topic
from tillflow.sources.tables import TILL_RECORDS


def get_downstream_operators(plan: str, scan_pattern: str) -> list[str]:
    """Return the operators from the plan root to the matching scan, excluding other branches."""
    operators_by_depth: dict[int, str] = {}
    for line in plan[: re.search(scan_pattern, plan).end()].splitlines():
        name_match = re.search("[A-Za-z]+", line)
        operators_by_depth = {
            depth: op
            for depth, op in operators_by_depth.items()
            if depth < name_match.start()
        }
        operators_by_depth[name_match.start()] = name_match[0]
    return list(operators_by_depth.values())


def test_window_totals_prunes_columns_and_shuffles_once(spark, sample_dir, capsys):
    plan = get_physical_plan(
        window_totals(TILL_RECORDS.read(spark, sample_dir)), capsys
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")
    assert (
        "ReadSchema: struct<transaction_ts:timestamp_ntz,shop_id:bigint,total_cost:double>"
        in plan
    )


def test_filters_on_decoded_columns_do_not_reparse_json(spark, sample_dir, capsys):
    sales = decode_sales(sales_topic(sample_dir).read(spark))
    filtered_plan = get_physical_plan(
        window_totals(sales.filter("shop_id > 0 AND total_cost > 0")), capsys
    )
    assert filtered_plan.count("from_json") == get_physical_plan(sales, capsys).count(
        "from_json"
    )
    assert "EqualTo(topic,shops_records)" in filtered_plan


@pytest.mark.parametrize(
    "name",
    [
        "assign_window",
        "expand_by_rule",
        "late_classify",
        "line_cost",
        "weighted_assign_by_shop",
    ],
)
def test_enrichment_queries_do_not_shuffle_input_rows(spark, sample_dir, capsys, name):
    plan = get_physical_plan(discover_queries()[name](spark, sample_dir), capsys)
    operators = get_downstream_operators(
        plan, r"FileScan parquet \[(record|tick|draft)_id"
    )
    assert "Project" in operators
    assert not re.search("Exchange|NestedLoop|Cartesian|Python", " ".join(operators))
