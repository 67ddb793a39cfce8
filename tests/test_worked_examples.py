"""Tests for named queries on small inputs with hand-computed results. Log lines are synthetic."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_envelope,
    collect_sorted_rows,
    make_sale_json,
    write_tables,
)
from tillflow.functions.times import MINUTE
from tillflow.plans.catalog import discover_queries

MONDAY = date(2024, 10, 21)


def october_timestamp(day: int, time_of_day: str = "09:00") -> str:
    return f"2024-10-{day} {time_of_day}"


def make_sale(sold_at, shop=1, cost=1.0, product=1, amount=1, received=None) -> tuple:
    return (
        at(received or sold_at or "09:00"),
        sold_at and at(sold_at),
        shop,
        product,
        amount,
        cost,
    )


def tills(*sales: tuple) -> dict:
    return {
        "till_records": [(record_id, *row) for record_id, row in enumerate(sales, 1)]
    }


def make_message(
    sold_at, shop=1, cost=1.0, product=1, amount=1, arrived="12:00"
) -> tuple:
    return make_sale_json(at(sold_at), shop, cost, product, amount), at(arrived)


def topic(*messages: tuple) -> dict:
    return {
        "shop_messages": [
            make_envelope(offset, *row) for offset, row in enumerate(messages)
        ]
    }


def log(*sales: str) -> dict:
    lines = (
        f"INFO [a] sent Sale(2024-10-21 09:00:00.000,{values})" for values in sales
    )
    return {
        "sender_log": [
            (line_id, 7, at("09:01"), line) for line_id, line in enumerate(lines, 1)
        ]
    }


def minute(window_start: str) -> tuple:
    return at(window_start), at(window_start) + MINUTE


# Maps each query name to (input tables, expected rows).
EXAMPLES = {
    "shop_totals": (
        tills(
            make_sale("09:00", 1, 0.125),
            make_sale(None, 1, -2.0),
            make_sale("09:00", 1, None),
            make_sale(None, None, None),
        ),
        [(1, -1.87, 3, 2, 1), (None, None, 1, 0, 1)],
    ),
    "product_hour_totals": (
        tills(
            make_sale("09:00", amount=5),
            make_sale("09:59:59", amount=-2),
            make_sale("10:00", product=None, amount=None),
        ),
        [
            (at("09:00"), at("10:00"), 1, 1, 2.0, 2, 3),
            (at("10:00"), at("11:00"), 1, None, 1.0, 1, None),
        ],
    ),
    "sales_rollup": (
        tills(
            make_sale("09:10", 1, 1.0),
            make_sale("09:10", 1, None),
            make_sale("09:10", None, 4.0),
        ),
        [
            (grain, level, at(start), *measures)
            for grain, start in (
                ("minute", "09:10"),
                ("hour", "09:00"),
                ("day", "00:00"),
            )
            for level, *measures in (
                ("shop", 1, 1.0, 2, 1.0),
                ("shop", None, 4.0, 1, 4.0),
                ("chain", None, 5.0, 3, 2.5),
            )
        ],
    ),
    "running_day_totals": (
        tills(
            make_sale("09:00", 1, None),
            make_sale("09:05", 1, 2.0),
            make_sale("23:59", 1, 3.0),
            make_sale(october_timestamp(22, "00:00")),
        ),
        [
            (1, at("09:00"), 1, None, 1, None),
            (1, at("09:05"), 1, 2.0, 2, 2.0),
            (1, at("23:59"), 1, 3.0, 3, 5.0),
            (1, at(october_timestamp(22, "00:00")), 1, 1.0, 1, 1.0),
        ],
    ),
    # DST ends in Berlin on the 27th, so that day lasts 25 hours: 22:00 UTC on the 26th to 23:00 UTC on the 27th.
    "local_day_totals": (
        tills(
            *(
                make_sale(october_timestamp(*time))
                for time in ((26, "21:59"), (26, "22:00"), (27, "22:59"), (27, "23:00"))
            ),
            make_sale(october_timestamp(26, "23:00"), shop=2),
        )
        | {"shop_weights": [(1, 0.5, "Europe/Berlin"), (2, 0.5, "europe/berlin")]},
        [
            (1, date(2024, 10, 26), "Europe/Berlin", 1.0, 1),
            (1, date(2024, 10, 27), "Europe/Berlin", 2.0, 2),
            (1, date(2024, 10, 28), "Europe/Berlin", 1.0, 1),
            (2, date(2024, 10, 26), "UTC", 1.0, 1),
        ],
    ),
    "dense_sales_series": (
        tills(
            make_sale("00:15"),
            make_sale("00:29", cost=2.0),
            make_sale("09:00", shop=None),
        ),
        [(1, at("00:00"), 0, 0.0, None), (1, at("00:15"), 2, 3.0, at("00:29"))]
        + [
            (1, at("00:00") + bucket * 15 * MINUTE, 0, 0.0, at("00:29"))
            for bucket in range(2, 96)
        ],
    ),
    "top_shops_per_hour": (
        tills(
            *(
                make_sale("09:00", shop, cost)
                for shop, cost in enumerate([1.0, 1.0, 1.0, 1.0, 1.0, 3.0, None])
            )
        ),
        [(at("09:00"), 1, 5, 3.0, 1, 0.375)]
        + [(at("09:00"), 2 + shop, shop, 1.0, 1, 0.125) for shop in range(4)],
    ),
    "day_over_day": (
        tills(
            make_sale("08:00", 1, 2.0),
            make_sale("09:00", 1, 4.0),
            make_sale("10:00"),
            make_sale(october_timestamp(22, "09:30"), 1, 5.0),
        ),
        [
            (1, at("08:00"), 1, 0, 2.0, 0.0, None),
            (1, at("09:00"), 1, 0, 4.0, 0.0, None),
            (1, at("10:00"), 1, 0, 1.0, 0.0, None),
            (1, at(october_timestamp(22, "08:00")), 0, 1, 0.0, 2.0, -1.0),
            (1, at(october_timestamp(22, "09:00")), 1, 1, 5.0, 4.0, 0.25),
        ],
    ),
    # Counts by day are (1, 2, 8) at 09:00, (7, 7, 0) at 10:00 and (0, 0, 5) at 11:00, where 5 is too few to flag.
    "unusual_hours": (
        tills(
            *(
                make_sale(october_timestamp(day, time_of_day))
                for time_of_day, counts in (
                    ("09:00", (1, 2, 8)),
                    ("10:00", (7, 7, 0)),
                    ("11:00", (0, 0, 5)),
                )
                for day, count in enumerate(counts, 21)
                for _ in range(count)
            )
        ),
        [
            (1, at(october_timestamp(23, "09:00")), 8, 2.0, 1.0, "high"),
            (1, at(october_timestamp(23, "10:00")), 0, 7.0, 0.0, "low"),
        ],
    ),
    "late_revisions": (
        tills(
            *(
                make_sale("09:00:30", received=time)
                for time in ("09:00:59", "09:01", "09:05:59", "09:06")
            ),
            make_sale("10:00"),
            make_sale("11:00", None, received="12:00"),
        ),
        [
            (at("09:00"), 1, 1, 2, 1, 1.0, 4.0, at("09:06")),
            (at("11:00"), None, 0, 0, 1, None, 1.0, at("12:00")),
        ],
    ),
    # The third batch's watermark is based on a max event time of 12:00; its windows ended 5 and 60 minutes earlier.
    "watermark_sweep": (
        tills(
            make_sale("12:00"),
            make_sale("06:00", received="12:00:05"),
            make_sale("11:54", cost=2.0, received="12:00:10"),
            *[make_sale("10:59", cost=4.0, received="12:00:14")] * 2,
        ),
        [(delay, 5, 3, 10.0, 2) for delay in (0, 1, 5)]
        + [(delay, 5, 2, 8.0, 1) for delay in (15, 60)]
        + [(delay, 5, 0, 0.0, 0) for delay in (360, 1440)],
    ),
    "completeness_curve": (
        tills(
            make_sale("09:00"),
            make_sale("09:00", received="09:06"),
            make_sale("09:00", None, received="09:01"),
        ),
        [(MONDAY, 0, 3, 1, 2, 0, 0.0)]
        + [(MONDAY, wait_minutes, 3, 2, 2, 1, 0.5) for wait_minutes in (1, 5)]
        + [(MONDAY, wait_minutes, 3, 3, 2, 2, 1.0) for wait_minutes in (15, 60, 1440)],
    ),
    "repair_dropped_windows": (
        topic(
            make_message("09:00", None, 1.0),
            make_message("12:00"),
            make_message("09:00", None, 2.0, arrived=october_timestamp(22)),
            *(
                make_message(sold_at, None, 4.0, arrived=october_timestamp(25))
                for sold_at in ("09:00", "11:54", "11:55")
            ),
        ),
        [
            (at("09:00"), None, "update", 1, 7.0, 3),
            (at("11:54"), None, "insert", 1, 4.0, 1),
        ],
    ),
    "field_quality": (
        topic(
            make_message("09:00"),
            (
                b'{"transactionTimestamp": "soon", "shopId": null, "amount": "1", "totalCost": 2}',
                at("12:00"),
            ),
            (b"[]", at("12:00")),
        ),
        [
            (MONDAY, "transactionTimestamp", 1, 0, 0, 1),
            (MONDAY, "shopId", 1, 0, 1, 0),
            (MONDAY, "productId", 1, 1, 0, 0),
            (MONDAY, "amount", 1, 0, 0, 1),
            (MONDAY, "totalCost", 2, 0, 0, 0),
        ],
    ),
    "payload_field_census": (
        topic(
            (b'{"amount": 1, "Amount": {"inner": 1}}', at("09:00")),
            (b'{"amount": "1"}', at("10:00")),
            (b'{"amount": 2.5}', at("11:00")),
            (b'[{"amount": 1}]', at("12:00")),
        ),
        [
            ("amount", "number", 2, at("09:00"), at("11:00"), True),
            ("amount", "string", 1, at("10:00"), at("10:00"), True),
            ("Amount", "object", 1, at("09:00"), at("09:00"), False),
        ],
    ),
    "partition_disorder": (
        topic(
            make_message("09:10", arrived=october_timestamp(22)),
            make_message("09:05"),
            make_message("09:04:59.999"),
            make_message("09:11"),
        ),
        [(0, MONDAY, 3, 2, 1, 300_001), (0, date(2024, 10, 22), 1, 0, 0, 0)],
    ),
    "resent_messages": (
        topic(
            *(
                (b"x", at(time), partition)
                for time, partition in (("09:01", 0), ("09:00", 2), ("09:00", 1))
            ),
            *[(b"", at("09:00"))] * 2,
        ),
        [(2, 1, 1, 2, 2, 0), (0, 0, 1, 2, 3, 60_000)],
    ),
    "offset_gaps": (
        {
            "shop_messages": [
                make_envelope(5, None, at("09:00")),
                make_envelope(6, None, at("09:02")),
                make_envelope(200_000, None, at("09:01")),
                make_envelope(8, None, at("09:00"), partition=1),
                make_envelope(9, None, at("09:00"), topic="Shops_Records"),
            ]
        },
        [("shops_records", 0, 7, 199_999, 199_993, at("09:02"), at("09:01"))],
    ),
    "log_totals_check": (
        log("1,1,1,1.0", "2,1,1,2.0", "3,1,1,3.0")
        | topic(
            make_message("09:00:30", 1, 1.004),
            make_message("09:00", 2, 2.5),
            make_message("09:00", None, None),
        ),
        [
            (at("09:00"), 2, 1, 1, 2.0, 2.5),
            (at("09:00"), 3, 1, 0, 3.0, 0.0),
            (at("09:00"), None, 0, 1, 0.0, 0.0),
        ],
    ),
    "undelivered_sales": (
        log("1,1,1,1.0", "2,1,1,2.0", "2,1,1,2.001")
        | topic(make_message("09:00", 1, 1.004), make_message("09:00", 2, None)),
        [(2, 7, at("09:01"), at("09:00"), 2, 1, 1, 2.0, 2)],
    ),
    # Two price changes take effect at 10:00; the higher ID breaks the tie. The product is delisted at 11:00.
    "price_audit": (
        tills(
            make_sale("09:59", cost=1.0),
            make_sale("10:00", cost=2.0),
            make_sale("10:00", cost=6.004, amount=2),
            make_sale("09:00", cost=None),
            make_sale("09:00", cost=1.01),
            make_sale("11:00", cost=None),
        )
        | {
            "product_prices": [(1, 1.0)],
            "price_changes": [
                (8, 1, at("10:00"), 3.0),
                (7, 1, at("10:00"), 2.0),
                (1, 1, at("11:00"), None),
            ],
        },
        [
            (2, 1, 3.0, 3.0, 2.0, "under"),
            (4, 1, 1.0, 1.0, None, "no_cost"),
            (5, 1, 1.0, 1.0, 1.01, "over"),
            (6, 1, None, None, None, "no_price"),
        ],
    ),
    "product_mix_drift": (
        tills(
            *[make_sale(None, product=1)] * 3,
            make_sale("09:00", product=9),
            make_sale("09:00", shop=2),
        )
        | {"shop_product_weights": [(1, 1, 0.5), (1, 2, 0.5), (1, 3, 0.0)]},
        [(1, 4, 0.5, 1, 1), (2, 1, None, 1, 0)],
    ),
    # Starting from uniform weights, fitting converges to shop total * product total / grand total.
    "balance_product_weights": (
        tills(*[make_sale(None, 1, product=1)] * 3, make_sale(None, 2, product=2))
        | {
            "shop_product_weights": [
                (shop, product, 0.5) for shop in (1, 2, 3) for product in (1, 2)
            ]
        },
        [(1, 1, 2.25, 0.75), (1, 2, 0.75, 0.25), (2, 1, 0.75, 0.75), (2, 2, 0.25, 0.25)]
        + [(3, 1, 0.0, None), (3, 2, 0.0, None)],
    ),
    "nowcast_hour_totals": (
        tills(
            make_sale("09:00"),
            *[make_sale("09:00", received="10:00")] * 2,
            make_sale(october_timestamp(22)),
            make_sale(october_timestamp(22), received=october_timestamp(22, "11:00")),
            make_sale(october_timestamp(22), shop=2),
        ),
        [
            (1, at(october_timestamp(22)), 1, 2.0, 2.0, 2),
            (2, at(october_timestamp(22)), 1, 1.0, 1.0, 1),
        ],
    ),
    # Product 1's share of the eight daily records halves each time its price doubles (elasticity of -1).
    "price_response": (
        tills(
            *(
                (
                    make_sale(october_timestamp(day), cost=price)
                    if n < 4 / price
                    else make_sale(october_timestamp(day), product=2)
                )
                for day, price in ((21, 1.0), (22, 2.0), (23, 4.0))
                for n in range(8)
            )
        ),
        [(1, 3, 7, -1.0)],
    ),
    "stream_restart": (
        topic(
            make_message("09:00", cost=1.0, arrived=october_timestamp(24, "23:59:59")),
            make_message("09:00", cost=2.0, arrived=october_timestamp(25, "00:00")),
            make_message("08:00", None, 4.0, arrived=october_timestamp(28)),
        ),
        [(*minute("09:00"), 1, 3.0, 2, 1), (*minute("08:00"), None, 4.0, 1, 0)],
    ),
    "stream_priced_products": (
        topic(
            make_message("09:00", amount=3),
            make_message("09:59", amount=-1),
            make_message("09:00", product=2),
        )
        | {"product_prices": [(1, 0.125)]},
        [(at("09:00"), 1, 2.0, 2, 2, 0.25), (at("09:00"), 2, 1.0, 1, 1, None)],
    ),
    # The slower source (tills 10:00, topic 12:00) sets the watermark, so the third batch drops windows through 09:54.
    "stream_two_sources": (
        topic(
            make_message("12:00"),
            *(
                make_message(sold_at, arrived=october_timestamp(24))
                for sold_at in ("09:54", "09:55", "10:00")
            ),
        )
        | tills(
            make_sale("10:00", cost=2.0),
            make_sale("08:00", received=october_timestamp(22)),
            make_sale("08:00", received=october_timestamp(24)),
        ),
        [
            (*minute("08:00"), 1, 1.0, 1, 0),
            (*minute("09:55"), 1, 1.0, 1, 1),
            (*minute("10:00"), 1, 3.0, 2, 1),
            (*minute("12:00"), 1, 1.0, 1, 1),
        ],
    ),
    # The second batch is fully counted, the watermark drops the third, and the 10:00 window stays open.
    "stream_minutes_to_hours": (
        topic(
            *(make_message(sold_at) for sold_at in ("09:00", "09:59", "10:05")),
            make_message("09:00", cost=2.0, arrived=october_timestamp(22)),
            make_message("09:00", cost=4.0, arrived=october_timestamp(23)),
        ),
        [(at("09:00"), 1, 4.0, 3, 2, 2)],
    ),
    "live_broker_totals": (
        topic(
            make_message("09:00"),
            make_message("09:00:59", cost=None, arrived=october_timestamp(28)),
            (b"{", at("12:00")),
        ),
        [(*minute("09:00"), 1, 1.0, 2)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected examples. Queries run concurrently because each leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return discover_queries()[name](spark.newSession(), data_dir).toArrow()

    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_query,
                name,
                write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0]),
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    assert_same_rows(
        collect_sorted_rows(outcomes[name].result()), EXAMPLES[name][1], tolerance=1e-12
    )
