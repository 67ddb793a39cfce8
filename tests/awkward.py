"""Small test tables with a high density of edge cases that are rare in real data.

All data is synthetic, including the malformed messages and log lines. Timestamps are sampled from
a coarse grid so that ties and sales exactly on a boundary are common. They cluster around the
daylight saving time (DST) gap in the session time zone and the end of DST in Europe.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import at, make_envelope

_DATES = [
    at("2024-03-10 00:00"),
    at("2024-10-24 00:00"),
    at("2024-10-26 00:00"),
    at("2024-10-27 00:00"),
]
_SHOP_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99, None]
_PRODUCT_IDS = [1, 1, 1, 2, 2, 3, 4, 5, 77, None]
_AMOUNTS = [1, 1, 1, 1, 2, 3, 0, -1, None]
_COSTS = [
    9.99,
    9.99,
    19.98,
    40.0,
    15.0,
    59.849999999999994,
    0.125,
    -0.375,
    0.0,
    -40.0,
    123456.78,
    None,
]
_INVALID_COSTS = [float("nan"), float("inf"), float("-inf"), 1e16]
_DELAY_SECONDS = [
    0,
    0,
    0,
    0.001,
    1,
    30,
    60,
    299.999,
    300,
    300.001,
    360,
    3600,
    86_400,
    200_000,
    -1,
    -300,
    -301,
]
_EDGE_CASE_DRAWS = [0.0, 0.25, 0.5, 0.75, 1.0, 1.5, -0.5, None, float("nan")]

_EXTREME_RECORDS = [
    (
        -(2**63),
        _DATES[0],
        at("1969-12-31 23:59:59.999999"),
        -(2**63),
        1,
        -(2**31),
        9.99,
    ),
    (2**62, _DATES[1], at("0002-01-01 00:00"), 1, 1, 2**31 - 1, 5e12),
    (
        2**63 - 1,
        at("2024-10-27 23:59:59.999"),
        at("9999-12-30 12:00:00.000001"),
        1,
        2**63 - 1,
        1,
        1.0,
    ),
]
_CLOCK_RESET_PAYLOADS = [
    b'{"transactionTimestamp": %d, "shopId": 1}' % seconds
    for seconds in (0, -1, -18_000)
]

_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"   ",
    b"null",
    b"42",
    b'"text"',
    b"{}",
    b"[]",
    b"[1, null]",
    b"\xff\xfe\x00",
    b'{"transactionTimestamp": "2024-10-24 10:00:00.000", "shopId": 1',
    b'{"transactionTimestamp": "2024-10-24 10:00:00.000", "note": "\xc3\x28"}',
    b'{"transactionTimestamp": null, "shopId": 1}',
    b'{"transactionTimestamp": "24/10/2024 10:00", "shopId": 1}',
    b'{"transactionTimestamp": "2024-02-30 10:00:00.000", "shopId": 1}',
    b'{"transactionTimestamp": "1729764000", "shopId": 1}',
    b'{"transactionTimestamp": 1729764000.5, "shopId": 1}',
    b'{"transactionTimestamp": 1729764000000000, "shopId": 1}',
    b'{"transactionTimestamp": true, "shopId": {"id": 1}, "amount": [1]}',
    b'{"TRANSACTIONTIMESTAMP": "2024-10-24 10:00:00.000", "ShopID": 2, "totalcost": 3}',
    b'{"sale": {"transactionTimestamp": "2024-10-24 10:00:00.000"}}',
    b'[7, {"transactionTimestamp": 1729764000, "shopId": "1", "amount": 2}, {"shopId": 1}, '
    b'{"transactiontimestamp": "2024-10-24T10:00:00.000Z", "totalCost": 1.5}]',
]
_INVALID_FIELDS = [
    {"shopId": "7"},
    {"shopId": 7.5},
    {"shopId": 2**31},
    {"productId": True},
    {"amount": [2]},
    {"totalCost": "9.99"},
    {"totalCost": 40},
    {"totalCost": 1e300},
    {"extra": {"shopId": 5}, " shopId": 5, "größe": "x" * 40_000},
]


def _random_arrival_time(rng: random.Random) -> datetime:
    hour = rng.choice([0, 2, 2, 2, 12, 22, 23, 23])
    minute = rng.choice([0, 0, 1, 4, 5, 6, 15, 30, 31, 55, 59])
    second = rng.choice([0, 0, 0, 4.999, 5, 30, 59.999])
    return rng.choice(_DATES) + timedelta(hours=hour, minutes=minute, seconds=second)


def _random_event_time(rng: random.Random, arrival_time: datetime) -> datetime:
    if rng.random() < 0.02:
        return arrival_time.replace(year=2000)
    return arrival_time - timedelta(seconds=rng.choice(_DELAY_SECONDS))


def _generate_till_records(rng: random.Random) -> list[tuple]:
    rows = []
    for record_id in range(-3, 900):
        arrival_time = _random_arrival_time(rng) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, 999])
        )
        event_time = _random_event_time(rng, arrival_time) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        cost = rng.choice(_COSTS if rng.random() < 0.95 else _INVALID_COSTS)
        values = [
            rng.choice(choices) for choices in (_SHOP_IDS, _PRODUCT_IDS, _AMOUNTS)
        ]
        row = (
            record_id,
            arrival_time,
            event_time if rng.random() < 0.95 else None,
            *values,
            cost,
        )
        rows += [row] * rng.choice([1] * 20 + [2, 5])
    return rows + _EXTREME_RECORDS


def _generate_payload(rng: random.Random, event_time: datetime, values: list) -> bytes:
    timestamps = [event_time.isoformat(" ", "milliseconds")] * 4 + [
        event_time.isoformat("T", "milliseconds") + "Z"
    ]
    if not event_time.microsecond:
        timestamps.append((event_time - datetime(1970, 1, 1)) // timedelta(seconds=1))
    field_names = ("transactionTimestamp", "shopId", "productId", "amount", "totalCost")
    fields = dict(zip(field_names, [rng.choice(timestamps), *values]))
    if rng.random() < 0.1:
        fields |= rng.choice(_INVALID_FIELDS)
    if rng.random() < 0.05:
        del fields[rng.choice(field_names[1:])]
    shuffled = dict(rng.sample(list(fields.items()), len(fields)))
    return json.dumps(
        shuffled, indent=rng.choice([None, 2]), ensure_ascii=False
    ).encode()


def _generate_log_lines(
    rng: random.Random, event_time: datetime, values: list
) -> list[str | None]:
    sale = f"Sale({event_time.isoformat(' ', 'milliseconds')},{','.join(map(str, values))})"
    line = f"INFO [send-(2)] sent {sale}"
    malformed = [
        None,
        line[:-3],
        f"{line}\n",
        f"WARN [send-1] retry {sale}",
        line.replace("-10-", "-13-"),
    ]
    return rng.choice([[line]] * 8 + [[], [line, line], [rng.choice(malformed)]])


def _generate_messages_and_log(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    deliveries = [
        (_random_arrival_time(rng), value) for value in _MALFORMED_PAYLOADS * 2
    ]
    log = []
    for _ in range(500):
        arrival_time = _random_arrival_time(rng)
        event_time = _random_event_time(rng, arrival_time)
        values = [
            rng.choice(choices)
            for choices in (_SHOP_IDS, _PRODUCT_IDS, _AMOUNTS, _COSTS)
        ]
        payload = _generate_payload(rng, event_time, values)
        deliveries += [
            (rng.choice([arrival_time, _random_arrival_time(rng)]), payload)
            for _ in range(rng.choice([0] * 9 + [3]))
        ]
        if rng.random() < 0.95:
            deliveries.append((arrival_time, payload))
        logged_at = arrival_time - timedelta(
            seconds=rng.choice([0, 0.001, 2, 300, 300.001, -0.001])
        )
        log += [
            (rng.randrange(3), logged_at, line)
            for line in _generate_log_lines(rng, event_time, values)
        ]

    next_offsets = {0: 2**16 - 100, 1: 0, 7: 2**40}
    messages = []
    for arrival_time, value in sorted(
        deliveries, key=lambda item: item[0] + timedelta(hours=rng.random() * 12)
    ):
        partition = rng.choice([0, 0, 0, 1, 7])
        next_offsets[partition] += rng.choice([1] * 30 + [2, 200_000])
        messages.append(
            make_envelope(next_offsets[partition], value, arrival_time, partition)
        )
    messages += [
        make_envelope(n, value, _DATES[n], 9)
        for n, value in enumerate(_CLOCK_RESET_PAYLOADS)
    ]
    for topic in ("SHOPS_RECORDS", "heartbeats"):
        messages += [
            make_envelope(offset, deliveries[-1][1], at("08:00"), 0, topic)
            for offset in (3, 4, 9)
        ]
    return messages, [(line_id, *line) for line_id, line in enumerate(log)]


def _generate_drafts(rng: random.Random) -> list[tuple]:
    def draw_value() -> float | None:
        return rng.choice([rng.random()] * 12 + _EDGE_CASE_DRAWS)

    return [
        (
            draft_id,
            _random_arrival_time(rng) + timedelta(microseconds=999),
            rng.choice([True, False, None]),
        )
        + (draw_value(), draw_value(), draw_value())
        for draft_id in range(400)
    ]


def _generate_price_changes(rng: random.Random) -> list[tuple]:
    timestamps = [
        at("1999-01-01 00:00"),
        at("2031-01-01 00:00"),
        *(_random_arrival_time(rng) for _ in range(4)),
    ]
    prices = [9.99, 15.0, 0.125, None]
    changes = [
        (
            change_id,
            rng.choice([1, 2, 3, 5, 8]),
            rng.choice(timestamps),
            rng.choice(prices),
        )
        for change_id in range(24)
    ]
    return changes + changes[:5]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    messages, log = _generate_messages_and_log(rng)
    time_zones = [
        "Europe/Berlin",
        "Asia/Kathmandu",
        "America/St_Johns",
        "europe/berlin",
        "+01:00",
        None,
    ]
    product_weights_by_shop = {
        1: [0.5, 0.5],
        2: [0, 0.25, 0, 0.5, 0.25],
        3: [0.5],
        2**31: [1],
    }
    return {
        "till_records": _generate_till_records(rng),
        "shop_messages": messages,
        "sender_log": log,
        "record_drafts": _generate_drafts(rng),
        "feed_ticks": [
            (
                tick_id,
                tick_id % 2,
                rng.choice([0, 1, 6, 7, 42, 84, -6]),
                _random_arrival_time(rng),
                mode,
            )
            for tick_id, mode in enumerate([True, True, True, False, None] * 20)
        ],
        "product_prices": [(1, 9.99), (2, 40.0), (3, 15.0), (4, 0.125), (9, 34.0)],
        "price_changes": _generate_price_changes(rng),
        "shop_weights": list(
            zip([1, 2, 3, 4, 5, 2**31], [0.0, 0.25, 0.25, 0.0, 0.25, 0.25], time_zones)
        ),
        "shop_product_weights": [
            (shop_id, product_id, weight)
            for shop_id, weights in product_weights_by_shop.items()
            for product_id, weight in enumerate(weights, 1)
        ],
        "amount_weights": [(3, 0.25), (1, 0.5), (2, 0.0), (4, 0.125)],
    }
