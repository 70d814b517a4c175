"""Generators for small tables of edge cases: boundary values, nulls, ties, duplicates and extreme dates.

All data is synthetic, including the malformed request bodies and CSV files.
"""

import json
import random
from datetime import date, datetime, timedelta

from churn_spark.domain import LIFETIME
from tests.support import AS_OF

BOM = "\N{BYTE ORDER MARK}"

_EDGE_AMOUNTS = [None, 0, 0.01, 24.99, 25, 25.01, 49.99, 50, -50, 120.5, 999_999_999.99]
_EDGE_COUNTS = [None, -1, 0, 1, 1, 1, 2, 3, 40]
_FEATURE_VALUES = [
    0.0,
    0.05,
    0.1,
    0.25,
    1.5,
    30.0,
    90.0,
    91.0,
    400.0,
    5000.0,
    5000.01,
    20000.0,
    -3.0,
    1.5e7,
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(hours=23),
]
_BASE_TIMESTAMPS = [
    AS_OF,
    datetime(2025, 8, 1),
    datetime(2025, 5, 26),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 2, 1),
]
_DAYS_BACK = [-10, 0, 0, 1, 7, 30, 31, 60, 90, 91, 91, 121, 181, 182, 400]
_EDGE_DATES = [
    date(2025, 8, 24),
    date(2025, 6, 1),
    date(2025, 3, 2),
    date(2024, 3, 31),
    date(2024, 1, 7),
]


def _random_timestamp(rng: random.Random) -> datetime:
    return (
        rng.choice(_BASE_TIMESTAMPS)
        - timedelta(days=rng.choice(_DAYS_BACK))
        + rng.choice(_TIME_OFFSETS)
    )


def _maybe_inject_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_customer_key(rng: random.Random) -> tuple[int, int]:
    return rng.choice(
        [
            (1, 0),
            (rng.choice([1, 1, 2, -3]), rng.randrange(60)),
            (rng.randrange(4, 30), 7),
        ]
    )


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_summary_row(rng: random.Random) -> tuple:
    first_order_ts, latest_order_ts = (
        _maybe_inject_edge_case(rng, _random_timestamp(rng), None, datetime(1970, 1, 1))
        for _ in range(2)
    )
    return (
        *_random_customer_key(rng),
        first_order_ts,
        latest_order_ts,
        rng.choice(_EDGE_COUNTS),
        rng.choice(_EDGE_AMOUNTS),
    )


def _random_weekly_row(rng: random.Random) -> tuple:
    week_date = rng.choice(_EDGE_DATES) + timedelta(
        days=rng.choice([-91, -85, -84, -14, -7, -1, 0, 0, 1, 7, 35, 84, 91])
    )
    week_date = _maybe_inject_edge_case(
        rng, week_date, None, date(1970, 1, 1), date(2031, 1, 1)
    )
    return (
        *_random_customer_key(rng),
        week_date,
        rng.choice(_EDGE_COUNTS),
        rng.choice(_EDGE_AMOUNTS),
        rng.choice(_EDGE_AMOUNTS),
        rng.choice(_EDGE_COUNTS),
    )


def _random_order_row(rng: random.Random, tx_id: int) -> tuple:
    company_id, customer_id = _random_customer_key(rng)
    tx_ts = _maybe_inject_edge_case(
        rng,
        _random_timestamp(rng),
        None,
        datetime(1969, 12, 31, 23),
        datetime(2030, 1, 1),
    )
    measures = (
        rng.choice(_EDGE_AMOUNTS),
        rng.choice(_EDGE_AMOUNTS),
        rng.choice(_EDGE_COUNTS),
    )
    return (
        tx_id,
        company_id,
        _maybe_inject_edge_case(rng, customer_id, None),
        tx_ts,
        *measures,
        _random_timestamp(rng),
    )


def _random_request_row(rng: random.Random, request_id: int) -> tuple:
    edge_values = [
        None,
        True,
        "7d",
        "12,5",
        " 4.5 ",
        "1e2",
        "+.5",
        "",
        "NaN",
        [1],
        {"value": 1},
    ]
    payload = {
        name: _maybe_inject_edge_case(rng, rng.choice(_FEATURE_VALUES), *edge_values)
        for name in LIFETIME.features
    }
    body = json.dumps(
        dict(rng.sample(list(payload.items()), _maybe_inject_edge_case(rng, 5, 4)))
    )
    duplicate_key_body = body[:-1] + ', "days_since_last_order": 365}'
    body = _maybe_inject_edge_case(
        rng,
        body,
        None,
        "",
        "null",
        body[:-1],
        body + "x",
        f"[{body}]",
        body.upper(),
        duplicate_key_body,
    )
    return (
        request_id,
        datetime(2025, 8, 17)
        + rng.choice(_TIME_OFFSETS)
        + timedelta(hours=rng.randint(-2, 2)),
        body,
    )


def _random_upload_row(rng: random.Random, upload_id: int) -> tuple:
    extra_columns = rng.sample(
        ["customer_id", "note", "note", "churn_prediction", "segment"], rng.randrange(5)
    )
    header = [
        _maybe_inject_edge_case(rng, name, name, name, name.upper(), f'"{name}"')
        for name in LIFETIME.features
    ] + extra_columns
    rng.shuffle(header)

    def random_cell(name: str) -> str:
        if name in extra_columns:
            return rng.choice(
                [
                    "",
                    " 007 ",
                    "ミロ店",
                    '"a,b"',
                    '"say ""hi"""',
                    '"two\r\nlines"',
                    '""',
                    "back\\slash",
                ]
            )
        return _maybe_inject_edge_case(
            rng,
            str(rng.choice(_FEATURE_VALUES)),
            "",
            "",
            "",
            " 1e1 ",
            '"2"',
            "-.5",
            "5.",
            "inf",
        )

    records = [
        ",".join(map(random_cell, header[: _maybe_inject_edge_case(rng, None, 2)]))
        for _ in range(rng.randrange(6))
    ]
    lines = [
        ",".join(header),
        *(
            _maybe_inject_edge_case(rng, record, "", "", record + ",9")
            for record in records
        ),
    ]
    content = (
        _maybe_inject_edge_case(rng, "", BOM, "\n")
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\n"])
    )
    return (
        upload_id,
        AS_OF,
        "export.csv",
        _maybe_inject_edge_case(rng, content, "", BOM + "\r\n", content + '\n"open'),
    )


def _random_scoring_row(rng: random.Random, row_id: int) -> tuple:
    feature_values = [
        _maybe_inject_edge_case(
            rng, rng.choice(_FEATURE_VALUES), None, float("nan"), float("inf")
        )
        for _ in range(5)
    ]
    text_values = [
        None,
        "",
        " K-1 ",
        "k-1",
        'a "b", c',
        "line\nbreak",
        "ミロ店",
        "back\\slash",
    ]
    return row_id, rng.choice(text_values), *feature_values, rng.choice(text_values)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "customer_tx_summary": _add_duplicates(
            rng, [_random_summary_row(rng) for _ in range(400)]
        ),
        "customer_tx_weekly": _add_duplicates(
            rng, [_random_weekly_row(rng) for _ in range(2500)]
        ),
        "customer_tx_feed": _add_duplicates(
            rng, [_random_order_row(rng, tx_id) for tx_id in range(1500)]
        ),
        "score_requests": _add_duplicates(
            rng, [_random_request_row(rng, request_id) for request_id in range(300)]
        ),
        "score_uploads": [
            _random_upload_row(rng, upload_id) for upload_id in range(150)
        ],
        "scoring_rows": [_random_scoring_row(rng, row_id) for row_id in range(200)],
    }
