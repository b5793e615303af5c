"""Small synthetic input tables with edge cases and deliberately malformed rows.

Values are sampled from short lists so that duplicates, ties and key collisions are common.
"""

import datetime
import math
import random

from tests import feed

MONTHS = ["202505"] * 4 + [
    "202504",
    "202509",
    "202512",
    "202601",
    "202513",
    "2025-5",
    "0202505",
]
REGIONS = ["01110"] * 4 + [
    "1110",
    "01120",
    "02500",
    "a/b=c %41",
    "서울:[1]*",
    " 01110",
    "",
]
NAMES = ["솔빛"] * 4 + [
    " 솔빛 ",
    "솔빛\t",
    " 솔빛",
    "솔 빛",
    "Q&Z <\"a'>",
    "q&z",
    "",
    " ",
    None,
]
DISTRICTS = ["들샘동"] * 6 + [" 들샘동", "결새리", "", None]
AMOUNTS = [
    "41,250",
    " 41,250",
    "52,000",
    "2,147,483,647",
    "2,147,483,648",
    "0",
    "-5",
    "3.7",
    ",",
]
AREAS = ["84.5"] * 5 + [
    "84.50",
    "59.9",
    "60",
    "85",
    "1e2",
    "NaN",
    "Infinity",
    "84,97",
    "0",
    "-0.0",
]
FLOORS = ["3"] * 5 + [" 3 ", "+3", "03", "-1", "12", "B1", "3.7", "", None]
DAYS = ["7"] * 5 + ["07", " 7", "1", "30", "31", "0", "x", "", None]


def _random_item(rng: random.Random, month: str, region: str) -> dict:
    return feed.make_item(
        dealYear=rng.choice([month[:4]] * 12 + ["25", "10000", "1000", " ", None]),
        dealMonth=rng.choice([month[4:]] * 12 + ["4", "13", "2"]),
        dealDay=rng.choice(DAYS),
        aptNm=rng.choice(NAMES),
        dealAmount=rng.choice([*AMOUNTS, "41,250", "52,000", "", None]),
        excluUseAr=rng.choice([*AREAS, None]),
        floor=rng.choice(FLOORS),
        sggCd=rng.choice([region] * 8 + ["01110", " ", None]),
        umdNm=rng.choice(DISTRICTS),
        aptSeq=rng.choice(["1", " 1", "2", "3", "4", "5", "", None]),
        aptDong=rng.choice(["101", "102", " ", None]),
        buildYear=rng.choice(["1999", "2015", "-2147483648", "?", None]),
        dealingGbn=rng.choice(["직거래", "중개거래", None]),
        cdealType=rng.choice([" ", " ", "O", " O ", "o", None]),
        cdealDay=rng.choice([" ", "25.06.03", " 24.02.29", "25.02.29", "25.6.3", None]),
    )


def _random_partition_key(rng: random.Random) -> dict:
    return {"deal_ymd": rng.choice(MONTHS), "lawd_cd": rng.choice(REGIONS)}


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    """Return a random timestamp, often at a UTC day boundary, where report results can change."""
    return feed.days_after_month_end(
        rng.choice([-3, 0, 0, 5.7, 30 - 1e-9, 30, 119.9, 120, 197, 260])
    )


def _random_runs(rng: random.Random) -> list[dict]:
    start_times = [
        feed.days_after_month_end(day) for day in (0, 5, 29.9, -0.1, -1, 122, 214, 245)
    ]
    states = ["success"] * 4 + ["failed", "running", "Success"]
    return [
        {
            "run_id": run_id,
            "run_type": rng.choice(["scheduled", "manual"]),
            "interval_start": start,
            "started_at": start,
            "ended_at": start
            and rng.choice([start + datetime.timedelta(hours=1), None]),
            "run_state": "success" if run_id < 3 else rng.choice(states),
        }
        for run_id, start in enumerate([*start_times, None, *start_times[:3]])
    ]


def _random_api_pages(rng: random.Random) -> list[dict]:
    partition_key = _random_partition_key(rng)
    run_id = rng.choice([0, 0, 1, 2, 3, 5, 8, 99, None])
    fetch_fields = {**partition_key, "fetch_id": rng.randrange(40), "run_id": run_id}
    total_count = rng.choice([0, 1, 2, 3, 5, 5, 9])
    rows = []
    for page_no in range(
        rng.choice([0, 1, 1, 1, 1, 2]), math.ceil(total_count / 2) + 2
    ):
        for attempt in range(1, rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 5]) + 1):
            items = [
                _random_item(rng, *partition_key.values())
                for _ in range(rng.choice([0, 1, 2, 2, 2, 2]))
            ]
            valid_body = feed.make_page(items, total_count, size=2)
            status, body = rng.choice(
                [(200, valid_body)] * 14
                + [
                    (500, valid_body),
                    (503, "<html>busy"),
                    (None, None),
                    (200, None),
                    (200, valid_body[:-9]),
                ]
                + [
                    (200, feed.make_page(items, -1)),
                    (200, feed.make_page(items, "many", size=0)),
                ]
            )
            request_fields = {
                "page_no": page_no,
                "attempt": attempt,
                "fetched_at": _random_timestamp(rng),
            }
            rows += [
                feed.make_request(
                    body, **fetch_fields, **request_fields, status_code=status
                )
            ] * rng.randint(1, 2)
    return rows


def _random_upload(rng: random.Random) -> dict:
    partition_key = _random_partition_key(rng)
    items = [
        _random_item(rng, *partition_key.values()) for _ in range(rng.randint(1, 12))
    ]
    valid_body = feed.document(items)
    body = rng.choice(
        [valid_body] * 8
        + [feed.document(items, total_count) for total_count in (99, "x")]
        + [
            feed.document(payload)
            for payload in (items[0], [], None, [None, "x", items[0], {}])
        ]
        + [
            valid_body[:-2],
            valid_body + "}",
            '""',
            "",
            '{"response": {"header": {}}}',
            "[1]",
        ]
    )
    return feed.make_upload(body, **partition_key, landed_at=_random_timestamp(rng))


def _random_listing_snapshots(rng: random.Random) -> list[dict]:
    """Return snapshots of one region-month in which sales repeat, disappear, reappear and are corrected."""
    partition_key = _random_partition_key(rng)
    sales = [
        _random_item(rng, *partition_key.values()) for _ in range(rng.randint(1, 14))
    ]
    return [
        feed.listing(
            **partition_key,
            **sale | rng.choice([{}, {}, {"dealAmount": rng.choice(AMOUNTS)}]),
        )
        | {"fetched_at": fetched_at}
        for fetched_at in [_random_timestamp(rng) for _ in range(rng.randint(1, 5))]
        for sale in sales
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _random_trade(rng: random.Random) -> dict:
    month = rng.choice(
        ["2025-05"] * 2 + ["2024-05", "2025-03", "2025-04", "2025-11", "2026-01"]
    )
    areas = [84.5] * 9 + [59.0, 60.0, 85.0, 89.9, 0.0, math.nan, math.inf, None]
    deal_date = rng.choice([f"{month}-{rng.choice([1, 7, 7, 30]):02d}"] * 15 + [None])
    partition_overrides = [
        {"year": None},
        {"month": None},
        {"month": 13},
        {"year": 2025, "month": 5},
    ]
    return feed.make_trade(
        deal_date,
        apt_name=rng.choice(["솔빛"] * 5 + NAMES),
        deal_amount=rng.choice(
            [rng.randint(30, 70) * 1000] * 9 + [41_250, 2**31 - 1, 0, -5, None]
        ),
        exclusive_area=rng.choice(areas),
        floor_no=rng.choice([3, 3, 3, 12, -1, None]),
        sgg_code=rng.choice(["01110"] * 4 + [*REGIONS, None]),
        umd_name=rng.choice(DISTRICTS),
        **rng.choice([{}] * 30 + partition_overrides),
    )


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    trades = [_random_trade(rng) for _ in range(900)]
    return {
        "regions": [
            {"lawd_cd": code} for code in [*REGIONS[:5], *REGIONS[6:], "09999"]
        ],
        "job_runs": _random_runs(rng),
        "api_pages": [row for _ in range(150) for row in _random_api_pages(rng)],
        "raw_documents": [_random_upload(rng) for _ in range(160)],
        "raw_items": [row for _ in range(70) for row in _random_listing_snapshots(rng)],
        "curated_trades": [*trades, *trades[:60], {}, {}],
    }
