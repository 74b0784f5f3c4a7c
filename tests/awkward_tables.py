"""Edge-case input tables for tests. All data, including the malformed text, is synthetic."""

import json
import math
import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    make_article,
    make_bar,
    day,
    make_timestamp,
    listing,
    make_response,
    make_vendor_bar,
)

HOT = "HOT"
MEMBERS = [
    HOT,
    "hot",
    "HOT ",
    "",
    "007",
    "A/B=C%",
    'Q"\\',
    "ÄÖ",
    "Ａ",
    "😀",
    "FROZEN",
    "ONE",
    "STALE",
    "SPLIT",
]
MEMBERS += [f"S{index:02}" for index in range(14)]
SNAPSHOT_DAYS = [200, 240, 278, 280]

_TITLES = [
    None,
    "",
    " — ",
    "Upgraded",
    "strong strong...",
    "NOT STRONG\u00a0",
    "weak rally –",
    "Firm beats",
    "Surgery wing opens",
    "Record loss - probe widens.\n",
    "Société 发布 📈",
    "Shares plunge after lawsuit",
    "Board meets",
    "Board names chief",
    "Firm cuts guidance",
]
_TEXTS = [
    None,
    "",
    "\n",
    "estimates again",
    "one\r\ntwo\rthree\x0b\x1c\x85\u2028four\n\n",
    "é" * 400,
    "📈" * 401,
    "x" * 999 + "\r\n" + "y" * 3000 + " downgraded",
    "Trading was orderly.",
]
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "0",
    '"busy"',
    "<html>",
    "[1]",
    "[null]",
    "[[]]",
    '[{"date": "2025-',
    "[{'date': 1}]",
    '[{"a": 1}] trailing',
    '[{"a": 1}]]',
    '[{"a": 1}], [{"a": 1}]',
    '{"notice": "slow down"}',
]


def _generate_price_history(rng: random.Random, symbol: str) -> list[dict]:
    first_day, last_day = {"ONE": (280, 280), "STALE": (0, 150), HOT: (-120, 280)}.get(
        symbol, (rng.randrange(170), 280)
    )
    price, rows = rng.uniform(5, 500), []
    for day_number in range(first_day, last_day + 1):
        if day(day_number).weekday() > 4 or (
            day_number < last_day and rng.random() < 0.04
        ):
            continue
        if symbol != "FROZEN":
            price *= math.exp(
                0.01 * math.sin(day_number)
                + rng.gauss(0, rng.choice([0.01] * 9 + [0.08]))
            )
        split_factor = 4 if symbol == "SPLIT" and day_number < 230 else 1
        snapshot = min(
            snapshot_day for snapshot_day in SNAPSHOT_DAYS if snapshot_day >= day_number
        )
        row = make_bar(
            symbol,
            day_number,
            round(price * split_factor, 2),
            snapshot,
            adj_close=round(price, 2),
        )
        if symbol != "FROZEN":
            row["volume"] = int(rng.lognormvariate(21, 0.6))
            if rng.random() < 0.08:
                field = rng.choice(["open", "high", "low", "close", "adj_close"])
                row[field] = rng.choice(
                    [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
                )
            if rng.random() < 0.04:
                row["volume"] = rng.choice([None, 0, -5_000_000_000])
        rows.append(row)
    return rows


def _generate_bronze_prices(rng: random.Random) -> list[dict]:
    rows = [
        row
        for symbol in [*MEMBERS, "OUTSIDER"]
        for row in _generate_price_history(rng, symbol)
    ]
    for row in rng.sample([row for row in rows if row["symbol"] != "FROZEN"], 400):
        for revision_day in rng.choices(
            [
                snapshot_day
                for snapshot_day in SNAPSHOT_DAYS
                if day(snapshot_day) >= row["ingestion_date"]
            ],
            k=2,
        ):
            overrides = rng.choice(
                [
                    {},
                    {"close": None},
                    {"volume": 7},
                    {"close": round(rng.uniform(5, 500), 2)},
                ]
            )
            rows.append(row | overrides | {"ingestion_date": day(revision_day)})
    rows += [row for row in rows if row["symbol"] == HOT] * 8
    return rows + [make_bar("UNDATED", None, 1.0, 240), make_bar(HOT, None, 1.0, 260)]


def _generate_bronze_universe(rng: random.Random) -> list[dict]:
    rows = []
    for symbol in [*MEMBERS, "UNPRICED", None]:
        sector = rng.choice(
            ["Tech", "Tech", "Food", "Food", "ALL", "Unknown", "", None]
        )
        for snapshot in SNAPSHOT_DAYS:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                overrides = rng.choice(
                    [{}] * 6 + [{"name": None}, {"name": "Renamed"}, {"subsector": ""}]
                )
                rows.append(listing(symbol, snapshot, sector=sector, **overrides))
    return rows


def _generate_member_payloads(rng: random.Random) -> list[dict]:
    members = [
        {
            "symbol": symbol,
            "name": f"{symbol} Plc",
            "sector": "Tech",
            "subSector": "Chips",
        }
        for symbol in MEMBERS
    ]
    members += [
        {},
        {"Symbol": "CASE", "name": 12, "sector": True, "z": None, "é": [1]},
        members[0],
        {"symbol": "NEW"},
    ]
    ids, rows = count(), []
    for snapshot in (280, 281):
        for page in range(4):
            rows.append(make_response(next(ids), page, members[:1], snapshot))
            rows.append(make_response(next(ids), page, members[page::4], snapshot))
            rows.append(
                make_response(
                    next(ids), page, members, snapshot, minute=1, error="timeout"
                )
            )
        rows += [
            make_response(next(ids), rng.randrange(6), body, snapshot, minute=2)
            for body in _INVALID_PAYLOADS
        ]
        rows.append(
            make_response(next(ids), 0, [members[0], "stray"], snapshot, minute=3)
        )
    return rows


def _generate_price_payloads(rng: random.Random) -> list[dict]:
    valid_bars = [make_vendor_bar(281, 52.5), make_vendor_bar(280, 11.0)]
    malformed_bar = make_vendor_bar(
        279, open="1.5", high="NaN", low="n/a", close=[1], volume="1200.9"
    )
    bodies = _INVALID_PAYLOADS + [
        {"historical": None},
        {"historical": []},
        {"historical": {}},
        {"historical": json.dumps(valid_bars)},
        {"Historical": valid_bars},
        {"historical": [*valid_bars, 5]},
        [{}],
        [{"Date": "2025-01-01", "open": 1, "low": None}],
        [make_vendor_bar(0, date="2025-02-30")],
        [make_vendor_bar(0, date=20250101)],
        [make_vendor_bar(0, date="2025-01-01Z")],
        [*valid_bars, malformed_bar, {}],
        [*valid_bars, make_vendor_bar(279, adjClose=3)],
        [make_vendor_bar(281, adjClose=3, adj_close=None)],
        [make_vendor_bar(0, date=f"{day(281)}T23:30:00-05:00", volume=2**63 - 1)],
        "\n " + json.dumps(valid_bars * 2),
        [
            make_vendor_bar(281, volume=2**63, open="1e999"),
            make_vendor_bar(0, date=None, volume=-2.5, close=True),
        ],
    ]
    requests = [
        (symbol, snapshot)
        for snapshot in (280, 281, 282)
        for symbol in [*MEMBERS[:-1], "OUTSIDER"]
    ]
    bodies += [{"symbol": "WRONG", "historical": valid_bars}] * (
        len(requests) - len(bodies)
    )
    rng.shuffle(bodies)
    ids, rows = count(), []
    for (symbol, snapshot), body in zip(requests, bodies, strict=True):
        rows.append(
            make_response(
                next(ids),
                symbol,
                body,
                snapshot,
                minute=5,
                error=rng.choice([None] * 15 + [""]),
            )
        )
        rows.append(
            make_response(next(ids), symbol, [make_vendor_bar(1)], snapshot, minute=4)
        )
    return rows


def _generate_publication_time(rng: random.Random, day_number: int) -> str | None:
    date = day(day_number)
    time = f"{rng.randrange(0, 24, 2):02}:00:00"
    valid_timestamps = [f"{date} {time}"] * 6 + [
        f"{date}",
        f"{date}T{time}Z",
        f"{date}T{time}.25-05:00",
        f"{date} {time}+09:30",
    ]
    return rng.choice(
        valid_timestamps
        + [
            None,
            "",
            "3 hours ago",
            "2025-02-30",
            f"{date} 10:00",
            f" {date}",
            f"{date}\n",
        ]
    )


def _generate_article_fields(rng: random.Random, day_number: int) -> dict:
    return {
        "title": rng.choice(_TITLES),
        "text": rng.choice(_TEXTS),
        "publisheddate": _generate_publication_time(rng, day_number),
        "published_at": _generate_publication_time(rng, day_number),
        "site": rng.choice([None, "", "wire.example", "Wire.example", "unknown"]),
        "source": rng.choice([None, "desk.example"]),
    }


def _generate_news_payloads(rng: random.Random) -> list[dict]:
    def generate_item():
        fields = _generate_article_fields(rng, 279) | {
            "url": rng.choice([None, "", "https://news.example/x"])
        }
        fields["publishedDate"] = fields.pop("publisheddate")
        malformed_items = [
            None,
            7,
            json.dumps({"title": "quoted"}),
            {"Title": "case"},
            {"title": 12, "text": False},
        ]
        return rng.choice(
            [dict(rng.sample(list(fields.items()), 6))] * 60 + malformed_items
        )

    ids, rows = count(), []
    for symbol in MEMBERS[:-3]:
        items = [generate_item() for _ in range(rng.choice([0, 1, 1, 2, 5, 8, 60]))]
        rows.append(make_response(next(ids), symbol, [generate_item()], 280))
        rows.append(
            make_response(next(ids), symbol, rng.choice([items, {"items": items}]), 280)
        )
        rows.append(
            make_response(
                next(ids), symbol, [generate_item()], 280, minute=1, error="timeout"
            )
        )
    for index, body in enumerate(
        [
            *_INVALID_PAYLOADS,
            {"items": {"title": "alone"}},
            {"items": '[{"title": "quoted"}]'},
        ]
    ):
        rows += [
            make_response(next(ids), f"N{index}", [generate_item()], 279),
            make_response(next(ids), f"N{index}", body, 280),
        ]
    return rows + [make_response(next(ids), MEMBERS[-1], None, 280, error="refused")]


def _generate_news_articles(rng: random.Random) -> list[dict]:
    ids, rows = count(-5), []
    for story_id in range(500):
        start = rng.randrange(len(MEMBERS))
        symbols = rng.choice(
            [[HOT]] * 3
            + [[MEMBERS[start]]] * 3
            + [MEMBERS[start : start + 2], ["OUTSIDER"]]
        )
        url = rng.choice([f"https://news.example/{story_id}"] * 10 + [None, ""])
        day_number = rng.choice([rng.randrange(60, 283), rng.randrange(274, 281)])
        for symbol in symbols * rng.choice([1, 1, 1, 2]):
            fetched_at = make_timestamp(day_number + rng.choice([0, 0, 1, 20]), 23.5)
            rows.append(
                make_article(
                    next(ids),
                    symbol,
                    url=url,
                    fetched_at=fetched_at,
                    **_generate_article_fields(rng, day_number),
                )
            )
    rows += [
        make_article(next(ids), symbol, "Market wrap", url="https://news.example/wrap")
        for symbol in MEMBERS[::2]
    ]
    return rows + rng.sample(rows, 60)


def _generate_earnings_reports(rng: random.Random) -> list[dict]:
    eps_values = [None, math.nan, math.inf, 0.0, -1.0, -1.1, 1.0, 1.1, 0.9, 1.05]
    return [
        {
            "report_id": report_id,
            "symbol": rng.choice([*MEMBERS, HOT, HOT, "UNPRICED"]),
            "period_end": rng.choice([None, day(89), day(180), day(272)]),
            "announced_at": (
                make_timestamp(rng.randrange(140, 284), rng.choice([0, 19.99, 20, 22]))
                if report_id % 9
                else None
            ),
            "eps_actual": rng.choice(eps_values),
            "eps_estimate": rng.choice(eps_values),
            "ingestion_date": day(rng.choice(SNAPSHOT_DAYS)),
        }
        for report_id in range(300)
    ]


def _generate_screen_requests(rng: random.Random) -> list[dict]:
    dates = [
        None,
        "",
        " ",
        "latest",
        "2025-02-30",
        "1999-01-01",
        f"{day(279)} ",
        f" {day(279)}",
        f"{day(279)}\n",
    ]
    dates += [
        f"{day(day_number)}{time}"
        for day_number in range(272, 281)
        for time in ("", "T09:30", " noon")
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": make_timestamp(281),
            "run_date": rng.choice(dates),
            "min_score": rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                    -1.0,
                    0.0,
                    0.3,
                    0.1 + 0.2,
                    0.3000004,
                    1.5,
                ]
            ),
            "symbol": rng.choice(
                [None, None, HOT, "hot", "", "FROZEN", "ONE", "OUTSIDER"]
            ),
        }
        for request_id in range(400)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables, each in random row order, and return the folder."""
    rng = random.Random(seed)
    tables = {
        "bronze_prices": _generate_bronze_prices(rng),
        "bronze_universe": _generate_bronze_universe(rng),
        "member_payloads": _generate_member_payloads(rng),
        "price_payloads": _generate_price_payloads(rng),
        "news_payloads": _generate_news_payloads(rng),
        "news_articles": _generate_news_articles(rng),
        "earnings_reports": _generate_earnings_reports(rng),
        "screen_requests": _generate_screen_requests(rng),
    }
    tones = ["positive", "negative", "neutral", "Positive", None]
    tables["article_labels"] = [
        {"article_id": article_id, "tone": rng.choice(tones)}
        for article_id in range(0, 900, 3)
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
