"""Tests for ingestion, the restartable refresh and the outputs of a daily run."""

import json
from pathlib import Path

import pytest

from marketsift.errors import NoDataError
from marketsift.jobs import ingest, refresh
from marketsift.settings import Settings
from tests.builders import (
    LandingZone,
    make_bar,
    day,
    collect_sorted,
    make_df,
    make_response,
    make_vendor_bar,
)

MEMBERS = [
    {"symbol": "A", "name": "A Corp", "founded": 1999, "tags": ["x"]},
    {"symbol": "B"},
]
PRICE_JUMP_BARS = [
    make_vendor_bar(0, 10),
    make_vendor_bar(1, 11),
    make_vendor_bar(2, 30),
]


def test_universe_ingest_preserves_extra_fields_and_records_rejected_pages(
    landing, lake
):
    pages = [
        make_response(1, 1, MEMBERS),
        make_response(2, 1, "[", minute=1),
        make_response(3, 2, MEMBERS, error="timeout"),
    ]
    universe_df = ingest.ingest_universe(landing.deliver(member_payloads=pages), lake)
    assert {row.symbol: row.extra_fields for row in universe_df.collect()} == {
        "A": {"founded": "1999", "tags": '["x"]'},
        "B": {},
    }
    assert collect_sorted(lake.rejected_pages.read(), "page_no", "error") == [
        (2, "timeout")
    ]


def test_ingest_without_usable_responses_preserves_existing_snapshots(
    spark, landing, lake, tmp_path
):
    invalid_inputs = LandingZone(spark, tmp_path / "broken").deliver(
        member_payloads=[make_response(1, 1, [])],
        price_payloads=[make_response(1, "A", "<html>")],
    )
    with pytest.raises(NoDataError, match="no snapshot"):
        ingest.ingest_prices(invalid_inputs, lake)
    refresh.refresh_lake(
        landing.deliver(
            member_payloads=[make_response(1, 1, MEMBERS)],
            price_payloads=[make_response(1, "A", PRICE_JUMP_BARS)],
        ),
        lake,
    )
    for job in (ingest.ingest_universe, ingest.ingest_prices):
        with pytest.raises(NoDataError, match="usable"):
            job(invalid_inputs, lake)
    assert (lake.bronze_universe.read().count(), lake.bronze_prices.read().count()) == (
        2,
        3,
    )
    assert collect_sorted(
        lake.rejected_prices.read(), "symbol", "reason", "payload"
    ) == [
        ("A", "bad_json", "<html>"),
        ("B", "no_response", None),
    ]


def test_payload_with_extra_closing_bracket_is_rejected_as_invalid_json(landing, lake):
    # Both malformed payloads are synthetic.
    inputs = landing.deliver(
        member_payloads=[
            make_response(1, 1, MEMBERS),
            make_response(2, 1, '[{"symbol":"BAD"}],[]]'),
        ],
        price_payloads=[
            make_response(1, "A", [make_vendor_bar(0, volume="1199.99999999999999")]),
            make_response(2, "B", f"{json.dumps(PRICE_JUMP_BARS)},[]]"),
        ],
    )
    assert collect_sorted(ingest.ingest_universe(inputs, lake), "symbol") == ["A", "B"]
    assert collect_sorted(ingest.ingest_prices(inputs, lake), "symbol", "volume") == [
        ("A", 1199)
    ]
    assert collect_sorted(lake.rejected_prices.read(), "symbol", "reason") == [
        ("B", "bad_json")
    ]


def test_refresh_keeps_former_members_inactive(landing, lake):
    inputs = landing.deliver(
        member_payloads=[
            make_response(1, 1, MEMBERS, 99),
            make_response(2, 1, MEMBERS[:1]),
        ],
        price_payloads=[make_response(1, "A", PRICE_JUMP_BARS)],
    )
    refresh.refresh_lake(inputs, lake, Settings(retire_former_members=True))
    assert collect_sorted(lake.silver_universe.read(), "symbol", "is_active") == [
        ("A", True),
        ("B", False),
    ]


def test_rerun_overwrites_same_day_snapshot_and_clears_resolved_rejects(
    spark, landing, lake
):
    lake.bronze_prices.write(
        make_df(
            spark,
            "bronze_prices",
            [make_bar("KEPT", 0, 1.0, 99), make_bar("REPLACED", 0, 1.0, 100)],
        )
    )
    inputs = landing.deliver(
        member_payloads=[make_response(1, 1, MEMBERS)],
        price_payloads=[make_response(1, "A", PRICE_JUMP_BARS[:1])],
    )
    ingest.ingest_universe(inputs, lake)
    assert collect_sorted(ingest.ingest_prices(inputs, lake), "symbol") == ["A"]
    assert collect_sorted(lake.rejected_prices.read(), "symbol") == ["B"]

    ingest.ingest_prices(
        landing.deliver(
            price_payloads=[make_response(2, "B", {"historical": PRICE_JUMP_BARS[:1]})]
        ),
        lake,
    )
    assert collect_sorted(lake.bronze_prices.read(), "symbol") == ["A", "B", "KEPT"]
    assert lake.rejected_prices.read().isEmpty()
