"""Tests for historical reports with point-in-time news, and card and caption edge cases."""

from dataclasses import replace
from pathlib import Path

import pytest

from marketsift.cli import main
from marketsift.jobs import silver
from tests.builders import (
    make_article,
    make_bar,
    day,
    make_df,
    make_timestamp,
    listing,
    make_response,
)

PICKS_SCHEMA = "symbol string, run_date date"


def make_published_article(
    article_id: int, day_number: int, hours: float, title: str, **overrides
) -> dict:
    published_at = f"{make_timestamp(day_number, hours):%F %T}"
    return make_article(article_id, "A", title, publisheddate=published_at, **overrides)


def make_price_jump_bars(symbol: str) -> list[dict]:
    """Return bars that pass the screen only on days 10 and 40."""
    return [
        make_bar(symbol, n, close)
        for n, close in {0: 10.0, 1: 11.0, 10: 50.0, 40: 900.0}.items()
    ]


def test_cli_uses_current_news_unless_news_days_is_set(spark, landing, lake, capsys):
    past_article, current_article = (
        {"title": f"Of day {n}", "publishedDate": str(day(n))} for n in (9, 99)
    )
    landing.deliver(
        news_articles=[make_published_article(1, 8, 0, "Of day 8")],
        news_payloads=[
            make_response(1, "A", [past_article], 9),
            make_response(2, "A", [current_article]),
        ],
    )
    silver.build_prices(
        make_df(spark, "bronze_prices", make_price_jump_bars("A")), lake
    )
    silver.build_universe(make_df(spark, "bronze_universe", [listing("A")]), lake)
    input_args = ["--input", str(landing.path)]
    lake_args = ["--lake", lake.root]

    def run_and_get_titles(command: str, *options: str) -> list[str]:
        common_args = [
            *lake_args,
            "--output",
            f"{lake.root}/out",
            "--run-date",
            str(day(10)),
        ]
        assert main([command, "A", *common_args, *options]) == 0
        lines = (
            Path(capsys.readouterr().out.strip())
            .read_text(encoding="utf-8")
            .split("\n")
        )
        return [line.partition(": ")[2] for line in lines if line.startswith("  Title")]

    assert main(["backfill-reports", *lake_args]) == 1
    steps = (
        ["adopt-news", *input_args],
        ["refresh-news", *input_args],
        ["fold-news"],
        ["backfill-reports"],
    )
    for command in steps:
        assert main([*command, *lake_args]) == 0
    assert run_and_get_titles("bundle", *input_args) == ["Of day 99"]
    assert run_and_get_titles("bundle", *input_args, "--news-days", "1") == ["Of day 9"]
    assert run_and_get_titles("stored-bundle") == ["Of day 9", "Of day 8"]
