"""CLI tests that run in the shared Spark test session."""

import pytest

from marketsift.cli import main
from marketsift.errors import InvalidSettingsError
from marketsift.settings import Settings
from tests.builders import (
    make_bar,
    day,
    collect_sorted,
    listing,
    make_response,
    make_vendor_bar,
)


def test_loads_refreshes_and_screens_lake(spark, landing, lake, tmp_path, capsys):
    landing.deliver(
        bronze_universe=[listing("A", 1)],
        bronze_prices=[make_bar("A", 0, 10.0, 1), make_bar("A", 1, 11.0, 1)],
        member_payloads=[make_response(1, 1, [{"symbol": "A"}], 2)],
        price_payloads=[make_response(1, "A", [make_vendor_bar(2, 30)], 2)],
        news_payloads=[
            make_response(
                1, "A", [{"title": "Record day", "url": "https://news.example/1"}], 2
            )
        ],
    )
    input_args = ["--input", str(landing.path)]
    lake_args = ["--lake", lake.root]

    def run_cli(*args: str) -> str:
        assert main(args) == 0
        return capsys.readouterr().out

    run_cli("adopt", *input_args, *lake_args)
    run_cli("refresh", *input_args, *lake_args)
    assert "39.0" in run_cli("signals", *lake_args)
    assert "39.0" not in run_cli("screen", *lake_args, "--min-score", "2.6")
    assert "**[Record day](https://news.example/1)**" in run_cli(
        "symbol", "A", *input_args, *lake_args
    )

    run_cli("merge-prices", *lake_args)
    assert collect_sorted(lake.merged_prices.read(), "close") == [10, 11, 30]
    run_cli("backfill", *lake_args, "--start", str(day(1)), "--end", str(day(1)))
    assert collect_sorted(lake.signals.read(), "run_date") == [day(1)]
    run_cli("update-signals", *lake_args)
    assert collect_sorted(lake.signals.read(), "run_date") == [day(0), day(1), day(2)]

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"run_date = {day(1)}")
    export_args = [
        "bundles",
        *input_args,
        *lake_args,
        "--output",
        str(tmp_path / "out"),
    ]
    run_cli("--settings", str(settings_path), *export_args, "--closing", "Thanks.")
    (bundle,) = tmp_path.glob(f"out/run_date={day(1)}/symbol=A/*.txt")
    assert bundle.read_text(encoding="utf-8").endswith("\n\nThanks.\n")


def test_named_query_applies_settings_and_saves_output(spark, awkward_folder, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output_path = str(tmp_path / "gaps")
    settings_path.write_text("min_gap_atr = 4.0")
    query_args = [
        "query",
        "gap_atr_signals",
        "--input",
        awkward_folder,
        "--save-as",
        output_path,
    ]
    assert main(["--settings", str(settings_path), *query_args]) == 0
    assert (
        4
        <= min(map(abs, collect_sorted(spark.read.parquet(output_path), "gap_atr")))
        < 4.5
    )


def test_expected_failures_are_reported_in_one_line(lake, capsys):
    assert main(["screen", "--lake", lake.root]) == 1
    assert (
        capsys.readouterr().err
        == "marketsift: the daily price table is empty; refresh the lake first\n"
    )


@pytest.mark.parametrize(
    "text", ["min_rvoll = 3", "ret_lookback_days = 1", "min_rvol ="]
)
def test_rejects_invalid_settings(tmp_path, text):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    with pytest.raises(InvalidSettingsError):
        Settings.from_toml(str(path))
