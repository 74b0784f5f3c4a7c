"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit, split, transform

from marketsift.functions import dates, json_bodies, linear, numeric, sentiment, text
from tests.builders import day, make_df, make_timestamp


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        result_df = make_df(
            spark, f"value {data_type}", [(value,) for value in cases]
        ).select(column_fn(col("value")))
        assert (
            dict(zip(cases, result_df.toArrow()[0].to_pylist(), strict=True)) == cases
        )

    return assert_cases


def test_numeric_parsers_accept_only_decimal_strings(check):
    invalid = dict.fromkeys(
        [None, "", "n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "true"]
    )
    check(
        numeric.parse_double,
        {"1.5": 1.5, "-.5": -0.5, "2e3": 2000.0, " 7 ": 7.0} | invalid,
    )
    longs = {
        "1200.0": 1200,
        "-2.9": -2,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    check(numeric.parse_long, longs | invalid)


def test_parse_long_truncates_without_precision_loss(check):
    check(
        numeric.parse_long,
        {
            "1199.99999999999999": 1199,
            "9007199254740993.0": 9007199254740993,
            "9.007199254740993e15": 9007199254740993,
            f"{2**63 - 1}.9": 2**63 - 1,
            f"{-(2**63) - 1}.0": None,
            "-.9": 0,
            "1e-999999999": 0,
        },
    )


def test_missing_values_fail_thresholds_and_score_zero(check):
    check(
        lambda value: numeric.meets_threshold(value, 2),
        {1.9999996: True, 1.999999: False, None: False},
        "double",
    )
    check(
        lambda value: numeric.capped(value, 4),
        {9.0: 4.0, -1.0: -1.0, None: 0.0},
        "double",
    )
    check(
        numeric.finite,
        {math.nan: None, math.inf: None, -math.inf: None, -1.0: -1.0},
        "double",
    )


def test_dates_must_be_valid_and_complete(check):
    valid = dict.fromkeys(
        ["2025-01-02", "2025-01-02 noon", "2025-01-02T23:59:59-11:00"], day(1)
    )
    invalid = [
        None,
        "",
        "2025",
        "2025-1-2",
        "2025-02-30",
        " 2025-01-02",
        "2025-01-02T",
        "2025-01-02\n",
        "0000-01-01",
    ]
    check(dates.parse_date, valid | dict.fromkeys(invalid))


def test_timestamps_default_to_midnight_and_utc(check):
    valid = {
        "2025-01-02": make_timestamp(1),
        "2025-01-02 06:30:00": make_timestamp(1, 6.5),
        "2025-01-02T06:30:00.25Z": make_timestamp(1, 6.5) + dt.timedelta(seconds=0.25),
        "2025-01-02 22:00:00-05:00": make_timestamp(2, 3),
        "2025-03-09 02:30:00": dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.UTC),
    }
    invalid = [
        None,
        "2025-01-02 06:30",
        "2025-01-02 24:00:00",
        "2025-01-02Z",
        "2025-01-02 06:30:00 EST",
    ]
    check(dates.parse_timestamp, valid | dict.fromkeys(invalid))


def test_date_arithmetic_ignores_session_time_zone(check):
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.UTC)
    check(
        dates.utc_date,
        {make_timestamp(1, 0.5): day(1), before_epoch: before_epoch.date()},
        "timestamp",
    )
    check(
        lambda ts: dates.add_hours(ts, 48),
        {make_timestamp(66, 12): make_timestamp(68, 12)},
        "timestamp",
    )
    check(dates.week_start, {day(4): day(-2), day(5): day(5)}, "date")


def test_is_json_requires_single_well_formed_value(check):
    valid = ["[]", " {} ", "null", "0", '"text"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "[1,]",
        "[NaN]",
        "{'a': 1}",
        "[1] x",
        "[1]]",
        "[1], [2]",
        '[{"symbol": "BAD"}],[]]',
        '[{"title": "a"}],null] <html>',
        '{"a": "\\q"}',
        '["cut',
    ]
    check(
        json_bodies.is_json, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_parse_records_preserves_positions_and_serializes_non_strings_as_json(check):
    check(
        lambda body: transform(
            json_bodies.parse_records(body, "items"), lambda record: record["a"]
        ),
        {
            '[{"a": "x"}, {"A": "y"}, {"a": null}]': ["x", None, None],
            '\n{"items": [{"a": 1.0}, {"a": {"z": [1, true]}}]}': [
                "1.0",
                '{"z":[1,true]}',
            ],
            '{"items": [5, "{\\"a\\": 1}", {"a": "x"}]}': [None, None, "x"],
            '{"a": "x"}': None,
            '{"items": {"a": "x"}}': None,
            '[{"a": "x"}] and more': None,
            '[{"a": "x"}],[]]': None,
            '[{"a": "x"}],null] <html>': None,
            '{"items": [{"a": "x"}]},{}]': None,
            '{"items": "[{\\"a\\": 1}]"}': None,
            '[5, {"a": "one", "x": 1, "x": 2}, {"a": "two"}]': [None, "one", "two"],
            '[5, {"a": 100.0}, {"a": {"b": 1, "a": 2}}]': [
                None,
                "100.0",
                '{"b":1,"a":2}',
            ],
            '[[{"a": 1}], null, "\\":", {"a": "\\\\"}]': [None, None, None, "\\"],
        },
    )


def test_number_formatting_matches_python(check):
    values = [0.0, -0.0001, 0.125, 2.675, -1234567.891, 1e15, 0.99995]
    check(
        lambda value: text.format_fixed_point(value, 2),
        {value: f"{value:.2f}" for value in values},
        "double",
    )
    check(
        lambda value: text.percentage(value, signed=True),
        {value: f"{value:+.2%}" for value in values},
        "double",
    )
    check(text.percentage, {None: None}, "double")


def test_snippets_count_code_points(check):
    check(
        lambda value: text.snippet(value, 3),
        {"📈📈📈": "📈📈📈", "📈📈📈📈": "📈📈📈…", "": "", None: None},
    )


def test_indent_handles_all_line_separators(check):
    samples = [
        "a",
        "\n",
        "a\n\n",
        "a\r\n",
        "a\r\nb\rc\n\rd",
        "a\x0bb\x0cc\x1cd\x1ee\x1ff\x85g\u2028h\u2029",
    ]
    check(
        lambda value: text.indent(value, "> "),
        {s: "\n".join(f"> {line}" for line in s.splitlines()) for s in samples},
    )


def test_clean_headline_strips_only_trailing_separators(check):
    check(
        text.clean_headline,
        {"A - b. –\u00a0—\n": "A - b", "...": "", "Up 5%!": "Up 5%!", "Wait…": "Wait…"},
    )


def test_sentiment_counts_each_phrase_once_as_a_substring(check):
    def score_article(title_and_body):
        title, body = (get(split(title_and_body, r"\|"), index) for index in (0, 1))
        return sentiment.sentiment_score(sentiment.article_content(title, body))

    keyword_at_end = "|" + "filler " * 5000 + "lawsuit"
    cases = {
        "Upgraded": 2,
        "strong strong": 1,
        "not strong": 1,
        "weak rally": 0,
        "SURGERY": 1,
        None: 0,
    }
    check(
        score_article,
        cases | {"beats|estimates": 1, "beats |estimates": 0, keyword_at_end: -1},
    )


def test_sentiment_accepts_custom_lexicon(check):
    lexicon = sentiment.Lexicon(positive=("hausse",), negative=("baisse", "perte"))
    check(
        lambda value: sentiment.sentiment_score(value, lexicon),
        {"strong": 0, "baisse et perte": -2},
    )


def test_ridge_solution_matches_numpy(spark):
    data = np.random.default_rng(0).normal(size=(30, 3)) * [1, 100, 0]
    moments = make_df(spark, "a double, b double, c double", data.tolist()).agg(
        *linear.covariances("abc"),
        *(
            lit(value).alias(name)
            for name, value in zip("pqr", [1.0, -2.0, 3.0], strict=True)
        ),
    )
    solution = (
        linear.solve_ridge(moments, "abc", lit(0.5), "pqr", "xyz")
        .select(*"xyz")
        .first()
    )
    assert list(solution) == pytest.approx(
        np.linalg.solve(np.cov(data.T, bias=True) + 0.5 * np.eye(3), [1, -2, 3])
    )
