"""Tests that skew handling keeps results exact and that physical plans have the expected shape."""

import random
import re
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    median,
    row_number,
    spark_partition_id,
)

from marketsift.jobs import silver
from marketsift.market import Market
from marketsift.operators import payloads, skew
from marketsift.operators.bars import conform_prices, conform_prices_for_layout
from marketsift.operators.co_mentions import find_co_mentioned_pairs
from marketsift.operators.components import (
    label_connected_components,
    find_component_roots,
)
from marketsift.operators.features import filter_bars_with_lookback
from marketsift.operators.ranking import exact_median, with_group_position
from marketsift.operators.screen import price_history
from marketsift.operators.signals import SCORE, compute_signals_for_date
from marketsift.operators.skew import salted_join, with_key_aggregates
from marketsift.operators.spillover import spillover
from marketsift.operators.universe import filter_active_symbols
from marketsift.plans import indicators, news, signals
from marketsift.sources.inputs import Inputs
from marketsift.sources.scratch import materialize
from tests.builders import (
    make_arrow_table,
    make_article,
    make_bar,
    day,
    collect_sorted,
    make_df,
    listing,
    make_market,
    make_response,
)
from tests.comparison import assert_same_rows, run_reference_query

pytestmark = pytest.mark.usefixtures("as_if_large")

PAIRS_SCHEMA = "symbol_a string, symbol_b string, n_shared bigint"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def get_shuffle_keys(df: DataFrame) -> list[str]:
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in exchanges)


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame with one hot group and many duplicate values."""
    rng = random.Random(3)
    rows = [
        (
            i,
            rng.choice(["hot"] * 9 + [f"g{i % 30}"]),
            rng.choice([0.0, 0.0, None, rng.gauss(0, 1)]),
        )
        for i in range(2000)
    ]
    return make_df(spark, "id int, group string, value double", rows)


@pytest.mark.parametrize("groups", [["group"], []])
def test_group_position_matches_window_row_number(lopsided, groups):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*groups)
    expected = lopsided.withColumns(
        {
            "position": row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "group_size": count("*").over(window),
        }
    )
    assert_same_rows(with_group_position(lopsided, groups, order_by), expected)


def test_hot_group_is_ranked_across_multiple_tasks(spark, lopsided):
    partition_dfs = [
        spark.read.parquet(path)
        for path in with_group_position(
            lopsided, ["group"], ["value", "id"]
        ).inputFiles()
    ]
    assert max(df.count() for df in partition_dfs) < 2000 / 4


def test_exact_median_matches_builtin_median(lopsided):
    values_df = lopsided.selectExpr("id AS symbol", "group", "value + id % 2 AS value")
    expected = values_df.groupBy("group").agg(median("value").alias("median")).dropna()
    assert_same_rows(exact_median(values_df, ["group"], "value", "median"), expected)


def test_sharded_key_aggregates_match_window_aggregates(lopsided):
    aggregated_df = with_key_aggregates(lopsided, "group", "id", total=F.sum("id"))
    expected = lopsided.withColumn(
        "total", F.sum("id").over(Window.partitionBy("group"))
    )
    assert_same_rows(aggregated_df.select(expected.columns), expected)
    assert not re.search(
        "Broadcast|Limit|TakeOrdered", get_executed_plan(aggregated_df)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, lopsided, how):
    lookup_df = make_df(
        spark, "group string, tag int", [("hot", 1), ("hot", 2), ("g3", 3), ("no", 4)]
    )
    joined_df = salted_join(lopsided, lookup_df, "group", "id", how)
    assert_same_rows(joined_df, lopsided.join(lookup_df, "group", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_ties_across_partitions_get_the_same_rank(spark, awkward_folder):
    assert_same_rows(
        indicators.relative_strength_ranks(spark, awkward_folder),
        run_reference_query("relative_strength_ranks", awkward_folder),
    )


def test_co_mentions_are_exact_when_url_groups_are_split_into_blocks(spark):
    rng = random.Random(4)
    symbols = [f"S{i}" for i in range(40)]
    sizes = [40, 25, 25, 12] + [rng.randint(1, 4) for _ in range(60)]
    rows = [
        make_article(0, symbol, url=f"u{url_id}")
        for url_id, size in enumerate(sizes)
        for symbol in rng.sample(symbols, size)
    ]
    pairs_df = find_co_mentioned_pairs(
        make_df(spark, "news_articles", rows), block_size=3
    )
    assert_same_rows(
        pairs_df,
        run_reference_query(
            "co_mentioned_symbols",
            news_articles=make_arrow_table("news_articles", rows),
        ),
    )


def test_article_mentioning_all_symbols_is_counted_without_pair_explosion(spark):
    """Generating all pairs of these symbols would produce five billion rows."""
    market_wrap_df = spark.range(100_000).select(
        col("id").cast("string").alias("symbol"), lit("wrap").alias("url")
    )
    deal_df = make_df(
        spark, "symbol string, url string", [("1", "deal"), ("2", "deal")]
    )
    assert collect_sorted(find_co_mentioned_pairs(market_wrap_df.union(deal_df))) == [
        ("1", "2", 2, 2, 2, 1.0)
    ]


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample([f"C{i:03}" for i in range(100)], 100)
    pairs_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [(*sorted(pair), 2) for pair in [*pairwise(chain), ("X", "Y")]],
    )
    symbols_df = make_df(
        spark, "symbol string", [(symbol,) for symbol in [*chain, "X", "Y", "Z"]]
    )
    expected = [(symbol, "C000", 100) for symbol in sorted(chain)] + [
        ("X", "X", 2),
        ("Y", "X", 2),
        ("Z", "Z", 1),
    ]
    assert collect_sorted(label_connected_components(symbols_df, pairs_df)) == expected


def test_finds_component_roots_for_chain_and_hub_spanning_partitions(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(200, 300))]
    roots_df = find_component_roots(
        make_df(spark, "a bigint, b bigint", edges).repartition(8), 25
    )
    assert collect_sorted(roots_df) == (
        [(node, 0) for node in range(1, 100)]
        + [(node, 200) for node in (*range(201, 300), 500)]
    )


def test_spillover_matches_closed_form_for_sharded_hub_and_small_component(spark):
    pairs_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [("HUB", f"LEAF{i}", 2) for i in range(9)] + [("X", "Y", 5)],
    )
    scores_df = make_df(
        spark,
        f"symbol string, {SCORE} double",
        [("HUB", 3.0), ("X", 3.0), ("ALONE", 1.0)],
    )
    exposures_df = spillover(scores_df, pairs_df, damping=0.5, rows_per_shard=2)
    source_exposure = pytest.approx(2, abs=1e-6)
    neighbour_exposure = pytest.approx(1, abs=1e-6)
    assert collect_sorted(exposures_df, "symbol", "n_neighbours", "exposure") == [
        ("ALONE", 0, 1.0),
        ("HUB", 9, source_exposure),
        *((f"LEAF{i}", 1, neighbour_exposure) for i in range(9)),
        ("X", 1, source_exposure),
        ("Y", 1, neighbour_exposure),
    ]


def test_spillover_matches_direct_solution_for_long_chain_and_hub(spark):
    rng = random.Random(6)
    chain_edges = [(node, node + 1, rng.randint(2, 9)) for node in range(149)]
    hub_edges = [(150, node, rng.randint(2, 9)) for node in range(151, 400)]
    weights = np.zeros((400, 400))
    for src, dst, weight in chain_edges + hub_edges:
        weights[src, dst] = weights[dst, src] = weight
    base_scores = [rng.choice([0.0, rng.uniform(0, 4.5)]) for _ in range(400)]
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(400) - 0.85 * transition_matrix, 0.15 * np.array(base_scores)
    )

    pairs_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [(f"{a:03}", f"{b:03}", weight) for a, b, weight in chain_edges + hub_edges],
    )
    scores_df = make_df(
        spark,
        f"symbol string, {SCORE} double",
        [(f"{n:03}", base_scores[n]) for n in range(400)],
    )
    actual = collect_sorted(
        spillover(scores_df, pairs_df, rows_per_shard=40), "symbol", "exposure"
    )
    assert [exposure for _, exposure in actual] == pytest.approx(expected, abs=1e-6)


def test_raw_rows_are_pre_aggregated_before_shuffle_by_symbol(spark, sample_folder):
    signals_df = Market.from_folder(spark, sample_folder).signals()
    assert get_shuffle_keys(signals_df) == ["symbol", "symbol", "symbol, date"]
    assert re.search(
        r"Exchange hashpartitioning\(symbol#\d+, date.*\n.*partial_max",
        get_executed_plan(signals_df),
    )
    assert get_executed_plan(signals_df.where("passed")).count("ArrowEvalPython") == 1


def test_raw_rows_are_pre_aggregated_when_aqe_demotes_broadcast_join(
    landing, set_option
):
    """The universe fits the static broadcast threshold but exceeds the adaptive one at runtime."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "10m")
    set_option("spark.sql.adaptive.autoBroadcastJoinThreshold", "1")
    inputs = landing.deliver(
        bronze_prices=[make_bar("S0", i % 2, float(i)) for i in range(2_000)],
        bronze_universe=[listing(f"S{i}") for i in range(200)],
    )
    market = Market.from_folder(inputs.spark, inputs.folder)
    for df in (market.returns(), market.signals()):
        assert re.search(
            r"Exchange hashpartitioning\(symbol#\d+, date.*\n.*partial_max",
            get_final_adaptive_plan(df),
        )


def test_filter_active_symbols_preserves_rows_without_join_fan_out(spark):
    listings = [
        ("A", True),
        ("A", True),
        ("A", False),
        ("B", False),
        ("C", None),
        (None, True),
    ]
    universe_df = make_df(spark, "symbol string, is_active boolean", listings)
    df = make_df(
        spark, "symbol string, x int", [(symbol, 1) for symbol in [*"AABCD", None]]
    )
    assert collect_sorted(filter_active_symbols(df, universe_df)) == [
        ("A", 1),
        ("A", 1),
    ]


def test_final_stage_sorts_price_history_only_once(spark, sample_folder):
    market = Market.from_folder(spark, sample_folder)
    for df in (market.returns(), market.signals()):
        last_stage = get_executed_plan(df).partition("Exchange")[0]
        assert last_stage.count("Sort [") == 1


def test_price_scan_limits_input_split_size(spark, set_option, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "marketsift.sources.inputs.PRICE_SPLIT_BYTES", 8_000, raising=False
    )
    set_option("spark.sql.files.maxPartitionBytes", "1g")
    arrow_table = make_arrow_table(
        "bronze_prices", [make_bar(f"S{n}", n % 9, float(n)) for n in range(2_000)]
    )
    pq.write_table(arrow_table, tmp_path / "bronze_prices.parquet", row_group_size=100)
    snapshots_df = Inputs(spark, str(tmp_path)).read("bronze_prices")
    assert_same_rows(snapshots_df, arrow_table)
    assert (
        max(collect_sorted(snapshots_df.groupBy(spark_partition_id()).count(), "count"))
        <= 400
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    set_option("spark.sql.shuffle.partitions", "5")
    assert snapshots_df.repartition("symbol").rdd.getNumPartitions() == 5


def test_signals_from_bucketed_lake_need_no_shuffle(spark, lake, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    bucketed_lake = replace(lake, n_buckets=3)
    silver.build_universe(inputs.read("bronze_universe"), bucketed_lake)
    silver.build_prices(inputs.read("bronze_prices"), bucketed_lake)
    market = Market.from_lake(bucketed_lake)
    expected = run_reference_query("signal_backfill", awkward_folder)
    assert "Exchange" not in get_executed_plan(market.signals())
    assert "Exchange" not in get_executed_plan(
        compute_signals_for_date(market.bars(), day(280))
    )
    assert_same_rows(market.signals().select(expected.column_names), expected)


def test_daily_signals_avoid_python_udfs_and_push_down_date_filter(
    spark, sample_folder
):
    plan = get_executed_plan(
        compute_signals_for_date(
            Market.from_folder(spark, sample_folder).bars(), day(30)
        )
    )
    assert "Python" not in plan
    assert f"LessThanOrEqual(date,{day(30)})" in plan


def test_price_history_pushes_down_date_and_symbol_filters(spark, sample_folder):
    picks_df = make_df(
        spark, "symbol string, run_date date", [("A", day(30)), ("B", day(30))]
    )
    history_df = price_history(
        picks_df, Market.from_folder(spark, sample_folder).prices
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        history_df._jdf.queryExecution(), "formatted"
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert f"GreaterThanOrEqual(date,{day(30 - 365)})" in pushed_filters
    assert f"LessThanOrEqual(date,{day(30)})" in pushed_filters
    assert "In(symbol, [A,B])" in pushed_filters


def test_incremental_update_scores_only_bars_within_lookback(spark):
    bars_df = make_market(spark, [make_bar("A", 3 * i, 1.0) for i in range(400)]).bars()
    lookback_df = filter_bars_with_lookback(
        bars_df.withColumn("since", lit(day(3 * 398))), "since"
    )
    assert collect_sorted(lookback_df, "date") == [
        day(3 * i) for i in range(398 - 251, 400)
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_folder):
    plan = get_executed_plan(signals.screen_backfill(spark, sample_folder))
    assert re.search(
        r"Exchange hashpartitioning\(run_date.*\n.*WindowGroupLimit.*50, Partial", plan
    )


def test_article_texts_are_never_shuffled(spark, sample_folder):
    assert get_shuffle_keys(news.article_sentiment(spark, sample_folder)) == [
        "article_id, symbol, sentiment, sentiment_label"
    ]


def test_news_is_decoded_and_ranked_with_one_shuffle(spark, sample_folder):
    assert get_shuffle_keys(news.notable_headlines(spark, sample_folder)) == ["symbol"]


def test_daily_prices_are_written_with_one_shuffle(spark, lake, sample_folder):
    table = lake.silver_prices
    snapshots_df = Inputs(spark, sample_folder).read("bronze_prices")
    output_df = table._laid_out(
        conform_prices_for_layout(table.partitioning, snapshots_df)
    )
    assert get_shuffle_keys(output_df) == ["month, bucket"]
    assert get_executed_plan(output_df).count("Exchange") == 1


def test_large_month_is_split_and_hot_symbol_is_pre_aggregated_before_shuffle(
    spark, lake
):
    rows = [make_bar("HOT", i % 2, float(i), i % 9) for i in range(1_000)]
    rows += [
        make_bar(f"S{n}", n % 20, 1.0, snapshot)
        for n in range(600)
        for snapshot in (1, 2)
    ]
    rows += [make_bar(f"S{n}", 40, 1.0) for n in range(30)] + [
        make_bar(None, 0, 1.0),
        make_bar("HOT", None, 1.0),
    ]
    snapshots_df = make_df(spark, "bronze_prices", rows)
    bars_df = conform_prices_for_layout(
        lake.by_period("date"), snapshots_df, rows_per_file=200
    )
    assert re.search(
        r"hashpartitioning\(month#\d+, symbol.*\n.*partial_max",
        get_executed_plan(bars_df),
    )
    assert_same_rows(bars_df.drop("month"), conform_prices(snapshots_df))
    partition_counts_df = (
        bars_df.select("month", spark_partition_id())
        .distinct()
        .groupBy("month")
        .count()
    )
    (_, january_partitions), (_, february_partitions) = collect_sorted(
        partition_counts_df
    )
    assert january_partitions > 3 and february_partitions == 1


@pytest.mark.parametrize("max_keys, n_shuffles", [(2, 0), (1, 2)])
def test_latest_response_is_selected_without_sorting_payloads(
    spark, monkeypatch, max_keys, n_shuffles
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_keys)
    rows = [make_response(9, "A", "retried"), make_response(1, "A", "later", minute=1)]
    rows += [
        make_response(2, "B", "tied"),
        make_response(3, "B", "larger id"),
        make_response(4, "X", "no member"),
    ]
    responses_df = materialize(make_df(spark, "price_payloads", rows))
    calls_df = payloads.get_latest_price_calls(
        responses_df, make_df(spark, "symbol string", [("A",), ("B",)])
    )
    assert "payload" not in get_executed_plan(calls_df)
    latest_df = payloads.get_responses_for_calls(responses_df, materialize(calls_df))
    assert "Sort" not in get_executed_plan(latest_df)
    assert len(get_shuffle_keys(latest_df)) == n_shuffles
    assert collect_sorted(latest_df, "payload") == ["larger id", "later"]
