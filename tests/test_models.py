"""Test the ML models against exact solutions or evaluate them on held-out data."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import upper

from marketsift.jobs import training
from marketsift.kernels import matrices
from marketsift.market import Market
from marketsift.models import next_bar, themes, tone
from marketsift.models import similar_movers as movers
from marketsift.models.clusters import symbol_clusters
from marketsift.models.factors import factor_shares
from marketsift.models.similar_movers import PeerSearchConfig, similar_movers
from marketsift.operators.news import stories_with_text
from marketsift.operators.universe import conform_universe
from marketsift.plans import models
from marketsift.sources.inputs import Inputs
from tests.builders import (
    make_article,
    make_bar,
    day,
    collect_sorted,
    make_df,
    make_timestamp,
    listing,
    make_market,
)
from tests.comparison import assert_same_rows, run_sql, run_reference_query


def get_latest_dates(folder: str, count: int) -> list:
    return sorted(run_reference_query("available_dates", folder)["date"].to_pylist())[
        -count:
    ]


def normalize_rows(vectors: pd.DataFrame) -> pd.DataFrame:
    centred = vectors.sub(vectors.mean(axis=1), axis=0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def compute_exact_profiles(folder: str) -> pd.DataFrame:
    returns = (
        run_reference_query("signal_backfill", folder)
        .to_pandas()
        .pivot(index="symbol", columns="run_date", values="ret_1d")
    )
    vectors = (
        returns.reindex(columns=get_latest_dates(folder, 60))
        .dropna(thresh=30)
        .clip(-0.2, 0.2)
        .fillna(0)
    )
    return normalize_rows(vectors[vectors.nunique(axis=1) > 1])


def generate_random_profiles(n_symbols: int) -> pd.DataFrame:
    noise = np.random.default_rng(5).normal(size=(n_symbols, 60))
    return normalize_rows(
        pd.DataFrame(noise, index=[f"S{number:04}" for number in range(n_symbols)])
    )


def make_profiles_df(spark, profiles: pd.DataFrame):
    schema = pa.schema({"symbol": pa.string(), "profile": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.table([list(profiles.index), profiles.to_numpy().tolist()], schema=schema)
    )


def compute_recall(peers: pd.DataFrame, profiles: pd.DataFrame) -> float:
    """Validate the peer list and return recall@5, counting ties with the exact fifth peer as hits."""
    similarities = (profiles @ profiles.T).mask(
        np.eye(len(profiles), dtype=bool), -np.inf
    )
    n_peers = min(5, len(profiles) - 1)
    peers = peers.sort_values(["symbol", "peer_rank"])
    assert peers.peer_rank.tolist() == list(range(1, n_peers + 1)) * len(profiles)
    assert not peers.duplicated(["symbol", "peer_symbol"]).any()
    assert peers.groupby("symbol").similarity.is_monotonic_decreasing.all()
    expected = [
        similarities.at[pair]
        for pair in zip(peers.symbol, peers.peer_symbol, strict=True)
    ]
    assert peers.similarity.tolist() == pytest.approx(expected, abs=1e-9)
    kth_similarity = similarities.apply(
        lambda row: row.nlargest(n_peers).iloc[-1], axis=1
    )
    return (peers.similarity >= peers.symbol.map(kth_similarity) - 1e-6).mean()


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_report(model_folder) -> list[dict]:
    files = (model_folder / "report").glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_similar_movers_meets_recall_target(spark, folder):
    peers = models.approx_similar_movers(spark, folder).toPandas()
    assert compute_recall(peers, compute_exact_profiles(folder)) >= 0.85


def test_similar_movers_handles_noise_duplicates_and_skewed_buckets(spark, as_if_large):
    profiles = generate_random_profiles(600)
    profiles.iloc[:200] = profiles.iloc[0]
    config = PeerSearchConfig(candidates_per_block=40, seekers_per_block=150)
    assert (
        compute_recall(
            similar_movers(make_profiles_df(spark, profiles), config).toPandas(),
            profiles,
        )
        >= 0.85
    )


def test_similar_movers_finds_peers_for_anticorrelated_symbol(spark):
    profiles = generate_random_profiles(200)
    profiles = normalize_rows(profiles.iloc[0] + 0.01 * profiles)
    profiles.iloc[0] *= -1
    assert (
        compute_recall(
            similar_movers(make_profiles_df(spark, profiles)).toPandas(), profiles
        )
        >= 0.85
    )


def test_search_pass_with_few_queries_shuffles_only_probed_buckets(spark, monkeypatch):
    centroids = generate_random_profiles(20)
    noise = generate_random_profiles(621)[20:]
    profiles = normalize_rows(0.01 * noise + centroids.to_numpy()[np.arange(601) % 20])
    profiles.iloc[0] = noise.iloc[0]
    search_buckets = movers._search_buckets
    index_fractions = []

    def search_buckets_spy(queries, index, config):
        n_rows, n_tables = index.selectExpr(
            "count(*)", "count(DISTINCT bucket >> 4)"
        ).first()
        index_fractions.append(n_rows / (n_tables * len(profiles)))
        return search_buckets(queries, index, config)

    monkeypatch.setattr(movers, "_search_buckets", search_buckets_spy)
    assert (
        compute_recall(
            similar_movers(make_profiles_df(spark, profiles)).toPandas(), profiles
        )
        >= 0.85
    )
    assert index_fractions[0] == 1 and 0 < max(index_fractions[1:]) < 0.25


def test_profiles_are_shuffled_per_pass_not_per_hash_table(spark):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    profiles = generate_random_profiles(600)
    bytes_before = get_shuffle_write_bytes()
    # This small bucket size requires about 80 hash tables, which fit into four or five passes.
    peers = similar_movers(
        make_profiles_df(spark, profiles), PeerSearchConfig(bucket_rows=4)
    ).toPandas()
    assert get_shuffle_write_bytes() - bytes_before < 80 * profiles.to_numpy().nbytes
    assert compute_recall(peers, profiles) >= 0.85


def test_block_search_finds_top_peers_meeting_threshold_in_shared_buckets(monkeypatch):
    monkeypatch.setattr(matrices, "_CELLS_PER_PRODUCT", 50)
    monkeypatch.setattr(matrices, "_MAX_PENDING_MATCHES", 100)
    profiles = generate_random_profiles(80)
    buckets = np.random.default_rng(6).integers(4, size=(80, 3)) + [0, 4, 8]
    thresholds = [None, 0.2] * 40
    block = pa.table(
        [
            list(profiles.index),
            profiles.to_numpy().tolist(),
            buckets.tolist(),
            thresholds,
        ],
        names=["symbol", "profile", "buckets", "to_beat"],
    )
    # A batch boundary may split a symbol's buckets across two rows.
    parts = [
        block.set_column(2, "buckets", [part.tolist()])
        for part in np.hsplit(buckets, [1])
    ]
    matches = matrices.find_top_matches(block, pa.concat_tables(parts), 5).to_pandas()
    shares_bucket = (buckets[:, None] == buckets).any(axis=2) & ~np.eye(80, dtype=bool)
    similarities = (profiles @ profiles.T).where(shares_bucket)
    for symbol, threshold in zip(profiles.index, thresholds, strict=True):
        top_k = similarities.loc[symbol].nlargest(5)
        peers = matches[
            (matches.symbol == symbol) & (matches.similarity >= (threshold or -1))
        ]
        assert list(peers.peer_symbol[:5]) == list(
            top_k[top_k >= (threshold or -1)].index
        )


def test_similar_movers_returns_all_other_symbols_for_small_input(spark):
    profiles = generate_random_profiles(4)
    assert (
        compute_recall(
            similar_movers(make_profiles_df(spark, profiles)).toPandas(), profiles
        )
        == 1
    )
    assert similar_movers(make_profiles_df(spark, profiles[:1])).isEmpty()


def test_clusters_converge_with_inertia_comparable_to_sector_baseline(spark, folder):
    profiles = compute_exact_profiles(folder)
    result = (
        models.learned_symbol_clusters(spark, folder)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert result.index.equals(profiles.index)

    def compute_sq_distances(groups: pd.Series) -> pd.Series:
        return ((profiles - profiles.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        )

    members = result.index.to_series().groupby(result.cluster_symbol)
    assert (result.cluster_symbol == members.transform("min")).all()
    assert (result.cluster_size == members.transform("size")).all()
    assert result.cluster_symbol.nunique() <= result.sector.nunique()
    assert result.sq_distance.tolist() == pytest.approx(
        compute_sq_distances(result.cluster_symbol).tolist(), abs=1e-9
    )
    assert result.sq_distance.sum() <= 1.1 * compute_sq_distances(result.sector).sum()
    centroids = profiles.groupby(result.cluster_symbol).mean().to_numpy()
    min_sq_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (result.sq_distance <= min_sq_distances + 1e-9).mean() >= 0.95


def test_clusters_do_not_depend_on_row_order_or_partitions(spark):
    profiles = generate_random_profiles(80)
    listings = [listing(symbol, sector=symbol[-1]) for symbol in profiles.index]
    universe = conform_universe(make_df(spark, "bronze_universe", listings))
    shuffled_df = make_profiles_df(spark, profiles[::-1]).repartition(5)
    assert_same_rows(
        symbol_clusters(shuffled_df, universe),
        symbol_clusters(make_profiles_df(spark, profiles), universe),
    )


def test_factor_shares_match_a_singular_value_decomposition(spark, folder):
    profiles = compute_exact_profiles(folder)
    shares = (
        profiles.to_numpy() @ np.linalg.svd(profiles, full_matrices=False).Vh[:3].T
    ) ** 2
    expected = {
        "symbol": list(profiles.index),
        **{f"share_{n + 1}": shares[:, n] for n in range(3)},
    }
    assert_same_rows(
        models.learned_return_factors(spark, folder),
        pa.table(expected | {"own_share": 1 - shares.sum(axis=1)}),
    )


def test_first_factor_explains_all_variance_of_single_profile(spark):
    (row,) = factor_shares(
        make_profiles_df(spark, generate_random_profiles(1))
    ).collect()
    assert row[1:] == pytest.approx((1, 0, 0, 0), abs=1e-9)


def test_score_weights_match_a_least_squares_solution(spark, folder):
    rows = run_sql(
        """SELECT sector, 1.0::DOUBLE AS one, least(coalesce(abs(z_ret_1d), 0), 4) AS z,
                  least(coalesce(rvol_60, 0), 5) AS rvol, event_flag_count AS flags,
                  100 * abs(lead(ret_1d) OVER (PARTITION BY symbol ORDER BY run_date)) AS move
           FROM s JOIN u USING (symbol) QUALIFY move IS NOT NULL""",
        s=run_reference_query("signal_backfill", folder),
        u=run_reference_query("symbol_sectors", folder),
    ).to_pandas()
    actual = models.learned_score_weights(spark, folder).toArrow()
    expected = []
    for sector, group in rows.groupby("sector"):
        features = group[["one", "z", "rvol", "flags"]].to_numpy()
        target = group.move.clip(upper=20)
        weights = np.linalg.lstsq(
            np.vstack([features, np.eye(4)[1:]]), np.append(target, np.zeros(3))
        )[0]
        rmse = np.sqrt(np.mean((features @ weights - target) ** 2))
        expected.append(
            dict(
                zip(
                    actual.column_names,
                    [sector, len(group), *weights, rmse],
                    strict=True,
                )
            )
        )
    assert_same_rows(actual, pa.Table.from_pylist(expected), tolerance=1e-7)


def test_joint_outliers_match_per_symbol_mahalanobis_distance(spark, folder):
    rows = run_sql(
        f"""SELECT s.symbol, run_date, run_date >= '{get_latest_dates(folder, 20)[0]}' AS is_recent,
                   CASE WHEN ret_1d IS NOT NULL AND rvol_60 >= 0
                             AND high > 0 AND low > 0 AND close > 0
                        THEN [ret_1d, ln(1 + rvol_60), (high - low) / close] END AS vector
            FROM s JOIN p ON p.symbol = s.symbol AND date = run_date""",
        s=run_reference_query("signal_backfill", folder),
        p=run_reference_query("silver_price_daily", folder),
    ).to_pandas()
    expected = []
    for symbol, history in rows.groupby("symbol"):
        train = np.array(history[~history.is_recent].vector.dropna().tolist())
        for row in history[history.is_recent].itertuples():
            distance = None
            if len(train) >= 30 and row.vector is not None:
                deviation = row.vector - train.mean(axis=0)
                distance = float(
                    np.sqrt(
                        deviation
                        @ np.linalg.solve(
                            np.cov(train.T, bias=True) + 1e-6 * np.eye(3), deviation
                        )
                    )
                )
            score_fields = {
                "distance": distance,
                "is_outlier": round(distance or 0, 6) >= 4,
            }
            expected.append(
                {"symbol": symbol, "run_date": row.run_date, "n_train": len(train)}
                | score_fields
            )
    assert_same_rows(
        models.learned_joint_outliers(spark, folder),
        pa.Table.from_pylist(expected),
        tolerance=1e-7,
    )


def test_tone_model_beats_baselines_and_predicts_identically_after_reload(
    spark, sample_folder, tmp_path
):
    inputs = Inputs(spark, sample_folder)
    archive = inputs.read("news_articles")
    labels = inputs.read("article_labels")
    predictions = training.train_tone_model(archive, labels, str(tmp_path))
    expected_splits = run_sql(
        """SELECT DISTINCT article_id,
                  CASE WHEN tone IS NULL THEN 'unlabelled'
                       WHEN fetched_at > max(fetched_at) OVER () - INTERVAL 30 DAY THEN 'test'
                       ELSE 'train' END AS data_split,
                  tone, sentiment_label AS keyword_tone
           FROM news_articles JOIN s USING (article_id)
           LEFT JOIN (FROM article_labels WHERE tone IN ('positive', 'negative', 'neutral'))
               USING (article_id)""",
        sample_folder,
        s=run_reference_query("article_sentiment", sample_folder),
    )
    assert_same_rows(predictions.drop("predicted_tone"), expected_splits)

    test = predictions.toPandas().query("data_split == 'test'")
    (report,) = read_report(tmp_path)
    assert report["model_accuracy"] == pytest.approx(
        (test.predicted_tone == test.tone).mean()
    )
    assert report["keyword_accuracy"] == pytest.approx(
        (test.keyword_tone == test.tone).mean()
    )
    assert (
        report["model_accuracy"]
        > max(report["keyword_accuracy"], report["majority_accuracy"]) + 0.05
    )

    uppercase_df = archive.withColumns({"title": upper("title"), "text": upper("text")})
    reloaded = tone.predict_tone(uppercase_df, training.load_model(str(tmp_path)))
    assert collect_sorted(reloaded, "article_id", "predicted_tone") == collect_sorted(
        predictions, "article_id", "predicted_tone"
    )

    fallback = training.train_tone_model(archive, labels.limit(0), str(tmp_path))
    reloaded = tone.predict_tone(archive, training.load_model(str(tmp_path)))
    assert collect_sorted(reloaded) == collect_sorted(fallback, *reloaded.columns)


@pytest.mark.parametrize(
    ("labelled_ids", "expected"),
    [([2], ["positive", "negative"]), ([1, 2], ["neutral", "neutral"])],
)
def test_tone_is_learned_from_train_labels_only(
    spark, tmp_path, labelled_ids, expected
):
    articles = [
        make_article(1, "A", "Strong quarter", fetched_at=make_timestamp(0)),
        make_article(2, "A", None, text="weak"),
    ]
    labels = make_df(
        spark,
        "article_labels",
        [
            (article_id, ["neutral", "positive"][article_id - 1])
            for article_id in labelled_ids
        ],
    )
    predictions = training.train_tone_model(
        make_df(spark, "news_articles", articles), labels, str(tmp_path)
    )
    assert collect_sorted(predictions, "article_id", "predicted_tone") == list(
        enumerate(expected, start=1)
    )


def test_next_bar_model_beats_baselines_and_predicts_identically_after_reload(
    spark, sample_folder, tmp_path
):
    market = Market.from_folder(spark, sample_folder)
    predictions = training.train_next_bar_model(market, str(tmp_path))
    expected_splits = run_sql(
        f"""SELECT symbol, run_date,
                   CASE WHEN lead(run_date) OVER w IS NULL THEN 'forecast'
                        WHEN lead(run_date) OVER w >= '{get_latest_dates(sample_folder, 60)[0]}'
                        THEN 'test'
                        ELSE 'train' END AS data_split,
                   lead(passed) OVER w AS next_passed, interestingness_score
            FROM s WINDOW w AS (PARTITION BY symbol ORDER BY run_date)""",
        s=run_reference_query("signal_backfill", sample_folder),
    )
    assert_same_rows(predictions.drop("probability"), expected_splits)

    rows = predictions.toPandas()
    assert rows.probability.between(0, 1).all()
    test = rows.query("data_split == 'test'").astype({"next_passed": bool})
    report = {row["predictor"]: row for row in read_report(tmp_path)}
    assert report["model"]["mean_squared_error"] == pytest.approx(
        ((test.probability - test.next_passed) ** 2).mean()
    )
    assert report["model"]["roc_area"] == pytest.approx(
        roc_area(test.next_passed, test.probability), abs=1e-3
    )
    assert report["score"]["roc_area"] == pytest.approx(
        roc_area(test.next_passed, test.interestingness_score), abs=1e-3
    )
    assert (
        report["model"]["mean_squared_error"]
        < report["base_rate"]["mean_squared_error"]
    )
    assert report["model"]["roc_area"] >= report["score"]["roc_area"] - 0.02

    examples = next_bar.build_next_bar_examples(market.signals(), market.trading_days())
    assert_same_rows(
        next_bar.predict_next_bar(examples, training.load_model(str(tmp_path))).drop(
            "inputs"
        ),
        predictions,
    )

    flat_market = make_market(
        spark, [make_bar("A", number, 10.0) for number in range(70)]
    )
    fallback = training.train_next_bar_model(flat_market, str(tmp_path))
    examples = next_bar.build_next_bar_examples(
        flat_market.signals(), flat_market.trading_days()
    )
    reloaded = next_bar.predict_next_bar(examples, training.load_model(str(tmp_path)))
    assert_same_rows(reloaded.drop("inputs"), fallback)


def test_next_bar_model_predicts_zero_without_positive_labels(spark, tmp_path):
    market = make_market(spark, [make_bar("A", number, 10.0) for number in range(70)])
    assert (
        collect_sorted(
            training.train_next_bar_model(market, str(tmp_path)), "probability"
        )
        == [0.0] * 70
    )


def test_themes_recover_known_topics_and_exclude_company_names(spark):
    topics = [
        "{name} raises yearly guidance",
        "Lawsuit filed against {name}",
        "Quarterly earnings grow at {name}",
    ]
    names = ["Aldor", "Brixo", "Cavel", "Dunmo", "Elvar", "Fenwy"]
    rows = [
        make_article(10 * n + t, name, topic.format(name=name))
        for n, name in enumerate(names)
        for t, topic in enumerate(topics)
    ]
    rows += [
        make_article(100, "Aldor", "Second lawsuit filed against Aldor"),
        make_article(101, "Aldor", None),
        make_article(
            102, "Aldor", "Aldor raises yearly guidance", publisheddate=str(day(101))
        ),
    ]
    stories = stories_with_text(make_df(spark, "news_articles", rows))
    screen = make_df(
        spark,
        "symbol string, run_date date, signal_rank int, interestingness_score double",
        [("Aldor", day(100), 1, 3.0), ("Quiet", day(100), 2, 2.5)],
    )
    result = themes.themes_behind_moves(
        screen, stories, themes.discover_themes(stories)
    )
    assert collect_sorted(result, "symbol", "theme_rank", "theme", "story_share") == [
        ("Aldor", 1, "filed / lawsuit", 0.4),
        ("Aldor", 2, "earnings / grow / quarterly", 0.2),
        ("Aldor", 3, "guidance / raises / yearly", 0.2),
        ("Quiet", None, None, None),
    ]


def test_finds_rare_theme_across_inflections_and_body_text_among_5000_frequent_terms(
    spark,
):
    frequent_terms = [
        "".join(letters) + "ko" for letters in product("bcdfghjklmnpqrtvwxz", repeat=3)
    ]
    frequent_terms = frequent_terms[:5000]
    background_rows = [
        (symbol, word, "Trading was orderly.")
        for word in frequent_terms
        for symbol in "ABCDE"
    ]
    background_rows += [(symbol, "Trading halted", None) for symbol in "ABC"]
    target_rows = [
        ("A", "Shares downgraded", None),
        ("B", "A downgrade of the share", None),
        ("C", "Downgrading shares", None),
        ("D", None, "Trading was orderly. Two downgrades followed."),
        ("E", None, "Trading was orderly."),
    ]
    rows = [
        (article_id, *row)
        for article_id, row in enumerate(target_rows + background_rows)
    ]
    stories = make_df(
        spark, "article_id bigint, symbol string, title string, text string", rows
    )
    themed = themes.with_theme(
        stories.where("article_id < 5"), themes.discover_themes(stories)
    )
    assert [theme for _, theme in collect_sorted(themed, "article_id", "theme")] == [
        *["downgrade / shares"] * 4,
        None,
    ]


def test_cooccurring_terms_share_theme_regardless_of_distance_in_headline(spark):
    fillers = (
        "".join(letters) + "ko" for letters in product("bcdfghjklmnpqrtvwxz", repeat=3)
    )
    gaps = {
        "merger talk": [20, 20, 20],
        "plant flood": [60, 60, 60],
        "patent grant": [0, 60, 60],
    }
    titles = [(symbol, word) for word in ("patent", "grant") for symbol in "DE"]
    for pair, lengths in gaps.items():
        first, last = pair.split()
        for pair_symbol, length in zip("ABC", lengths, strict=True):
            gap_words = [next(fillers) for _ in range(length)]
            titles.append((pair_symbol, " ".join([first, *gap_words, last])))
            titles += [(symbol, word) for word in gap_words for symbol in "ABCDE"]
    rows = [(article_id, *row, None) for article_id, row in enumerate(titles)]
    stories = make_df(
        spark, "article_id bigint, symbol string, title string, text string", rows
    )
    terms_by_theme = (
        themes.discover_themes(stories).toPandas().groupby("head").term.agg(sorted)
    )
    assert sorted(terms for terms in terms_by_theme if len(terms) > 1) == [
        ["flood", "plant"],
        ["grant", "patent"],
        ["merger", "talk"],
    ]


def test_themes_have_high_purity_against_editor_labels(spark, sample_folder):
    rows = models.news_theme_agreement(spark, sample_folder).toPandas()
    assert (rows.purity * rows.n_labelled).sum() / rows.n_labelled.sum() > 0.75
    assert rows.editor_theme.nunique() == 7


def test_themes_group_headline_variants_in_sample_archive(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    stories = stories_with_text(inputs.read("news_articles"))
    themed = (
        themes.with_theme(stories, themes.discover_themes(stories))
        .join(inputs.read("article_themes"), "article_id", "left")
        .select("title", "theme", "editor_theme")
        .toPandas()
    )
    assert themed.theme.notna().mean() > 0.9
    theme_patterns = {
        "guidance": "guidance",
        "legal": "lawsuit",
        "earnings": "earnings|estimates",
    }
    for editor_theme, pattern in theme_patterns.items():
        title_matches = themed.title.str.contains(pattern, case=False)
        theme_matches = themed.theme.str.contains(pattern, na=False)
        assert themed.theme[theme_matches].nunique() == 1
        assert theme_matches[title_matches].mean() > 0.8
        assert (
            themed.editor_theme[theme_matches].dropna() == editor_theme
        ).mean() > 0.8


def test_returns_recent_themes_for_every_screened_symbol(spark, folder):
    result = models.learned_news_themes(spark, folder).collect()
    assert {row.symbol for row in result} == set(
        run_reference_query("anomaly_screen", folder)["symbol"].to_pylist()
    )
    stories = {
        (row["symbol"], row["news_date"], row["title"])
        for row in run_reference_query("silver_news", folder).to_pylist()
    }
    themed = [row for row in result if row.theme]
    assert themed
    for row in themed:
        assert (row.symbol, row.latest_date, row.latest_title) in stories
        assert 0 <= (row.run_date - row.latest_date).days <= 7
