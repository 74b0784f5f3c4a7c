"""Discover recurring news themes in the archive and rank them for each screened symbol.

Themes are built by subsumption (Sanderson and Croft, "Deriving Concept Hierarchies from Text",
1999): a term is the child of a more frequent term that appears in most of its headlines, as
"raises" and "cuts" are children of "guidance". Terms without a parent are merged if they share
nearly half of each other's headlines, and the most frequent term of each group is the theme's head.
Unlike clustering, this needs no preset number of themes and has no catch-all cluster. A term is a
word stem.

A story is assigned the theme with the most terms in its headline. The body text breaks ties and is
the fallback when the headline matches no theme. To exclude boilerplate, a body term only counts if
its occurrences in the bodies of other stories mostly agree with their headline theme.

Terms, pairs and themes stay in DataFrames throughout, so the vocabulary size is not limited.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    format_string,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    signum,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from marketsift.functions.text import concat_ordered
from marketsift.operators.components import find_component_roots
from marketsift.operators.ranking import top_per_group
from marketsift.operators.signals import SCORE
from marketsift.operators.skew import salted_join, with_key_aggregates
from marketsift.sources.scratch import materialize

MIN_SYMBOLS_PER_TERM = 3
MIN_COOCCURRENCE_SHARE = 0.6
MIN_SHARE_OF_PEERS = 0.45
TERMS_PER_NAME = 3

# Headlines with more terms generate pairs by join instead of explode. The links are the same.
_TERMS_PAIRED_IN_ROW = 32

# A word of three or more letters, including the leading space if it occurs mid-sentence.
_WORD_PATTERN = r"(?:(?<=\p{Ll}) )?\p{L}{3,}"
_PROPER_NOUN_PATTERN = r"^ \p{Lu}\p{Ll}"

# English inflectional suffixes removed by stemming, including any doubled consonant.
_SUFFIX_PATTERN = r"(?<=...)(?:ie[sd]|y|(?:(?<=([^lsz]))\1)?(?:ed|ings?)|es?|(?<!s)s)\z"


def _extract_term_mentions(stories: DataFrame) -> DataFrame:
    """Return one row per story, section (``in_title``) and ``term``, excluding stop words.

    ``name_votes`` is positive if the term is capitalised mid-sentence, and negative if it is
    lowercase in a passage that contains capitals.
    """
    passages = create_map(lit(True), "title", lit(False), "text")
    tokens = array_distinct(regexp_extract_all("passage", lit(_WORD_PATTERN), 0))
    word = lower(trim("token"))
    token = col("token")
    is_lowercase = col("has_capitals") & (lower(token) == token)
    return materialize(
        stories.select(
            "article_id", "symbol", explode(passages).alias("in_title", "passage")
        )
        .withColumn("has_capitals", col("passage").rlike(r"\p{Lu}"))
        .select("*", explode(tokens).alias("token"))
        .where(~word.isin(StopWordsRemover.loadDefaultStopWords("english")))
        .withColumn("term", regexp_replace(word, _SUFFIX_PATTERN, ""))
        .groupBy("article_id", "symbol", "in_title", "term")
        .agg(
            F.min(word).alias("word"),
            (
                count_if(token.rlike(_PROPER_NOUN_PATTERN)) - count_if(is_lowercase)
            ).alias("name_votes"),
        )
    )


def _vocabulary(mentions: DataFrame) -> DataFrame:
    """Build the headline vocabulary, excluding proper nouns and terms used for too few symbols.

    ``word`` is a term's most common spelling, and ``node`` is an ID that sorts frequent terms first.
    """
    in_title = col("in_title")
    terms = mentions.groupBy("term").agg(
        count_if(in_title).alias("n_headlines"),
        count_distinct(when(in_title, col("symbol"))).alias("n_symbols"),
        F.sum("name_votes").alias("name_votes"),
        mode(when(in_title, col("word")), deterministic=True).alias("word"),
    )
    node = format_string("%018d %s", 10**17 - col("n_headlines"), "term")
    return materialize(
        terms.where(
            (col("n_symbols") >= MIN_SYMBOLS_PER_TERM) & (col("name_votes") <= 0)
        ).select("term", "word", "n_headlines", node.alias("node"))
    )


def _pairs(headline_terms: DataFrame) -> DataFrame:
    """Count headline co-occurrences (``together``) for every term pair that could be linked.

    This is an exact overlap join with a prefix filter. A link requires a minimum share of the rarer
    term's headlines. If its long headlines alone cannot reach that share, the two terms must also
    co-occur in a short one, so long headlines are only checked for those candidate pairs.
    """
    # Headlines are often templated, so counting distinct term sets first saves most of the work.
    term_sets = materialize(
        headline_terms.groupBy("article_id")
        .agg(sort_array(collect_list(struct("node", "n_headlines"))).alias("terms"))
        .groupBy("terms")
        .count()
        .withColumn("formula", monotonically_increasing_id())
    )
    is_long = size("terms") > _TERMS_PAIRED_IN_ROW
    short_pairs = (
        term_sets.where(~is_long)
        .select("*", posexplode("terms").alias("place", "parent"))
        .withColumn("rarer", explode(F.slice("terms", col("place") + 2, size("terms"))))
        .groupBy("rarer", "parent")
        .agg(F.sum("count").alias("count"))
    )

    long_terms = term_sets.where(is_long).select(
        "formula", "count", explode("terms").alias("rarer")
    )
    long_terms = materialize(
        with_key_aggregates(long_terms, "rarer", "formula", n_long=F.sum("count"))
    )
    parents = long_terms.select("formula", col("rarer").alias("parent"))
    min_overlap = min(MIN_COOCCURRENCE_SHARE, MIN_SHARE_OF_PEERS) * col(
        "rarer.n_headlines"
    )
    n_long = col("n_long")
    candidates = (
        short_pairs.join(long_terms.select("rarer", "n_long").distinct(), "rarer")
        .where((n_long < min_overlap) & (col("count") + n_long >= min_overlap))
        .select("rarer", "parent")
    )
    probes = salted_join(long_terms, candidates, "rarer", "formula")
    candidate_matches = probes.join(parents, ["formula", "parent"])
    long_pairs = (
        long_terms.where(n_long >= min_overlap)
        .join(parents, "formula")
        .where("parent < rarer")
    )
    return materialize(
        short_pairs.union(candidate_matches.select(short_pairs.columns))
        .union(long_pairs.select(short_pairs.columns))
        .groupBy("rarer", "parent")
        .agg(F.sum("count").alias("together"))
        .where(col("together") >= min_overlap)
    )


def _link_terms(mentions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Link each term to the more frequent term that best subsumes it, or else to its peers."""
    headline_terms = salted_join(
        mentions.where("in_title"), vocabulary.drop("word"), "term", "article_id"
    )
    pairs = _pairs(headline_terms)
    overlap = col("together")
    subsumed = (
        pairs.where(overlap >= MIN_COOCCURRENCE_SHARE * col("rarer.n_headlines"))
        .groupBy("rarer.node")
        .agg(min_by("parent.node", struct(-overlap, "parent")).alias("parent"))
    )
    peers = (
        pairs.where(overlap >= MIN_SHARE_OF_PEERS * col("parent.n_headlines"))
        .select("rarer.node", col("parent.node").alias("parent"))
        .join(subsumed.select("node"), "node", "left_anti")
        .join(subsumed.select(col("node").alias("parent")), "parent", "left_anti")
    )
    return subsumed.unionByName(peers)


def _assign_theme_by_vote(votes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Pick each story's ``head`` by title term count, then text term count, then head frequency."""
    in_title = col("in_title")
    sort_key = struct(
        -count_if(in_title), -count_if(~in_title), "head", *passthrough_cols
    )
    return (
        votes.groupBy("article_id", "head", *passthrough_cols)
        .agg(sort_key.alias("standing"))
        .groupBy("article_id")
        .agg(
            *(
                F.min("standing")[name].alias(name)
                for name in ("head", *passthrough_cols)
            )
        )
    )


def discover_themes(stories: DataFrame) -> DataFrame:
    """Learn themes from stories with ``title`` and ``text`` columns.

    Returns one row per ``term`` with its theme's ``head``, the ``theme`` name, and whether the term
    is informative in body text (``telling_in_text``). A theme is named after the words that best
    distinguish its headlines from all others.
    """
    mentions = _extract_term_mentions(stories)
    vocabulary = _vocabulary(mentions)
    terms = materialize(
        vocabulary.join(
            find_component_roots(_link_terms(mentions, vocabulary)), "node", "left"
        ).withColumn("head", coalesce("parent", "node"))
    )
    votes = materialize(
        salted_join(mentions, terms.select("term", "head"), "term", "article_id")
    )
    assignments = _assign_theme_by_vote(votes.where("in_title")).withColumnRenamed(
        "head", "elected"
    )
    in_title = col("in_title")
    matches_theme = col("head") == col("elected")
    term_stats = (
        votes.join(assignments, "article_id")
        .groupBy("term")
        .agg(
            count_if(in_title & matches_theme).alias("n_won"),
            (
                count_if(~in_title & matches_theme) + 1
                >= count_if(~in_title & ~matches_theme)
            ).alias("telling_in_text"),
        )
    )
    terms = materialize(
        terms.join(term_stats, "term").withColumn(
            "fit", F.pow("n_won", 2) / col("n_headlines")
        )
    )
    theme_names = (
        top_per_group(terms, ["head"], [desc("fit"), "word"], TERMS_PER_NAME, "rank")
        .withColumn("best_fit", F.max("fit").over(Window.partitionBy("head")))
        .where(2 * col("fit") >= col("best_fit"))
        .groupBy("head")
        .agg(concat_ordered("word", "rank", " / ").alias("theme"))
    )
    themed_terms = salted_join(terms, theme_names, "head", "term")
    return materialize(themed_terms.select("term", "head", "theme", "telling_in_text"))


def with_theme(stories: DataFrame, themes: DataFrame) -> DataFrame:
    """Add each story's ``theme``, which is null if neither its title nor its text matches one."""
    votes = salted_join(_extract_term_mentions(stories), themes, "term", "article_id")
    assignments = _assign_theme_by_vote(
        votes.where(col("in_title") | col("telling_in_text")), "theme"
    )
    return stories.join(assignments, "article_id", "left").select(
        *stories.columns, "theme"
    )


def evaluate_themes(themed_stories: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each theme's story counts, most common ``editor_theme`` and purity."""
    counts = (
        themed_stories.where(isnotnull("theme"))
        .join(labels, "article_id", "left")
        .groupBy("theme", "editor_theme")
        .agg(count("*").alias("n_stories"), count("editor_theme").alias("n_labelled"))
    )
    n_labelled = col("n_labelled")
    return counts.groupBy("theme").agg(
        F.sum("n_stories").alias("n_stories"),
        F.sum(n_labelled).alias("n_labelled"),
        min_by("editor_theme", struct(-n_labelled, "editor_theme")).alias(
            "editor_theme"
        ),
        try_divide(F.max(n_labelled), F.sum(n_labelled)).alias("purity"),
    )


def themes_behind_moves(
    screen: DataFrame,
    stories: DataFrame,
    themes: DataFrame,
    news_days: int = 7,
    top_n: int = 3,
) -> DataFrame:
    """Rank each screened symbol's news themes over the run date and the preceding ``news_days``.

    ``story_share`` is the theme's fraction of those stories, ``net_tone`` is its positive minus
    negative story count, and ``latest_title`` is its most recent headline. A symbol without a theme
    gets one row with null theme columns and ``n_stories`` of 0.
    """
    screened_symbols = screen.select("symbol", "run_date", "signal_rank", SCORE)
    recent_stories = stories.join(broadcast(screened_symbols), "symbol").where(
        datediff("run_date", "news_date").between(0, news_days)
    )
    theme_stats = (
        with_theme(recent_stories, themes)
        .groupBy("symbol", "theme")
        .agg(
            count("*").alias("n_stories"),
            F.sum(signum("sentiment").cast("int")).alias("net_tone"),
            F.max("news_date").alias("latest_date"),
            max_by("title", struct("news_date", "published_ts", "article_id")).alias(
                "latest_title"
            ),
        )
        .withColumn(
            "story_share",
            col("n_stories") / F.sum("n_stories").over(Window.partitionBy("symbol")),
        )
        .where(isnotnull("theme"))
    )
    top_themes = top_per_group(
        theme_stats,
        ["symbol"],
        [desc("n_stories"), desc("latest_date"), "theme"],
        top_n,
        "theme_rank",
    )
    return screened_symbols.join(top_themes, "symbol", "left").select(
        *screened_symbols.columns,
        "theme_rank",
        "theme",
        zeroifnull("n_stories").alias("n_stories"),
        "story_share",
        "net_tone",
        "latest_date",
        "latest_title",
    )
