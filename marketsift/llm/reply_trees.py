"""Select the best root-to-leaf paths in reply trees using only self-joins.

Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Each self-join doubles the distance from a message to its known ancestor (pointer jumping), so a
tree of depth d takes about log2(d) joins. Only partial sums are propagated, never whole paths or
texts, so the work stays near-linear regardless of thread length. Once the best leaves are known,
the same jumps are applied from longest to shortest to enumerate their ancestors. Every level is
materialized, so losing an executor recomputes at most one join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    try_divide,
    when,
)

from marketsift.operators.skew import salted_join
from marketsift.sources.scratch import materialize

_PATH_SUM_COLUMNS = ("depth", "total", "n_scored")


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Each row, including duplicates, replies to the previous one. Null turns sort last, and ties are
    broken by role and then text, both coalesced to an empty string.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("message_id", row_number().over(turn_window))
        .withColumn("parent_id", nullif(col("message_id") - 1, lit(0)))
        .withColumn("score", lit(None).cast("double"))
        .drop("turn")
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per ``node``. Both it and ``ancestor`` are (conv_id, message_id) structs."""

    def make_node_key(message_id: Column) -> Column:
        return when(
            isnotnull(message_id), struct("conv_id", message_id.alias("message_id"))
        )

    score = nanvl(col("score").cast("double"), lit(None))
    parent_id = col("parent_id").cast(messages.select("message_id").schema[0].dataType)
    content_cols = [col(name).cast("string").alias(name) for name in ("role", "text")]
    record = struct(score.alias("score"), parent_id.alias("parent_id"), *content_cols)
    return (
        messages.where(isnotnull("message_id"))
        .groupBy("conv_id", "message_id")
        .agg(F.max(record).alias("best"))
        .select(
            make_node_key(col("message_id")).alias("node"),
            make_node_key(col("best.parent_id")).alias("ancestor"),
            *(f"best.{name}" for name in ("score", "role", "text")),
        )
    )


def _aggregate_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sums along each root-to-message path, and jump tables for distances 1, 2, 4, ...

    A row's sums cover the path from its ``node`` (inclusive) to its ``ancestor`` (exclusive).
    """
    level = messages.select(
        "node",
        "ancestor",
        lit(1).cast("bigint").alias("depth"),
        coalesce("score", lit(0.0)).alias("total"),
        isnotnull("score").cast("bigint").alias("n_scored"),
    )
    reached_root = isnull("ancestor")
    resolved = []
    jump_tables = []
    prev_n_pending = None
    while True:
        resolved.append(level.where(reached_root))
        pending = level.where(~reached_root)
        # In a tree every iteration resolves a message, so no progress means the rest lead to cycles.
        if (n_pending := pending.count()) in (0, prev_n_pending):
            return reduce(DataFrame.union, resolved), jump_tables
        prev_n_pending = n_pending
        jump_tables.append(pending.select("node", "ancestor"))
        ancestor_paths = reduce(DataFrame.union, resolved, pending).select(
            col("node").alias("ancestor"),
            struct("ancestor", *_PATH_SUM_COLUMNS).alias("above"),
        )
        sums = (
            (col(name) + coalesce(f"above.{name}", lit(0))).alias(name)
            for name in _PATH_SUM_COLUMNS
        )
        level = materialize(
            salted_join(pending, ancestor_paths, "ancestor", "node", "left").select(
                "node", "above.ancestor", *sums
            )
        )


def _select_best_leaves(
    messages: DataFrame, paths: DataFrame, n_branches: int
) -> DataFrame:
    parents = messages.select(col("ancestor").alias("node")).distinct()
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc_nulls_last("branch_score"), desc("depth"), "node.message_id"
    )
    return (
        paths.join(parents, "node", "left_anti")
        .withColumn("branch_score", try_divide("total", "n_scored"))
        .withColumn("branch", row_number().over(rank_window))
        .where(col("branch") <= n_branches)
        .select("branch", "branch_score", "node", col("depth").alias("position"))
    )


def select_best_paths(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's top ``n_branches`` root-to-leaf paths.

    Each row has ``conv_id``, the path's rank ``branch`` and its ``branch_score``, a 1-based
    ``position``, ``message_id``, ``role`` and ``text``. A path's score is the mean of its message
    scores, ignoring null and NaN. Unscored paths rank last; ties are broken by the longer path and
    then by the smaller leaf id.

    A message whose parent is null or missing is a root. Messages with a null id or a cycle among
    their ancestors are excluded. For duplicate ids, the highest-scoring row is kept. Rows with a
    null ``conv_id`` form one conversation, and other columns are ignored.
    """
    messages = materialize(_deduplicate_messages(messages))
    paths, jump_tables = _aggregate_root_paths(messages)
    path_nodes = _select_best_leaves(messages, paths, n_branches)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("node", "position")
        ancestor = struct(
            col("ancestor").alias("node"),
            (col("position") - 2**level).alias("position"),
        )
        path_nodes = (
            path_nodes.join(jump_table, "node", "left")
            .select("branch", "branch_score", inline(array(current, ancestor)))
            .where(col("position") >= 1)
        )
    return path_nodes.join(messages, "node").select(
        "node.conv_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )
