"""Format conversations as training text with a loss mask, and parse them back into turns.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from marketsift.llm.documents import unpack
from marketsift.llm.reply_trees import select_best_paths

_BLOCK_CHARS = 1_024


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped so they cannot be mistaken for a marker or a ``reserved`` string:
    backslashes are doubled, and a backslash is inserted after the first character of each control
    string. The loss mask covers the text of turns whose role is in ``trained_roles``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(len(text) < 2 or "\\" in text for text in (*markers, *self.reserved)):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        suffixes = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        has_overlap = any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        )
        if has_overlap or sum(a in b for a in markers for b in markers) > len(markers):
            raise ValueError(
                "markers that overlap or hold one another cannot be read back"
            )

    def escape(self, text: Column) -> Column:
        """Reversibly escape backslashes and control strings. Null becomes an empty string."""
        control_strings = (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )
        escape_pattern = "|".join([r"\\", *map(_quote_regex, control_strings)])
        return regexp_replace(
            coalesce(text, lit("")), f"(?s)(?={escape_pattern}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_paths(
    paths: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Concatenate the rows of ``select_best_paths`` into one ``text`` per conversation and branch.

    ``loss_spans`` locates the escaped text of the trained roles. Each span has a zero-based
    ``start`` and a ``length``, both in code points. Null roles and texts are treated as empty.
    """
    role = template.escape(col("role"))
    header = concat(lit(template.turn_start), role, lit(template.role_end))
    cumulative_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("body")
    start = (
        F.sum(F.length("turn")).over(cumulative_window)
        - len(template.turn_end)
        - length
    )
    is_trained = col("role").isin(*template.trained_roles)
    turns = sort_array(collect_list(struct("position", "turn")))
    return (
        paths.withColumn("body", template.escape(col("text")))
        .withColumn("turn", concat(header, "body", lit(template.turn_end)))
        .withColumns({"length": length, "start": start})
        .groupBy("conv_id", "branch", "branch_score")
        .agg(
            array_join(turns["turn"], "").alias("text"),
            sort_array(collect_list(when(is_trained, struct("start", "length")))).alias(
                "loss_spans"
            ),
        )
    )


def format_chats(
    messages: DataFrame, n_branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Select the best paths through each reply tree and format each path as one conversation.

    See ``select_best_paths`` for path ranking and the handling of malformed rows, and
    ``format_paths`` for the output schema. Text is never truncated. Empty input gives empty output.
    """
    return format_paths(select_best_paths(messages, n_branches), template)


def parse_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Derive unescaped ``turns`` and ``loss_text`` columns from ``text`` and ``loss_spans`` alone.

    ``turns`` lists each ``role`` and ``text``, and ``loss_text`` concatenates the text covered by
    the loss mask. Existing columns with these names are replaced.
    """
    text = col("row.text")

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, template.role_end, 1)
        role = template.unescape(substr(role, lit(len(template.turn_start) + 1)))
        body = template.unescape(substring_index(turn, template.role_end, -1))
        return struct(role.alias("role"), body.alias("text"))

    # Seeking to a code point requires a linear scan, so spans are extracted from short blocks.
    def extract_span(span: Column) -> Column:
        first_block = floor(span["start"] / _BLOCK_CHARS)
        offset = span["start"] % _BLOCK_CHARS
        blocks = F.slice(
            "blocks", first_block + 1, ceil((offset + span["length"]) / _BLOCK_CHARS)
        )
        return template.unescape(
            substr(array_join(blocks, ""), offset + 1, span["length"])
        )

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    packed = formatted.select(struct("*").alias("row"))
    return unpack(
        packed.withColumn("blocks", explode(array(blocks))),
        turns=transform(
            array_remove(split(text, _quote_regex(template.turn_end)), ""), parse_turn
        ),
        loss_text=array_join(transform("row.loss_spans", extract_span), ""),
    )
