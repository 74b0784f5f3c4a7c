"""Tests for reply trees and the chat template. All conversation turns are synthetic."""

import math
import random

import pytest

from marketsift.llm import queries
from marketsift.llm.chats import ChatTemplate, format_chats, parse_formatted_chats
from marketsift.llm.reply_trees import select_best_paths
from tests.builders import collect_sorted, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    get_executed_plan,
    sha256,
    with_clashing_columns,
)

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (1, 10, None, "user", "Hi<s>", None),
        (1, 11, 10, "assistant", "Go away", 0.1),
        (1, 12, 10, "assistant", "Hé\\", 0.9),
    ]
    formatted_df = format_chats(
        with_clashing_columns(make_df(spark, MESSAGES_SCHEMA, messages))
    )
    expected_text = "<|im_start|>user<|im_sep|>Hi<\\s><|im_end|><|im_start|>assistant<|im_sep|>Hé\\\\<|im_end|>"
    assert collect_sorted(formatted_df) == [
        (1, 1, 0.9, expected_text, [{"start": 73, "length": 4}])
    ]
    assert "Python" not in get_executed_plan(parse_formatted_chats(formatted_df))


def test_best_paths_match_brute_force_on_skewed_random_trees(spark, as_if_large):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in enumerate([1, 2, 40, 90]):
        parents = {
            n: rng.choice([0, n - 1, n - 1, n - 1]) if n else None for n in range(size)
        }
        scores = {n: float(rng.randint(0, 2)) for n in parents}
        rows += [
            (conv_id, n, parent, "user", "", scores[n]) for n, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(map(scores.get, p)) / len(p), -len(p), p[-1]))
        expected += [
            (conv_id, branch, position, message_id)
            for branch, path in enumerate(paths[:15], start=1)
            for position, message_id in enumerate(path, start=1)
        ]
    result_df = select_best_paths(make_df(spark, MESSAGES_SCHEMA, rows), n_branches=15)
    assert collect_sorted(
        result_df, "conv_id", "branch", "position", "message_id"
    ) == sorted(expected)


def test_best_paths_handle_orphans_cycles_and_duplicate_messages(spark):
    rows = [
        (None, 1, 99, None, None, math.nan),
        (None, 2, 1, "user", "worse", 1.0),
        (None, 2, 1, "user", "better", 2.0),
        (None, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
        (2, 3, 2, "user", "below the circle", 1.0),
        (3, 1, 1, "user", "its own parent", 1.0),
    ]
    assert collect_sorted(select_best_paths(make_df(spark, MESSAGES_SCHEMA, rows))) == [
        (None, 1, 2.0, 1, 1, None, None),
        (None, 1, 2.0, 2, 2, "user", "better"),
    ]


def test_text_round_trips_and_mask_covers_only_assistant_turns(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        "</s>",
        "|>",
        *"\\<\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é" * 200_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(54)),
    ]
    roles = ["user", "assistant", "assistant", None, "a<|im_sep|>\n"]
    rows = [
        (n % 8 or None, rng.choice([None, 1, 2]), rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    rows += [(9, 0, "assistant", texts[9])] * 2

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t or math.inf, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    digests_df = queries.chat_digests(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows))
    )
    assert collect_sorted(digests_df.drop("formatted_chars")) == sort_rows(expected)


def test_empty_input_returns_no_conversations(spark):
    assert collect_sorted(queries.chat_digests(make_df(spark, TURNS_SCHEMA, []))) == []


@pytest.mark.parametrize("marker", ["\n", "a\\b", "##", "<|im_sep|>", "im_"])
def test_rejects_unparseable_markers(marker):
    with pytest.raises(ValueError, match="control string|read back"):
        ChatTemplate(turn_end=marker)
