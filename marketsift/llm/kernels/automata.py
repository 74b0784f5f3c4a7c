"""Suffix automata over words (Blumer et al., 1985), and matching statistics against them."""

from array import array
from bisect import bisect_left
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.compute as pc

from marketsift.llm.kernels.words import Words

# A word adds at most two 20-byte states, three 8-byte transitions and 4 bytes of vocabulary.
MAX_BYTES_PER_WORD = 68

_END_OF_PASSAGE = -1
_UNKNOWN = -2


def _build(tokens: list[int], docs: list[int]) -> tuple[list[dict], list, list, list]:
    """Build each state's transitions, suffix link, maximum length and first-occurrence document."""
    transitions = [{}]
    link = [-1]
    length = [0]
    first_doc = [0]
    last = 0
    for token, doc in zip(tokens, docs, strict=True):
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(length[state] + 1)
        first_doc.append(doc)
        while state >= 0 and token not in transitions[state]:
            transitions[state][token] = last
            state = link[state]
        if state < 0:
            continue
        target = transitions[state][token]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        first_doc.append(first_doc[target])
        link[target] = link[last] = clone
        while state >= 0 and transitions[state][token] == target:
            transitions[state][token] = clone
            state = link[state]
    return transitions, link, length, first_doc


class SuffixAutomaton:
    """Index of all contiguous word sequences in the passages and the first document containing each.

    Passages must be sorted by ``docs`` in ascending order. The automaton is stored in flat arrays,
    which serialize compactly and need no unpacking.
    """

    def __init__(self, passages: Words, docs: np.ndarray):
        words = passages.strings().dictionary_encode()
        tokens = np.insert(
            words.indices.to_numpy(), passages.offsets[1:], _END_OF_PASSAGE
        )
        transitions, link, length, first_doc = _build(
            tokens.tolist(), np.repeat(docs, passages.counts() + 1).tolist()
        )
        self._vocabulary = words.dictionary
        self._link = array("i", link)
        self._length = array("i", length)
        self._first_doc = array("q", first_doc)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._labels = array(
            "i", (token for state in transitions for token in sorted(state))
        )
        self._targets = array(
            "i", (state[token] for state in transitions for token in sorted(state))
        )

    def matching_statistics(self, passages: Words, docs: np.ndarray) -> np.ndarray:
        """Return the length of the longest match with an earlier document ending at each word."""
        tokens = (
            pc.index_in(passages.strings(), self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        link = self._link
        length = self._length
        first_doc = self._first_doc
        transition_offsets = self._first_move
        labels = self._labels
        targets = self._targets
        match_lengths = array("i")
        for doc, (start, stop) in zip(
            docs.tolist(), pairwise(passages.offsets), strict=True
        ):
            state = match_length = 0
            for token in tokens[start:stop].tolist():
                while True:
                    end = transition_offsets[state + 1]
                    transition = bisect_left(
                        labels, token, transition_offsets[state], end
                    )
                    if (
                        transition < end
                        and labels[transition] == token
                        and first_doc[targets[transition]] < doc
                    ):
                        state = targets[transition]
                        match_length = match_length + 1
                        break
                    if state == 0:
                        break
                    state = link[state]
                    match_length = length[state]
                match_lengths.append(match_length)
        return np.asarray(match_lengths)
