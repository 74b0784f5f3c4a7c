"""Frequency-based word classes for hierarchical softmax, with a unique index for every word.

The classes form a Huffman tree, as deep as the vocabulary requires and with frequent words near
the root. Node index (``place``) ``n`` is member ``n % width`` of class ``n // width``, and refers
to a word or a child class. Words with equal counts are contiguous, as are classes with identical
member weights. Only these runs are stored, so the tree's size scales with the number of distinct
counts rather than the vocabulary size.
"""

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WordClasses:
    """Runs of identical classes: first class ID, its node index and member log probabilities."""

    first_class: np.ndarray
    first_place: np.ndarray
    log_shares: np.ndarray

    def paths(self, node_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input index, class, member and run of each step from the nodes to the root."""
        input_indices = np.arange(len(node_indices))
        steps = []
        while not steps or len(node_indices):
            classes, members = np.divmod(node_indices, self.log_shares.shape[1])
            runs = np.searchsorted(self.first_class, classes, "right") - 1
            steps.append((input_indices, classes, members, runs))
            is_non_root = classes < self.first_class[-1]
            node_indices = (self.first_place[runs] + classes - self.first_class[runs])[
                is_non_root
            ]
            input_indices = input_indices[is_non_root]
        return tuple(map(np.concatenate, zip(*steps, strict=True)))


def build_class_hierarchy(
    groups: list[tuple[int, int]], width: int
) -> tuple[WordClasses, list[int]]:
    """Build the class tree for two or more words, given as (weight per word, group size) pairs.

    Also return the start of the contiguous index range assigned to each group.
    """
    heap = sorted(
        (weight, group_id, size) for group_id, (weight, size) in enumerate(groups)
    )
    start_indices = [0] * len(groups)
    first_class = [0]
    run_weights = []

    def add_classes(member_weights: list[int], n_classes: int) -> None:
        heapq.heappush(heap, (sum(member_weights), len(start_indices), n_classes))
        start_indices.append(0)
        first_class.append(first_class[-1] + n_classes)
        run_weights.append(member_weights)

    # Pad the lowest-weight class with the unused slots so that all other classes are full.
    member_weights = [0] * ((1 - sum(size for _, size in groups)) % (width - 1))
    while heap:
        weight, group_id, size = heapq.heappop(heap)
        start_indices[group_id] = first_class[-1] * width + len(member_weights)
        if member_weights and size >= (n_free := width - len(member_weights)):
            add_classes(member_weights + [weight] * n_free, 1)
            member_weights, size = [], size - n_free
        if size >= width:
            add_classes([weight] * width, size // width)
        member_weights += [weight] * (size % width)

    probs = np.array(run_weights) / np.sum(run_weights, axis=1, keepdims=True)
    log_probs = np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)
    classes = WordClasses(
        np.array(first_class[:-1]),
        np.array(start_indices[len(groups) :]),
        log_probs.astype(np.float32),
    )
    return classes, start_indices[: len(groups)]
