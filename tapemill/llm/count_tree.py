"""Jaccard set similarity join using an R-tree of count vectors (Zhang et al., 2017).

Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket. The overlap of
two sets is at most the sum of their element-wise minima, and the upper corner of a bounding box bounds that sum for
all vectors inside it.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tapemill.llm.arrays import lengths_to_offsets, expand_ranges

_FANOUT = 16
# The overlap bound is tight when the number of buckets is close to the number of tokens per set.
_LEAST_GROUPS, _MOST_GROUPS = 16, 1024


class _BoundingBoxes(NamedTuple):
    """One level of the tree: the upper corner and the minimum and maximum set size of each box."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountVectorRTree:
    """A packed R-tree over count vectors, which must be sorted by set size."""

    def __init__(self, count_vectors: np.ndarray, threshold: Fraction):
        sizes = count_vectors.sum(axis=1, dtype=np.int64)
        self._threshold = threshold
        self._levels = [_BoundingBoxes(count_vectors, sizes, sizes)]
        while len((children := self._levels[-1]).corners) > _FANOUT:
            starts = np.arange(0, len(children.corners), _FANOUT)
            ufuncs = (np.maximum, np.minimum, np.maximum)
            self._levels.append(
                _BoundingBoxes(
                    *(
                        ufunc.reduceat(values, starts)
                        for ufunc, values in zip(ufuncs, children)
                    )
                )
            )

    def search(self, query_idx: int, eligible: np.ndarray) -> np.ndarray:
        """Return the ``eligible`` candidate indices before ``query_idx``, by descending similarity margin bound."""
        boxes = np.arange(len(self._levels[-1].corners))
        for height in range(len(self._levels) - 1, 0, -1):
            boxes = boxes[boxes * _FANOUT**height < query_idx]
            boxes = boxes[self._slack(query_idx, self._levels[height], boxes) >= 0]
            boxes = (boxes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
        candidates = boxes[boxes < query_idx]
        candidates = candidates[eligible[candidates]]
        margins = self._slack(query_idx, self._levels[0], candidates)
        return candidates[margins >= 0][np.argsort(-margins[margins >= 0])]

    def _slack(
        self, query_idx: int, level: _BoundingBoxes, boxes: np.ndarray
    ) -> np.ndarray:
        counts = self._levels[0].corners[query_idx]
        size = self._levels[0].largest[query_idx]
        sum_of_minima = np.minimum(level.corners[boxes], counts).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = np.minimum(sum_of_minima, level.largest[boxes])
        return compute_similarity_margin(
            max_overlap,
            size + np.maximum(level.smallest[boxes], max_overlap),
            self._threshold,
        )


def compute_similarity_margin(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return an integer margin that is negative if and only if the Jaccard similarity is below ``threshold``."""
    return (
        overlap * threshold.denominator - (summed_sizes - overlap) * threshold.numerator
    )


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count hashed tokens per bucket, returning one row per set."""
    num_buckets = int(np.clip(sizes.mean(), _LEAST_GROUPS, _MOST_GROUPS))
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * num_buckets, sizes) + tokens % num_buckets
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_buckets).reshape(
        len(sizes), num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def merge_similar_labels(
    tokens: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Transitively merge the ``labels`` of similar sets from different join ``sides``, keeping the minimum label.

    ``tokens`` is the concatenation of the sets in ascending order of ``sizes``. Each set must be non-empty and sorted.
    Sets that already share a label are never compared, so a cluster of near-duplicates costs about one comparison
    per member.
    """
    tree = CountVectorRTree(build_count_vectors(tokens, sizes), threshold)
    offsets = lengths_to_offsets(sizes)
    labels = labels.copy()
    for query_idx in range(1, len(sizes)):
        query_tokens = tokens[offsets[query_idx] : offsets[query_idx + 1]]
        candidates = tree.search(
            query_idx, (labels != labels[query_idx]) & (sides != sides[query_idx])
        )
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_tokens = tokens[expand_ranges(offsets[batch], sizes[batch])]
            is_shared = (
                query_tokens.take(
                    np.searchsorted(query_tokens, batch_tokens), mode="clip"
                )
                == batch_tokens
            )
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            matches = batch[
                compute_similarity_margin(
                    overlaps, sizes[batch] + len(query_tokens), threshold
                )
                >= 0
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[query_idx])
                labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
                candidates = candidates[labels[candidates] != labels[query_idx]]
            batch_size = min(8 * batch_size, 256)
    return labels
