"""Plan sequence packing using only the histogram of chunk lengths (Krell et al., 2021).

The cost depends on the sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

# A packing pattern (the chunk lengths in one sequence) and the number of sequences that use it.
PatternCount = tuple[tuple[int, ...], int]

# Stop fitting once every pattern's summed residual is below this value; rounding would discard any extra precision.
_FIT_TOLERANCE = 0.25
_STEPS_PER_LENGTH = 6
# A larger pool of leftover chunks packs more tightly, so also try reducing each repeat count by these amounts.
_REPEAT_REDUCTIONS = (0, 1, 4)


def plan_sequences(histogram: np.ndarray) -> list[PatternCount]:
    """Build a plan that packs exactly ``histogram[n]`` chunks of each length n from 1 to the capacity (the last index).

    Repeat counts for the patterns that fill a sequence exactly are fitted by non-negative least squares and rounded
    down. The remaining chunks are packed using best-fit decreasing.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeats = np.floor(fit_repeat_counts(patterns, histogram) + 1e-6)
    plans = (
        _complete_plan(patterns, repeats - reduction, histogram)
        for reduction in _REPEAT_REDUCTIONS
    )
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[PatternCount]:
    """Apply each pattern up to its repeat count while chunks remain, then pack the rest using best-fit decreasing."""
    plan, remaining = [], histogram.astype(np.int64)
    for index in np.flatnonzero(repeats > 0):
        lengths = tuple(int(length) for length in patterns[index] if length)
        count = int(
            min(
                repeats[index],
                *(remaining[length] // n for length, n in Counter(lengths).items()),
            )
        )
        if count:
            np.subtract.at(remaining, list(lengths), count)
            plan.append((lengths, count))
    return plan + pack_best_fit_decreasing(remaining)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that sum to the capacity, as descending, zero-padded rows."""
    capacity = len(histogram) - 1
    is_available = histogram > 0
    is_available[0] = True
    rows = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(is_available)[::-1]:
        remaining = capacity - first
        second = np.arange(min(first, remaining), (remaining + 1) // 2 - 1, -1)
        second = second[is_available[second] & is_available[remaining - second]]
        rows.append(
            np.column_stack([np.full(len(second), first), second, remaining - second])
        )
    return np.concatenate(rows)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using non-negative least squares (NNLS).

    The Lawson-Hanson active-set method selects no more patterns than there are lengths, so rounding loses little.
    """
    solver = _IncrementalLeastSquares(patterns, histogram)
    columns = np.ascontiguousarray(patterns.T)
    coeffs = np.zeros(0)
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(patterns) else 0):
        gains = solver.residual(coeffs).take(columns).sum(axis=0)
        if gains.max() < _FIT_TOLERANCE or not solver.add(int(gains.argmax())):
            break
        coeffs = np.append(coeffs, 0.0)
        while (
            negative_idx := np.flatnonzero((unconstrained := solver.solve()) < 0)
        ).size:
            # Step towards the unconstrained solution until a coefficient reaches zero, then drop that pattern.
            step_sizes = coeffs[negative_idx] / (
                coeffs[negative_idx] - unconstrained[negative_idx]
            )
            coeffs = np.maximum(coeffs + step_sizes.min() * (unconstrained - coeffs), 0)
            coeffs = solver.drop(negative_idx[step_sizes.argmin()], coeffs)
        coeffs = unconstrained
    repeats = np.zeros(len(patterns))
    repeats[solver.chosen] = coeffs
    return repeats


class _IncrementalLeastSquares:
    """Least-squares solver over a changing active set of patterns. The inverse Gram matrix is ``root @ root.T``."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray):
        self.chosen = np.zeros(0, np.int64)
        self._patterns = patterns
        self._target = np.concatenate([[0.0], histogram[1:]])
        self._space = np.zeros((len(histogram), len(histogram)))

    def solve(self) -> np.ndarray:
        root = self._root()
        return root @ (self._target[self._patterns[self.chosen]].sum(axis=1) @ root)

    def residual(self, coeffs: np.ndarray) -> np.ndarray:
        return self._target - self._pieces(self.chosen, coeffs)

    def add(self, pattern_idx: int) -> bool:
        """Add a pattern to the active set, or return False if it is linearly dependent on the active patterns."""
        root, size = self._root(), len(self.chosen)
        column = self._pieces([pattern_idx], np.ones(1))
        projection = column[self._patterns[self.chosen]].sum(axis=1) @ root
        orthogonal_norm_sq = column @ column - projection @ projection
        if orthogonal_norm_sq < 1e-9:
            return False
        self._space[size, :size] = 0
        self._space[: size + 1, size] = np.append(-(root @ projection), 1) / np.sqrt(
            orthogonal_norm_sq
        )
        self.chosen = np.append(self.chosen, pattern_idx)
        return True

    def drop(self, index: int, coeffs: np.ndarray) -> np.ndarray:
        """Remove the active pattern at ``index`` and return ``coeffs`` reordered to match the remaining patterns."""
        root = self._root()
        # A Householder reflection zeroes this pattern's row except for the last column, which is then dropped.
        reflector = root[index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        root -= np.outer(root @ reflector, 2 * reflector / (reflector @ reflector))
        root[index], self.chosen[index], coeffs[index] = (
            root[-1],
            self.chosen[-1],
            coeffs[-1],
        )
        self.chosen = self.chosen[:-1]
        return coeffs[:-1]

    def _root(self) -> np.ndarray:
        return self._space[: len(self.chosen), : len(self.chosen)]

    def _pieces(
        self, pattern_idx: np.ndarray | list[int], repeats: np.ndarray
    ) -> np.ndarray:
        chunk_counts = np.bincount(
            self._patterns[pattern_idx].ravel(),
            np.repeat(repeats, 3),
            len(self._target),
        )
        chunk_counts[0] = 0
        return chunk_counts


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[PatternCount]:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern as a group."""
    capacity = len(histogram) - 1
    groups_by_space: dict[int, list[PatternCount]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            space = min(
                (
                    free
                    for free, groups in groups_by_space.items()
                    if groups and free >= length
                ),
                default=capacity,
            )
            lengths, count = (
                groups_by_space[space].pop() if space < capacity else ((), remaining)
            )
            per_seq = min(space // length, remaining)
            num_filled = min(count, remaining // per_seq)
            groups_by_space[space - per_seq * length].append(
                (lengths + (length,) * per_seq, num_filled)
            )
            if lengths and num_filled < count:
                groups_by_space[space].append((lengths, count - num_filled))
            remaining -= per_seq * num_filled
    return [
        pattern_count for groups in groups_by_space.values() for pattern_count in groups
    ]
