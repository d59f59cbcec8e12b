"""A run-length compressed Burrows-Wheeler transform (BWT) index with suffix array samples at the ends of its runs.

This is the r-index of Gagie, Navarro and Prezza (2018), with matching statistics streamed as in Boucher et al.
(2021). The more repetitive the strings are, the fewer runs there are to store and the fewer bytes get compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapemill.llm.arrays import lengths_to_offsets, find_run_starts

_COMPARISON_CHUNK_SIZE = 16


class RunLengthIndex:
    """An index over the byte strings concatenated in ``data`` and delimited by ``offsets``.

    Positions refer to a text in which each string is followed by a unique sentinel, so that no match crosses a
    string boundary. String i lies between ``starts[i]`` and ``ends[i]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        sentinels = np.arange(len(offsets) - 1)
        self.starts = offsets[:-1] + sentinels
        self.ends = offsets[1:] + sentinels
        text = np.insert(data.astype(np.int32) + len(sentinels), offsets[1:], sentinels)
        self.size = len(text)
        self._windows = sliding_window_view(
            np.pad(text, (0, _COMPARISON_CHUNK_SIZE)), _COMPARISON_CHUNK_SIZE
        )

        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._first_rows = find_run_starts(bwt)
        run_lengths = np.diff(self._first_rows, append=self.size)
        run_end_suffixes = suffix_array[self._first_rows + run_lengths - 1]
        # LF mapping: stepping back one position in the text maps the runs, sorted by symbol, onto consecutive rows.
        run_order = np.argsort(bwt[self._first_rows], kind="stable")
        self._mapped_rows, self._samples = np.empty((2, len(run_order)), np.int64)
        self._mapped_rows[run_order] = lengths_to_offsets(run_lengths[run_order])[:-1]
        self._samples[run_order] = (
            np.roll(run_end_suffixes[run_order], 1) - 1
        ) % self.size

    @property
    def runs(self) -> int:
        """The number of runs of equal symbols in the BWT."""
        return len(self._first_rows)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream all strings backwards through the index at once, a byte at a time.

        Each step yields positions, their predecessors and their match lengths. A position's predecessor is the
        suffix that sorts just before it, which is its longest match among all smaller suffixes. Inside a run the
        match grows by one byte. At the start of a run, the predecessor is the sampled end of the previous run.
        """
        rows = np.arange(len(self.ends))
        starts = self.starts
        positions = self.ends
        predecessors = np.roll(self.ends, 1)
        lengths = np.zeros(len(rows), np.int64)
        while (active := positions > starts).any():
            rows, starts = rows[active], starts[active]
            positions = positions[active] - 1
            predecessors = predecessors[active] - 1
            lengths = lengths[active] + 1
            runs = np.searchsorted(self._first_rows, rows, "right") - 1
            offsets_in_run = rows - self._first_rows[runs]
            run_heads = np.flatnonzero(offsets_in_run == 0)
            predecessors[run_heads] = self._samples[runs[run_heads]]
            lengths[run_heads] = self._common_lengths(
                positions[run_heads], predecessors[run_heads]
            )
            rows = self._mapped_rows[runs] + offsets_in_run
            yield positions, predecessors, lengths

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp_lengths = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            offsets = lcp_lengths[active_pairs]
            mismatches = (
                self._windows[left[active_pairs] + offsets]
                != self._windows[right[active_pairs] + offsets]
            )
            has_mismatch = mismatches.any(axis=1)
            lcp_lengths[active_pairs] += np.where(
                has_mismatch, mismatches.argmax(axis=1), _COMPARISON_CHUNK_SIZE
            )
            active_pairs = active_pairs[~has_mismatch]
        return lcp_lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of non-negative symbols whose last symbol is unique.

    Each pass sorts by as many ranks from the previous pass as fit into one 64-bit key.
    """
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(len(text), np.int64)
        for part in range(63 // rank_bits):
            shifted_ranks = ranks[part * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        ranks[order] = lengths_to_offsets(np.diff(keys[order]) != 0)
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_length *= 63 // rank_bits
