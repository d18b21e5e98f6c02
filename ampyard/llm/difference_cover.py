"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007), for the text of a single task.

Only a sample of the suffixes is ranked up front. For any two positions, some shift smaller than the period
moves both into the sample, so suffixes that share their first period are compared with two rank lookups,
however long their common prefix is. The suffix array is built bucket by bucket and never fully materialised.
"""

from collections.abc import Iterator

import numpy as np

from ampyard.llm.arrays import lengths_to_segment_ids, run_start_mask

PERIOD = 64
# A minimum set of residues whose differences cover every residue modulo the period.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
MIN_DEPTH = 2 * PERIOD
BUCKET_SUFFIXES = 16_384

_IS_SAMPLED = np.isin(np.arange(PERIOD), COVER)
_IS_SAMPLED_AFTER_SHIFT = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_SHIFT = np.argmax(
    _IS_SAMPLED_AFTER_SHIFT[:, None] & _IS_SAMPLED_AFTER_SHIFT[None, :], axis=2
)


def tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a run-start mask, flag the entries that belong to a run of two or more equal values."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. Each suffix must be at least that long."""

    def __init__(self, data: bytes, depth: int):
        self._text = data + bytes(depth)
        self._depth = depth
        self._ranked = (depth - PERIOD + 1) // PERIOD * PERIOD
        self._ranks = self._rank_sample(len(data))
        self._random = np.random.default_rng(0)

    def _strings(self, starts: np.ndarray, width: int) -> np.ndarray:
        return np.ndarray(
            len(self._text) - width + 1, f"S{width}", self._text, strides=1
        )[starts]

    def _by_head(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first `PERIOD` bytes and return the sorted positions and a run-start mask.

        Presorting on the first eight bytes as integers is cheap and speeds up the string sort.
        """
        starts = starts[
            np.argsort(self._strings(starts, 8).view(">u8").astype(np.uint64))
        ]
        prefixes = self._strings(starts, PERIOD)
        order = np.argsort(prefixes, kind="stable")
        return starts[order], run_start_mask(prefixes[order])

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Steps are whole periods, so they stay in the sample."""
        sample = np.add.outer(np.arange(0, size, PERIOD), COVER).ravel()
        sample, is_run_start = self._by_head(sample[sample < size])
        ranks = np.zeros(len(self._text), np.int32)
        ranks[sample] = np.cumsum(is_run_start)
        prefix_length = PERIOD
        while prefix_length < self._ranked:
            step = min(prefix_length, self._ranked - prefix_length)
            rank_pairs = ranks[sample].astype(np.int64) << 32 | ranks[sample + step]
            order = np.argsort(rank_pairs, kind="stable")
            sample = sample[order]
            ranks[sample] = np.cumsum(run_start_mask(rank_pairs[order]))
            prefix_length += step
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first `PERIOD` bytes, returning -1, 0 or 1 for each."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        comparison = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        tied = np.flatnonzero((comparison == 0) & (left != right))
        tail_length = self._depth - self._ranked
        left_tails, right_tails = (
            self._strings(starts[tied] + self._ranked, tail_length)
            for starts in (left, right)
        )
        mismatches = np.flatnonzero(left_tails != right_tails)
        comparison[tied[mismatches]] = np.where(
            left_tails[mismatches] < right_tails[mismatches], -1, 1
        )
        return comparison

    def _sort_bucket(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first `PERIOD` bytes, then break ties with a three-way quicksort on sample ranks."""
        starts, is_run_start = self._by_head(starts)
        unresolved = np.flatnonzero(tie_mask(is_run_start))
        while unresolved.size:
            suffixes = starts[unresolved]
            run_starts = np.flatnonzero(is_run_start[unresolved])
            run_lengths = np.diff(run_starts, append=len(suffixes))
            run_ids = lengths_to_segment_ids(run_lengths)
            comparison = self._compare(
                suffixes,
                suffixes[run_starts + self._random.integers(run_lengths)][run_ids],
            )
            order = np.argsort(3 * run_ids + comparison, kind="stable")
            starts[unresolved], comparison = suffixes[order], comparison[order]
            is_run_start[unresolved] = run_start_mask(3 * run_ids + comparison)
            unresolved = unresolved[
                (comparison != 0) & tie_mask(is_run_start[unresolved])
            ]
        return starts, is_run_start

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of `starts` in ordered buckets of about `size`, partitioned by two-byte prefix.

        Each bucket comes with a mask of the entries whose first `depth` bytes differ from the previous entry's.
        """
        prefixes = self._strings(starts, 2).view(">u2").astype(np.uint16)
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        splitters = np.unique(np.searchsorted(prefixes, prefixes[::size]))
        for begin, end in zip(splitters, [*splitters[1:], len(order)]):
            yield self._sort_bucket(starts[order[begin:end]])
