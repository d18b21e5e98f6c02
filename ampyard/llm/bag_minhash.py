"""Word shingle multisets and their BagMinHash signatures (Ertl 2018), computed locally within a task.

Each level 1, 2, 3, ... of an element's weight generates random points at unit rate. Each point maps to one
signature component, which keeps the earliest point across the levels present in the bag. Two bags then match
on a component with probability equal to their weighted Jaccard similarity. To avoid iterating over every
level, a range of levels is treated as one Poisson process, which is bisected only while it has a point early
enough to affect the signature.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ampyard.llm.arrays import (
    GOLDEN_RATIO_64,
    split_lowercase_words,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

_ELEMENT_BITS = np.uint64(44)


class Bags(NamedTuple):
    """Non-empty multisets sorted by `owner` (text index). `weight` is the count of `element` in that text."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def build_shingle_bags(texts: pa.Array, words_per_shingle: int) -> Bags:
    """Count the shingles of up to a million texts. A text with too few words is padded to one shingle."""
    vocab, codes, offsets = split_lowercase_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.cast(pa.binary()).to_pylist()), np.uint64
    )
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(np.maximum(lengths, words_per_shingle))
    padded_hashes = np.zeros(starts[-1] + words_per_shingle, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = hashes[codes]
    shingles = np.zeros(starts[-1], np.uint64)
    for position in range(words_per_shingle):
        shingles *= GOLDEN_RATIO_64
        shingles += padded_hashes[position : position + starts[-1]]
    counts = np.diff(starts) - words_per_shingle + 1
    elements = mix64(shingles[concat_ranges(starts[:-1], counts)]) >> (
        64 - _ELEMENT_BITS
    )
    packed = np.sort(
        lengths_to_segment_ids(counts).astype(np.uint64) << _ELEMENT_BITS | elements
    )
    run_starts = np.flatnonzero(run_start_mask(packed))
    owner = packed[run_starts] >> _ELEMENT_BITS
    element = packed[run_starts] ^ (owner << _ELEMENT_BITS)
    return Bags(
        owner.astype(np.int64), element, np.diff(run_starts, append=len(packed))
    )


def _bits_to_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def _seed(element: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the seed of an element's Poisson process over levels (`low`, `high`], independent of the bag."""
    return mix64(element + (low + high).astype(np.uint64) * GOLDEN_RATIO_64)


def _generate_first_points(
    bags: Bags, max_time: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the owner, seed and time of each weight level's first point, up to the bag's `max_time`.

    The roots of the hierarchy cover levels 1, 2, 3-4, 5-8 and so on. When a process is bisected, its point is
    assigned to one half at random. The process is memoryless, so the other half restarts from that time.
    """
    root_counts = np.frexp(bags.weight - 1)[1] + 1
    entry, high = lengths_to_segment_ids(root_counts), 1 << concat_ranges(
        0, root_counts
    )
    low = high >> 1
    seed = _seed(bags.element[entry], low, high)
    time = _bits_to_exponential(seed) / (high - low)
    points = []
    while entry.size:
        owner = bags.owner[entry]
        is_active = (time <= max_time[owner]) & (low < bags.weight[entry])
        is_leaf = is_active & (high - low == 1)
        points.append((owner[is_leaf], seed[is_leaf], time[is_leaf]))
        entry, low, high, seed, time = (
            arr[is_active & ~is_leaf] for arr in (entry, low, high, seed, time)
        )
        middle = (low + high) >> 1
        in_left = (seed & np.uint64(1)).astype(bool)
        entry, low, high = (
            np.tile(entry, 2),
            np.append(low, middle),
            np.append(middle, high),
        )
        seed = _seed(bags.element[entry], low, high)
        time = np.tile(time, 2) + np.append(~in_left, in_left) * _bits_to_exponential(
            seed
        ) / (high - low)
    return tuple(map(np.concatenate, zip(*points)))


def _generate_points(
    bags: Bags, max_time: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the owner, id and time of every point up to its bag's `max_time`."""
    owner, seed, time = _generate_first_points(bags, max_time)
    points = [(owner, seed, time)]
    while owner.size:
        num_draws = (max_time[owner] - time).astype(np.int64) + 1
        level = lengths_to_segment_ids(num_draws)
        offsets = lengths_to_offsets(num_draws)
        point_ids = (
            seed[level]
            + concat_ranges(1, num_draws).astype(np.uint64) * GOLDEN_RATIO_64
        )
        elapsed = np.append(0, np.cumsum(_bits_to_exponential(mix64(point_ids))))
        owners = owner[level]
        times = (time - elapsed[offsets[:-1]])[level] + elapsed[1:]
        in_range = times <= max_time[owners]
        points.append((owners[in_range], point_ids[in_range], times[in_range]))
        last = offsets[1:][in_range[offsets[1:] - 1]] - 1
        owner = owners[last]
        seed = point_ids[last]
        time = times[last]
    return tuple(map(np.concatenate, zip(*points)))


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Return one signature row of `size` components per bag, independent of the other bags.

    Points are sampled up to a time limit that is likely to fill every component. Bags with incomplete
    signatures are retried with a higher limit.
    """
    max_time = size * (np.log(size) + 2) / np.bincount(bags.owner, bags.weight)
    signatures = np.zeros(len(max_time) * size, np.uint64)
    while bags.owner.size:
        owner, point_id, time = _generate_points(bags, max_time)
        flat_idx = owner * size + (mix64(~point_id) % np.uint64(size)).view(np.int64)
        min_time = np.full(len(signatures), np.inf)
        np.minimum.at(min_time, flat_idx, time)
        is_earliest = time == min_time[flat_idx]
        signatures[flat_idx[is_earliest]] = point_id[is_earliest]
        incomplete = np.isinf(min_time).reshape(-1, size).any(axis=1)[bags.owner]
        bags, max_time = Bags(*(arr[incomplete] for arr in bags)), max_time * 1.5
    return signatures.reshape(-1, size)
