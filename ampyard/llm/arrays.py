"""Small Arrow and numpy helpers for the code that runs inside tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, the same way on every machine."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """The size of each row's `text`, plus a little for the row itself."""
    return pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64


def blocks(
    batches: Iterable[pa.RecordBatch],
    limit: int,
    weigh: Callable[[pa.RecordBatch], np.ndarray] = text_bytes,
) -> Iterator[pa.RecordBatch]:
    """The same rows, regrouped so that a block exceeds the weight `limit` by less than one row."""
    held, room = [], limit
    for batch in batches:
        offsets = lengths_to_offsets(weigh(batch))
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + room)), batch.num_rows
            )
            held.append(batch.slice(start, stop - start))
            room -= offsets[stop] - offsets[start]
            start = stop
            if room <= 0:
                block = pa.concat_batches(held)
                held = []
                room = limit
                yield block
    if held:
        block, held = pa.concat_batches(held), []
        yield block


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and would each sit on their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class EncodedWords(NamedTuple):
    """The words of some texts: text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(lists: pa.ListArray) -> EncodedWords:
    encoded = lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(lists.value_lengths().to_numpy()),
    )


def split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """Split texts at white space, in lower case. A blank text has one empty word."""
    return dictionary_encode_words(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all strings, each string followed by a line feed, and the offsets of the strings."""
    joined = (
        pc.binary_join(to_list_array(strings, np.array([0, len(strings)])), "\n")[
            0
        ].as_py()
        + "\n"
    )
    characters = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    return characters, lengths_to_offsets(pc.utf8_length(strings).to_numpy() + 1)
