"""Noisy-channel decoding of text obfuscated with leetspeak, inserted separators or repeated letters.

Each input character has one or more candidates: itself, a substituted letter, or a deletion. The candidates
form a lattice, and Viterbi decoding finds the most likely path given the channel costs and a character
language model. Text segments are deduplicated and then decoded in vectorised batches.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ampyard.llm.arrays import (
    EncodedWords,
    blocks,
    code_points,
    to_list_array,
    split_lowercase_words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from ampyard.llm.character_model import (
    BOUNDARY,
    CONTEXT_LETTERS,
    CONTEXTS,
    CharacterModel,
    advance_context,
    preceding_contexts,
)

# Candidate letters for each leetspeak digit or symbol; an asterisk masks a vowel.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Separators inserted between letters: space, punctuation, the soft hyphen and zero-width characters.
SPACERS = " .,-_*/·~\xad\u200b\u200c\u200d"

# Channel costs, as negative log-probabilities.
SUBSTITUTION_COST = 2.0
SIGN_BEFORE_LETTER_COST = 7.0
LETTER_SPACING_COST = 0.3
WORD_SPLIT_COST = 5.0
DOUBLED_LETTER_COST = 6.0
ELONGATION_COST = 0.3
# A word whose start or end has a log-probability below this may be a fragment of a split word.
FRAGMENT_LOG_PROB = -7.0
# Longer segments are decoded in sections of this length to bound the number of Viterbi steps.
SECTION_CHARACTERS = 256

_LATTICE_BYTES = 2 << 20
_NO_CHARACTER = -1
_LEET_CODES, _SPACER_CODES = (
    np.array([ord(char) for char in chars]) for chars in (LEET, SPACERS)
)


class Lattice(NamedTuple):
    """Decoding lattice. Position `p` has arcs `offsets[p]:offsets[p + 1]`, each emitting `read` at a `cost`."""

    offsets: np.ndarray
    read: np.ndarray
    cost: np.ndarray


def _split_segments(texts: pa.Array, model: CharacterModel) -> EncodedWords:
    """Split texts at word boundaries, except between single characters or next to a likely word fragment."""
    vocabulary, codes, offsets = split_lowercase_words(texts)
    characters, bounds = code_points(vocabulary)
    symbols = model.symbols[characters]
    starts = bounds[:-1]
    ends = bounds[1:] - 1
    contexts = preceding_contexts(symbols)

    def is_unlikely(positions: np.ndarray) -> np.ndarray:
        return (
            model.log_chance[contexts[positions], symbols[positions]]
            < FRAGMENT_LOG_PROB
        )

    unlikely_start = np.any(
        [
            is_unlikely(np.minimum(starts + step, ends))
            for step in range(CONTEXT_LETTERS)
        ],
        axis=0,
    )
    letter_counts = np.add.reduceat(symbols != BOUNDARY, starts, dtype=np.int32)
    single_char = ends - starts == 1
    single_leading_letter = (letter_counts == 1) & (symbols[starts] != BOUNDARY)
    left, right = codes[:-1], codes[1:]
    is_split = np.ones(len(codes) + 1, bool)
    is_split[1:-1] = ~(
        is_unlikely(ends)[left]
        | unlikely_start[right]
        | single_char[left] & (single_char | single_leading_letter)[right]
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    segment_starts = splits[:-1]
    lengths = np.diff(splits)
    multiword = np.flatnonzero(lengths > 1)
    parts = to_list_array(
        vocabulary.take(
            codes[concat_ranges(segment_starts[multiword], lengths[multiword])]
        ),
        lengths_to_offsets(lengths[multiword]),
    )
    joined = pc.binary_join(parts, " ").dictionary_encode()
    segment_codes = codes[segment_starts]
    segment_codes[multiword] = len(vocabulary) + joined.indices.to_numpy()
    return EncodedWords(
        pa.concat_arrays([vocabulary, joined.dictionary]),
        segment_codes,
        np.searchsorted(splits, offsets),
    )


def build_lattice(characters: np.ndarray, model: CharacterModel) -> Lattice:
    """Build the lattice for newline-terminated segments. A segment without letters has a single path."""
    is_letter = model.symbols[characters] != BOUNDARY
    ends = np.flatnonzero(characters == ord("\n"))
    lengths = np.diff(ends, prepend=-1)
    segment_has_letter = np.repeat(
        np.logical_or.reduceat(is_letter, ends - lengths + 1), lengths
    )
    is_repeat = (characters == np.roll(characters, 1)) & segment_has_letter
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_leet = np.isin(characters, _LEET_CODES, kind="table") & segment_has_letter
    # Treat a run of three or more identical leet characters as punctuation, unless a letter follows it.
    run_positions = np.flatnonzero(is_elongated | np.roll(is_elongated, -1))
    run_ends = np.flatnonzero(is_elongated & ~np.roll(is_repeat, -1))
    is_leet[run_positions] &= np.roll(is_letter, -1)[
        run_ends[np.searchsorted(run_ends, run_positions)]
    ]
    is_word_char = is_letter | is_leet
    is_spacer = (
        np.isin(characters, _SPACER_CODES, kind="table")
        & np.roll(is_word_char, 1)
        & np.roll(is_word_char, -1)
    )

    leet_before_letter = (
        is_leet
        & np.roll(is_letter, -1)
        & (np.roll(is_word_char, 1) | (characters != ord("(")))
    )
    arcs = [
        (
            np.arange(len(characters)),
            characters,
            leet_before_letter * np.float32(SIGN_BEFORE_LETTER_COST),
        )
    ]
    leet_positions = np.flatnonzero(is_leet)
    for leet_char, letters in LEET.items():
        positions = leet_positions[characters[leet_positions] == ord(leet_char)]
        arcs += [
            (positions, ord(letter), SUBSTITUTION_COST + np.log(len(letters)))
            for letter in letters
        ]
    positions = np.flatnonzero(is_spacer)
    arcs.append(
        (
            positions,
            _NO_CHARACTER,
            np.where(
                (np.roll(is_word_char, 2) | np.roll(is_letter, -2))[positions],
                WORD_SPLIT_COST,
                LETTER_SPACING_COST,
            ),
        )
    )
    positions = np.flatnonzero(is_repeat & is_word_char)
    arcs.append(
        (
            positions,
            _NO_CHARACTER,
            np.where(is_elongated[positions], ELONGATION_COST, DOUBLED_LETTER_COST),
        )
    )

    arc_positions, outputs, costs = (
        np.concatenate(
            [np.broadcast_to(arc[field], len(arc[0])) for arc in arcs], dtype=dtype
        )
        for field, dtype in enumerate((np.int32, np.int32, np.float32))
    )
    order = np.argsort(arc_positions, kind="stable")
    return Lattice(
        lengths_to_offsets(np.bincount(arc_positions)), outputs[order], costs[order]
    )


def viterbi(
    lattice: Lattice, starts: np.ndarray, lengths: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the best path's output at each position. Positions outside the given sections are unchanged."""
    section = np.arange(len(starts))
    context, score = np.zeros(len(starts), np.int32), np.zeros(len(starts))
    active, backpointers = section, []
    for step in range(lengths.max(initial=0)):
        position = starts[section] + step
        out_degree = lattice.offsets[position + 1] - lattice.offsets[position]
        parent = lengths_to_segment_ids(out_degree)
        arc = concat_ranges(lattice.offsets[position], out_degree)
        section, context, output = section[parent], context[parent], lattice.read[arc]
        symbol = model.symbols[output]
        is_deletion = output == _NO_CHARACTER
        score = (
            score[parent]
            - lattice.cost[arc]
            + np.where(is_deletion, 0, model.log_chance[context, symbol])
        )
        finished = lengths[section] == step + 1
        context = (
            np.where(is_deletion, context, advance_context(context, symbol)) * ~finished
        )

        state = section * CONTEXTS + context
        order = np.argsort(state, kind="stable")
        state_group = np.cumsum(run_start_mask(state[order])) - 1
        max_scores = np.maximum.reduceat(
            score[order], np.flatnonzero(run_start_mask(state_group))
        )
        max_indices = np.flatnonzero(score[order] == max_scores[state_group])
        best = order[max_indices[run_start_mask(state_group[max_indices])]]
        backpointers.append(
            (
                active[parent[best]],
                position[parent[best]],
                output[best],
                np.flatnonzero(finished[best]),
            )
        )
        active = np.flatnonzero(~finished[best])
        section, context, score = (
            values[best[active]] for values in (section, context, score)
        )

    decoded = lattice.read[lattice.offsets[:-1]]
    path_indices = np.zeros(0, np.int64)
    for parent, position, output, finished in reversed(backpointers):
        path_indices = np.append(path_indices, finished)
        decoded[position[path_indices]] = output[path_indices]
        path_indices = parent[path_indices]
    return decoded


def _decode(segments: pa.Array, model: CharacterModel) -> pa.Array:
    characters, bounds = code_points(segments)
    lattice = build_lattice(characters, model)
    section_counts = -(-np.diff(bounds) // SECTION_CHARACTERS)
    splits = np.append(
        np.repeat(bounds[:-1], section_counts)
        + concat_ranges(0, section_counts) * SECTION_CHARACTERS,
        bounds[-1],
    )
    lengths = np.diff(splits)
    is_ambiguous = np.diff(lattice.offsets[splits]) > lengths
    decoded = viterbi(lattice, splits[:-1][is_ambiguous], lengths[is_ambiguous], model)
    lines = decoded[decoded != _NO_CHARACTER][:-1].tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([lines]), "\n").flatten()


def restore_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely original texts, lowercased and with whitespace collapsed to single spaces."""
    unique_segments, codes, offsets = _split_segments(texts, model)
    batches = blocks([pa.record_batch({"text": unique_segments})], _LATTICE_BYTES)
    decoded = pa.concat_arrays([_decode(batch["text"], model) for batch in batches])
    return pc.binary_join(to_list_array(decoded.take(codes), offsets), " ")
