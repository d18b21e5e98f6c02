"""Token counting under a unigram model, using Viterbi segmentation over a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore inserts the distinct
pre-tokens of a block of texts into a trie, computes each node's forward score once, level by level, and reads
the counts from the terminal nodes. This needs no shuffle and never materialises the tokens.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ampyard.llm.arrays import (
    blocks,
    code_points,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from ampyard.llm.corpus import broadcast, select_texts

BLOCK_BYTES = 4 << 20
SPACE_MARK = "▁"
# Out-of-vocabulary characters score this much below the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_END_SENTINEL = 0x110000
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


def piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each non-special piece, with the space marker replaced by a space.

    Unigram models store log-probabilities directly. BPE models, detected by their all-integer scores, only
    store ranks, so their pieces are assigned Zipf probabilities in id order.
    """
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        index
        for index in range(len(processor))
        if not any(check(index) for check in special_checks)
    ]
    scores = np.array([processor.get_score(index) for index in ids])
    if np.all(scores == np.round(scores)):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = (processor.id_to_piece(index).replace(SPACE_MARK, " ") for index in ids)
    return dict(zip(pieces, scores.tolist()))


class Vocabulary:
    """A unigram vocabulary, indexed to find all pieces that end at a given position.

    All such pieces are suffixes of the longest match. Row `n` of `lengths` and `scores` lists them for piece
    `n`, longest first. Pieces are numbered from 1; row 0 is for positions where no piece ends.
    """

    def __init__(self, pieces: dict[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
        suffix_matches = [[(1, self.unknown_score)]]
        states = {"": 0}
        for piece in pieces:
            suffixes = [piece[start:] for start in range(len(piece))]
            multi_char_matches = [
                (len(suffix), pieces[suffix])
                for suffix in suffixes[:-1]
                if suffix in pieces
            ]
            suffix_matches.append(
                [*multi_char_matches, (1, pieces.get(piece[-1], self.unknown_score))]
            )
            for suffix in suffixes:
                states.setdefault(suffix, len(states))
        width = max(map(len, suffix_matches))
        table = np.array(
            [row + [(1, -np.inf)] * (width - len(row)) for row in suffix_matches]
        )
        self.lengths = table[:, :, 0].astype(np.int32)
        self.scores = table[:, :, 1].copy()
        # Edge n consumes one character, scanning backwards, and transitions to state n + 1.
        self._edges = pa.array(
            states[tail[1:]] * (_END_SENTINEL + 1) + ord(tail[0])
            for tail in states
            if tail
        )
        self._piece_at = np.zeros(len(states), np.int32)
        self._piece_at[[states[piece] for piece in pieces]] = np.arange(
            1, len(pieces) + 1
        )

    def longest_pieces(
        self, characters: np.ndarray, end_positions: np.ndarray
    ) -> np.ndarray:
        """Find the longest piece ending at each of `end_positions` by scanning backwards."""
        longest = np.zeros(len(end_positions), np.int32)
        state = np.zeros(len(end_positions), np.int64)
        active = np.arange(len(end_positions))
        lookback = 0
        while active.size:
            edge_keys = (
                state * (_END_SENTINEL + 1)
                + characters[end_positions[active] - lookback]
            )
            edge = (
                pc.index_in(edge_keys, self._edges)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            active = active[edge >= 0]
            state = edge[edge >= 0] + 1
            lookback = lookback + 1
            piece = self._piece_at[state]
            longest[active[piece > 0]] = piece[piece > 0]
        return longest


class PretokenTrie:
    """A trie of distinct pre-tokens, with nodes numbered in level order from the root, 0.

    Pre-tokens are inserted in sorted order, so each reuses its predecessor's path for their longest common
    prefix. `node_at` maps each character to its node, and `terminals` maps each pre-token to its terminal
    node.
    """

    def __init__(self, pretokens: pa.Array):
        order = pc.sort_indices(pretokens).to_numpy()
        characters, offsets = code_points(pretokens.take(order))
        self.characters = characters.copy()
        lengths = np.diff(offsets)
        self.characters[offsets[1:] - 1] = _END_SENTINEL
        pretoken_ids = lengths_to_segment_ids(lengths)
        depth = concat_ranges(0, lengths)
        is_mismatch = (
            self.characters
            != self.characters[offsets[np.maximum(pretoken_ids - 1, 0)] + depth]
        )
        is_mismatch[0] = True
        mismatch_cumsum = lengths_to_offsets(is_mismatch)
        is_new = (mismatch_cumsum[1:] > mismatch_cumsum[offsets[pretoken_ids]]) & (
            self.characters != _END_SENTINEL
        )

        level_order = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        self.node_at = np.empty(len(depth), np.int32)
        self.node_at[level_order] = np.cumsum(is_new[level_order])
        self.node_at[offsets[1:] - 1] = 0
        self.positions = level_order[is_new[level_order]]
        self.levels = lengths_to_offsets(np.bincount(depth[self.positions]))
        self.terminals = np.empty(len(order), np.int32)
        self.terminals[order] = self.node_at[offsets[1:] - 2]

    def terminal_counts(self, vocabulary: Vocabulary) -> np.ndarray:
        """Count the tokens in each pre-token's best segmentation, breaking ties by the longer final piece."""
        forward_scores = np.zeros(len(self.positions) + 1)
        counts = np.zeros(len(self.positions) + 1, np.int64)
        pieces = vocabulary.longest_pieces(self.characters, self.positions)
        fallback_counts = (
            1
            + np.digitize(self.characters[self.positions], _UTF8_LIMITS)
            * vocabulary.byte_fallback
        )
        for start, stop in pairwise(self.levels):
            scores = vocabulary.scores[pieces[start:stop]]
            predecessors = self.node_at[
                self.positions[start:stop, None]
                - vocabulary.lengths[pieces[start:stop]]
            ]
            path_scores = forward_scores[predecessors] + scores
            best = np.arange(stop - start), path_scores.argmax(axis=1)
            forward_scores[start + 1 : stop + 1] = path_scores[best]
            increments = np.where(
                scores[best] == vocabulary.unknown_score, fallback_counts[start:stop], 1
            )
            counts[start + 1 : stop + 1] = counts[predecessors[best]] + increments
        return counts[self.terminals]


def _pretokenize(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each run of spaces. Return all pre-tokens and each text's offset into them."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    pretokens = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pretokens, np.searchsorted(starts, text_offsets)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `n_pretokens` and `n_tokens` for each document, using a SentencePiece vocabulary.

    Texts are normalised by the model and segmented into the most likely pieces (see `piece_scores`). An
    out-of-vocabulary character counts as one token per byte if the model uses byte fallback, otherwise as one.

    Null and empty texts have no tokens, and long texts are not truncated. Each input row produces one output
    row, even with a null or duplicate id; other columns are ignored.
    """
    model = SentencePieceProcessor(model_file=model_path)
    model_vocabulary = Vocabulary(
        piece_scores(model), model.is_byte(model.piece_to_id("<0x00>"))
    )
    broadcast_model = broadcast(docs.sparkSession, (model, model_vocabulary))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor, vocabulary = broadcast_model.value
        for block in blocks(batches, BLOCK_BYTES):
            normalised = (processor.normalize(text.as_py()) for text in block["text"])
            pretokens, offsets = _pretokenize(
                [text.replace(SPACE_MARK, " ").encode() for text in normalised]
            )
            token_offsets = np.zeros(len(offsets), np.int64)
            if len(pretokens):
                encoded = pretokens.dictionary_encode()
                counts = PretokenTrie(encoded.dictionary).terminal_counts(vocabulary)
                token_offsets = lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                    offsets
                ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_pretokens": np.diff(offsets),
                    "n_tokens": np.diff(token_offsets),
                }
            )

    return select_texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_pretokens long, n_tokens long"
    )
