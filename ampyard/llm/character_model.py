"""Character 4-gram language model: the probability of each letter given the previous three in its word.

Letters are mapped to 31 symbols, and all other characters to a word boundary symbol. The model is therefore a
single table of 32^4 entries, regardless of corpus size.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.llm.arrays import blocks, code_points
from ampyard.llm.corpus import select_texts

SYMBOLS = 32
BOUNDARY = 0
CONTEXT_LETTERS = 3
CONTEXTS = SYMBOLS**CONTEXT_LETTERS
_LATIN_LETTERS = 26
_BLOCK_BYTES = 256 << 10


class CharacterModel(NamedTuple):
    """The symbol lookup table `symbols[code point]` and log probabilities `log_chance[context, symbol]`."""

    symbols: np.ndarray
    log_chance: np.ndarray


def build_symbol_table() -> np.ndarray:
    """Map code points to symbols: a-z (ignoring case and accents) to 1-26, and other letters to 27-31."""
    table = np.full(0x110000, BOUNDARY, np.int8)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        base = unicodedata.normalize("NFKD", letter)[0].lower()
        fallback = _LATIN_LETTERS + 1 + ord(base[0]) % (SYMBOLS - _LATIN_LETTERS - 1)
        table[ord(letter)] = (
            ord(base) - ord("a") + 1 if "a" <= base <= "z" else fallback
        )
    return table


def advance_context(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Return the context after appending `symbol`. A word boundary resets the context."""
    return np.where(symbol == BOUNDARY, 0, (context * SYMBOLS + symbol) % CONTEXTS)


def preceding_contexts(symbols: np.ndarray) -> np.ndarray:
    """Return the context preceding each symbol of a text."""
    context = np.zeros(len(symbols), np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, CONTEXT_LETTERS + 1):
        in_word[lag:] &= symbols[:-lag] != BOUNDARY
        context[lag:] += (symbols[:-lag] * in_word[lag:]).astype(
            np.int32
        ) * SYMBOLS ** (lag - 1)
    return context


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell interpolation to n-gram counts whose last axis is the next symbol."""
    lower_order = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / SYMBOLS
    )
    num_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model from character n-gram counts. An empty corpus gives a uniform distribution."""
    symbol_table = build_symbol_table()
    symbol_table_bc = docs.sparkSession.sparkContext.broadcast(symbol_table)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CONTEXTS * SYMBOLS, np.int64)
        for block in blocks(batches, _BLOCK_BYTES):
            symbols = symbol_table_bc.value[code_points(block["text"])[0]]
            np.add.at(counts, preceding_contexts(symbols) * SYMBOLS + symbols, 1)
        ngram_ids = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"cell": ngram_ids, "count": counts[ngram_ids]})

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_ngrams, "cell long, count long")
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(CONTEXTS * SYMBOLS)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    probs = _witten_bell_smooth(
        counts.reshape([SYMBOLS] * (CONTEXT_LETTERS + 1))
    ).reshape(CONTEXTS, SYMBOLS)
    # Allow any number of consecutive boundaries between words without penalty.
    probs[0, BOUNDARY] = 1
    return CharacterModel(symbol_table, np.log(probs).astype(np.float32))
