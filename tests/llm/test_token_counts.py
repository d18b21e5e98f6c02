"""Test token counts against a reference Viterbi search and the tokenizers library's unigram model."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ampyard.llm.inputs import UNIGRAM_MODEL, tokenizer_file
from ampyard.llm.token_counts import (
    UNKNOWN_PENALTY,
    PretokenTrie,
    Vocabulary,
    count_tokens,
    piece_scores,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows_equal


def reference_token_count(
    word: str, pieces: dict[str, float], byte_fallback: bool
) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (best[start][0] + pieces[word[start:end]], best[start][1] + 1)
            for start in range(end)
            if word[start:end] in pieces
        ]
        if word[end - 1] not in pieces:
            fallback_token_count = len(word[end - 1].encode()) if byte_fallback else 1
            candidates.append(
                (
                    best[-1][0] + min(pieces.values()) - UNKNOWN_PENALTY,
                    best[-1][1] + fallback_token_count,
                )
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé\n", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abcé\n🙂", min_size=1, max_size=12), min_size=1, unique=True),
    st.booleans(),
)
def test_trie_counts_match_per_word_viterbi(pieces, words, byte_fallback):
    counts = PretokenTrie(pa.array(words)).terminal_counts(
        Vocabulary(pieces, byte_fallback)
    )
    assert counts.tolist() == [
        reference_token_count(word, pieces, byte_fallback) for word in words
    ]


def test_trie_stores_shared_prefix_once():
    assert (
        len(PretokenTrie(pa.array(["there", "the", "then", "a"])).positions)
        == len("there") + 2
    )


def test_ranked_piece_probabilities_sum_to_one():
    scores = piece_scores(
        SentencePieceProcessor(model_file=tokenizer_file(UNIGRAM_MODEL))
    )
    assert (
        sum(map(math.exp, scores.values())) == pytest.approx(1)
        and scores[" the"] > scores[" Device"]
    )


def test_counts_match_tokenizers_library(spark):
    model_path = tokenizer_file(UNIGRAM_MODEL)
    scores = piece_scores(SentencePieceProcessor(model_file=model_path))
    fallback_pieces = [
        (piece, min(scores.values()))
        for piece in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram(
            [*fallback_pieces, *scores.items()], unk_id=0, byte_fallback=True
        )
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(" +"), "merged_with_next"
    )

    def get_expected_counts(text):
        prefixed_text = f" {text}" if text else ""
        return len(
            reference_tokenizer.pre_tokenizer.pre_tokenize_str(prefixed_text)
        ), len(reference_tokenizer.encode(prefixed_text).ids)

    rows = [(1, "The theory of the    theatre,\nin 1984."), *make_edge_case_rows()]
    assert_rows_equal(
        count_tokens(documents(spark, rows), model_path),
        [(doc_id, *get_expected_counts(text)) for doc_id, text in rows],
    )
    assert_rows_equal(
        count_tokens(documents(spark, [(1, None)]), model_path), [(1, 0, 0)]
    )
    assert count_tokens(documents(spark, []), model_path).isEmpty()
