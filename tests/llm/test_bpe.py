"""Test BPE encoding and decoding of full texts against the tokenizers library."""

import random

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ampyard.llm import bpe
from ampyard.llm.inputs import WORD_TOKENIZER, tokenizer_file
from ampyard.session import create_single_partition_df, temporary_settings
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows_equal

TOKENIZER_PATH = tokenizer_file(WORD_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
# Fragments that produce word-boundary edge cases when concatenated.
FRAGMENTS = [
    *"aSéßİΣÅ9½.,;!?'-<| \n\t\x0b\x1c\x85\xa0\u2003\u0301\u0338क़日🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    ("block_words", "shard_words"),
    [(bpe.BLOCK_WORDS, bpe.WORDS_PER_SHARD), (300, 4000)],
)
def test_round_trip_matches_tokenizers_library(
    spark_at_scale, monkeypatch, block_words, shard_words
):
    monkeypatch.setattr(bpe, "WORDS_PER_SHARD", shard_words)
    rng = random.Random(block_words)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(300)
    ] + make_edge_case_rows()
    expected = [
        (doc_id, TOKENIZER.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    with temporary_settings(
        spark_at_scale, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        encoded_df = bpe.encode(
            documents(spark_at_scale, rows), TOKENIZER_PATH, block_words
        )
        assert_rows_equal(
            bpe.decode(encoded_df, TOKENIZER_PATH, keep=("doc_id", "ids")),
            [
                (doc_id, ids, TOKENIZER.decode(ids, skip_special_tokens=False))
                for doc_id, ids in expected
            ],
        )


def test_word_maps_to_same_shard_across_blocks():
    words = [f"word{i}" for i in range(200)]
    batch = pa.record_batch({"block": [1, 2], "words": [words, words[::-2]]})
    requests = pa.Table.from_batches(bpe._build_lookup_requests([batch], 7)).to_pylist()
    shard_word_pairs = {
        (row["shard"], word)
        for row in requests
        for word in zstandard.decompress(row["lines"]).split()
    }
    assert len(shard_word_pairs) == len(words) and len(requests) == 2 * 7


def test_round_trip_does_not_shuffle_documents_or_leak_tables(spark_at_scale, capsys):
    bpe.decode(
        bpe.encode(documents(spark_at_scale, [(1, "a b")]), TOKENIZER_PATH),
        TOKENIZER_PATH,
    ).explain()
    assert "hashpartitioning(block" not in capsys.readouterr().out
    assert spark_at_scale.sql("show tables like 'ampyard_blocks*'").isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [None, 320, 999_999, 49_407])]
    decoded_df = bpe.decode(
        create_single_partition_df(spark, rows, "doc_id long, ids array<int>"),
        TOKENIZER_PATH,
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_no_tokens(spark, rows):
    assert_rows_equal(
        bpe.decode(bpe.encode(documents(spark, rows), TOKENIZER_PATH), TOKENIZER_PATH),
        [(doc_id, "") for doc_id, _ in rows],
    )


def test_encode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        bpe.encode(documents(spark, []), tokenizer_file("byte_bpe_50k.json"))
