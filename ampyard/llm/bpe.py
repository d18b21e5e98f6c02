"""BPE encoding via a lookup table of distinct words, and decoding via a join of token ids to the vocabulary.

Spark splits the texts into words, and each distinct word in the corpus is encoded once. Joining every
occurrence to the lookup table would shuffle the corpus twice and cause skew on frequent words. Instead,
documents are stored in dictionary-encoded blocks, as indices into each block's list of distinct words. The
lookup table is sharded by word hash: each dictionary is split into per-shard requests, and the responses are
joined back by block and index. The blocks are bucketed, so they are not shuffled.
"""

import json
import uuid
from array import array
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    replace,
    sequence,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ampyard.llm.arrays import (
    blocks,
    dictionary_encode_words,
    to_list_array,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
)
from ampyard.llm.corpus import CHECKPOINT_CONF, doc_id, checkpoint_to_table, valid_text
from ampyard.session import (
    Scratch,
    create_single_partition_df,
    get_parallelism,
    temporary_settings,
)
from ampyard.sources import files

BLOCK_WORDS = 5_000_000
WORDS_PER_ROW = 250_000
WORDS_PER_SHARD = 100_000
MAX_BROADCAST_PIECES = 2_000_000
# Decoding joins this many consecutive ids per row, since per-row overhead far exceeds the cost of a lookup.
IDS_PER_ROW = 8

_BLOCK_SCHEMA = "block long, words array<string>, doc_ids array<long>, lengths array<long>, slots binary"
_REQUEST_SCHEMA = "shard long, asking long, asked binary, lines binary"
_RESPONSE_SCHEMA = "asking long, asked binary, counts binary, ids binary"


def _read_tokenizer(path: str) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    if not json.loads(tokenizer_json)["model"].get("end_of_word_suffix"):
        raise ValueError(
            f"{path} is not a BPE tokenizer that marks word ends and drops white space."
        )
    return tokenizer_json


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, so the high bytes of small values take very little space."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy().tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return planes.T.copy().view("<u4").ravel()


def _word_counts(batch: pa.RecordBatch) -> np.ndarray:
    return batch["words"].value_lengths().to_numpy() + 8


def _block_rows(
    number: int, block: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the block's dictionary row (most frequent word first), then its dictionary-encoded documents."""

    def make_row(**columns: Sequence) -> pa.RecordBatch:
        columns["block"] = [number]
        return pa.record_batch(
            {name: columns.get(name, [None]) for name in schema.names}, schema
        )

    dictionary, codes, offsets = dictionary_encode_words(block["words"])
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    indices = np.argsort(frequency_order).astype(np.int32)[codes]
    yield make_row(
        words=to_list_array(
            dictionary.take(frequency_order), np.array([0, len(dictionary)])
        )
    )
    documents = pa.record_batch(
        {"doc_id": block["doc_id"], "words": to_list_array(indices, offsets)}
    )
    for chunk in blocks([documents], WORDS_PER_ROW, _word_counts):
        yield make_row(
            doc_ids=[chunk["doc_id"].to_pylist()],
            lengths=[chunk["words"].value_lengths().to_pylist()],
            slots=[_pack(chunk["words"].flatten().to_numpy())],
        )


def _store_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Split texts into words and write them as dictionary-encoded blocks to a table bucketed by block.

    The tokenizer splits on spaces and newlines under any normalisation; all finer splitting is left to it.
    """
    spark = docs.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            blocks(batches, block_words, _word_counts), first_block_id
        ):
            yield from _block_rows(block_id, block, schema)
            del block
        release_memory()

    single_line_text = replace(valid_text(), lit("\n"), lit(" "))
    words = docs.select(doc_id(), split(single_line_text, " ").alias("words"))
    name = f"ampyard_blocks_{uuid.uuid4().hex}"
    path = Scratch(spark).folder()
    num_buckets = min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = words.mapInArrow(encode_blocks, _BLOCK_SCHEMA).write.bucketBy(
        num_buckets, "block"
    )
    with temporary_settings(spark, CHECKPOINT_CONF):
        writer.saveAsTable(name, "parquet", path=path, compression="zstd")
    files.delete_on_exit(spark, path)
    table = spark.table(name)
    # The table is external, so dropping it keeps the files, and the DataFrame retains the bucket spec.
    spark.sql(f"drop table {name}")
    return table


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's dictionary into one compressed request row per lookup table shard."""
    for batch in batches:
        for block_id, words in zip(batch["block"].to_pylist(), batch["words"]):
            hashes = map(
                xxhash.xxh3_64_intdigest,
                words.values.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
            shard_ids = (np.fromiter(hashes, np.uint64) % shards).astype(
                np.min_scalar_type(shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            starts = np.flatnonzero(run_start_mask(shard_ids[order]))
            payloads = pc.binary_join(
                to_list_array(words.values.take(order), np.append(starts, len(order))),
                "\n",
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[starts]].astype(np.int64),
                    "asking": np.full(len(starts), block_id),
                    "asked": [
                        _pack(indices) for indices in np.split(order, starts[1:])
                    ],
                    "lines": [
                        zstandard.compress(payload.as_buffer(), 1)
                        for payload in payloads
                    ],
                }
            )


class _WordTable(dict):
    """One shard of the word-to-token-ids lookup table. Words are encoded on first access and cached."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __missing__(self, word: bytes) -> bytes:
        self[word] = array(
            "I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        ).tobytes()
        return self[word]

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Return the per-word token counts and concatenated token ids for each request row."""
        counts, ids = [], []
        for payload in requests["lines"]:
            encoded_words = [
                self[word]
                for word in zstandard.decompress(payload.as_py()).split(b"\n")
            ]
            counts.append(_pack(np.fromiter(map(len, encoded_words), np.int64) // 4))
            ids.append(_pack(np.frombuffer(b"".join(encoded_words), np.uint32)))
        return pa.record_batch(
            {
                "asking": requests["asking"],
                "asked": requests["asked"],
                "counts": counts,
                "ids": ids,
            }
        )


def _lookup_token_ids(dictionaries: DataFrame, tokenizer_json: str) -> DataFrame:
    """Look up token ids for the `words` of each `block` in the sharded lookup table."""
    spark = dictionaries.sparkSession
    (num_distinct,) = (
        dictionaries.select(explode("words").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()
    )
    shards = num_distinct // WORDS_PER_SHARD + 1
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def lookup_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_WordTable(tokenizer_bc.value).answer, batches)
        release_memory()

    requests = dictionaries.mapInArrow(
        partial(_build_lookup_requests, shards=shards), _REQUEST_SCHEMA
    )
    return requests.groupBy("shard").applyInArrow(lookup_shard, _RESPONSE_SCHEMA)


def _assemble_token_ids(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Replace each dictionary index in a block's documents with the token ids of that word."""
    requested_indices, counts, ids = (
        np.concatenate([_unpack(packed.as_py()) for packed in answers[name]])
        for name in ("asked", "counts", "ids")
    )
    ids_by_index = to_list_array(ids.view(np.int32), lengths_to_offsets(counts)).take(
        np.argsort(requested_indices)
    )
    batches = []
    for doc_ids, lengths, indices in zip(
        documents["doc_ids"], documents["lengths"], documents["slots"]
    ):
        word_tokens = ids_by_index.take(_unpack(indices.as_py()))
        offsets = word_tokens.offsets.to_numpy()[
            lengths_to_offsets(lengths.values.to_numpy())
        ]
        batches.append(
            pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "ids": to_list_array(word_tokens.values, offsets),
                }
            )
        )
    release_memory()
    return pa.Table.from_batches(batches)


def encode(
    docs: DataFrame, tokenizer_path: str, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return `doc_id` and the untruncated token `ids` of each text, exactly matching the `tokenizers` library.

    The tokenizer must use an end-of-word suffix and drop whitespace. Special tokens are not added, but are
    recognised if they appear literally in a text. Null and blank texts have no ids. Each input row produces
    one output row, even if its id is null or duplicated; other columns are ignored.
    """
    tokenizer_json = _read_tokenizer(tokenizer_path)
    block_rows = _store_blocks(docs, block_words)
    responses = _lookup_token_ids(
        block_rows.where(col("words").isNotNull()).select("block", "words"),
        tokenizer_json,
    )
    documents = block_rows.where(col("slots").isNotNull()).drop("words")
    by_block = documents.groupBy("block").cogroup(responses.groupBy("asking"))
    return by_block.applyInArrow(_assemble_token_ids, "doc_id long, ids array<int>")


def _merge_document_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the consecutive chunks of each document. A non-null `carried` marks its first row."""

    def merge_chunks(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(chunks)
        doc_starts = (
            pc.indices_nonzero(rows["carried"].is_valid()).to_numpy().astype(np.int64)
        )
        non_empty = pc.binary_length(rows["pieces"]).to_numpy() > 0
        pieces = to_list_array(
            rows["pieces"].filter(non_empty),
            lengths_to_offsets(non_empty)[np.append(doc_starts, rows.num_rows)],
        )
        return pa.record_batch(
            {
                "carried": rows["carried"].take(doc_starts),
                "decoded": pc.binary_join(pieces, " "),
            }
        )

    pending = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["carried"].is_valid())
        if len(doc_starts):
            yield merge_chunks([*pending, batch.slice(0, doc_starts[-1].as_py())])
            pending = []
            batch = batch.slice(doc_starts[-1].as_py())
        pending.append(batch)
    if pending:
        yield merge_chunks(pending)


def decode(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and `decoded`, the space-separated tokens for each row's `ids`.

    This matches the `tokenizers` library for a tokenizer without a decoder, including special tokens.
    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. The vocabulary is
    broadcast, which avoids a shuffle and keeps each document's tokens contiguous and in order.
    """
    tokenizer = Tokenizer.from_str(_read_tokenizer(tokenizer_path))
    if (
        tokenizer.decoder is not None
        or tokenizer.get_vocab_size() > MAX_BROADCAST_PIECES
    ):
        raise ValueError(
            f"{tokenizer_path} has its own decoder or over {MAX_BROADCAST_PIECES} pieces."
        )
    vocab = checkpoint_to_table(
        create_single_partition_df(
            encoded.sparkSession, tokenizer.get_vocab().items(), "piece string, id int"
        )
    )
    starts = sequence(lit(0), greatest(size("ids") - 1, lit(0)), lit(IDS_PER_ROW))
    positions = range(IDS_PER_ROW)
    chunks = encoded.select(struct(*keep).alias("carried"), "ids").withColumn(
        "start", explode(starts)
    )
    chunks = chunks.select(
        when(col("start") == 0, col("carried")).alias("carried"),
        *(get("ids", col("start") + pos).alias(f"id_{pos}") for pos in positions),
    )
    for pos in positions:
        chunks = chunks.join(
            broadcast(vocab.toDF(f"piece_{pos}", f"id_{pos}")), f"id_{pos}", "left"
        )
    joined = chunks.select(
        "carried",
        concat_ws(" ", *(f"piece_{pos}" for pos in positions)).alias("pieces"),
    )
    schema = StructType([joined.schema["carried"]]).add("decoded", "string")
    return joined.mapInArrow(_merge_document_chunks, schema).select(
        "carried.*", "decoded"
    )
