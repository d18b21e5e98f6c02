"""Exact substring deduplication using a suffix array built in blocks.

A window is a substring of `min_bytes` bytes, and its minimizer (the `anchor` column) is the minimum hash of
its n-grams. Equal windows have equal minimizers, so partitioning suffixes by minimizer keeps matches in the
same task, and a suffix whose minimizer occurs only once needs no sorting. Adjacent windows usually share a
minimizer and are shuffled together as one chunk of text. Each task sorts its suffixes (see
`difference_cover`), and adjacent equal entries are the repeats.

Chunks are deduplicated before sorting. A skewed minimizer that still has too many distinct chunks, as at the
boundary of a passage shared by many documents, is split by re-chunking only those chunks with longer n-grams.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ampyard.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from ampyard.llm.corpus import (
    to_keyed_rows,
    aggregate_for_skew_join,
    row_key,
    shard_id,
    checkpoint_to_table,
    raw_text,
)
from ampyard.llm.difference_cover import MIN_DEPTH, SuffixSorter, tie_mask
from ampyard.session import Scratch

MIN_BYTES = 400
# About fifty short words, long enough that a passage won't repeat by chance.
PASSAGE_BYTES = 250
PIECES_PER_ANCHOR = 2048
BLOCK_BYTES = 256 << 10
_WINDOWS_PER_BATCH = 1 << 16


def _ngram_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every substring of `width` bytes. `width` must be at least 8."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * GOLDEN_RATIO_64
    current_width = 8
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            (hashes[:-step] ^ hashes[:-step] >> np.uint64(29)) + hashes[step:]
        ) * GOLDEN_RATIO_64
        current_width += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_by_minimizer(
    data: bytes, window_bytes: int, num_ngrams: int
) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Split a text into overlapping chunks whose windows share the minimum of their `num_ngrams` hashes.

    Yields each chunk's start offset, size, minimizer, minimizer occurrence count and digest.
    """
    for batch_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_bytes - 1]
        hashes = _ngram_hashes(batch, window_bytes - num_ngrams + 1).view(np.int64)
        minimizers = _sliding_minimum(hashes, num_ngrams)
        run_starts = np.flatnonzero(run_start_mask(minimizers)).tolist()
        for begin, end in zip(run_starts, [*run_starts[1:], len(minimizers)]):
            minimizer = minimizers[begin]
            for start in range(begin, end, num_ngrams):
                last = min(start + num_ngrams, end) - 1
                chunk = batch[start : last + window_bytes]
                hits = np.count_nonzero(hashes[start : last + num_ngrams] == minimizer)
                yield batch_start + start, len(chunk), int(
                    minimizer
                ), hits, hashlib.sha256(chunk).digest()[:16]


def _split_into_pieces(
    texts: DataFrame, window_bytes: int, num_ngrams: int
) -> DataFrame:
    fields = {
        "start": pa.int32(),
        "size": pa.int32(),
        "anchor": pa.int64(),
        "hits": pa.int32(),
    }
    chunk_type = pa.struct(fields | {"digest": pa.binary()})

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = pa.array(
                (
                    list(_split_by_minimizer(data.as_py(), window_bytes, num_ngrams))
                    for data in batch["data"]
                ),
                pa.list_(chunk_type),
            )
            chunk_batch = pa.RecordBatch.from_struct_array(chunks.flatten())
            yield chunk_batch.append_column(
                "key", batch["key"].take(chunks.value_parent_indices())
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        split_batches,
        f"start int, size int, anchor long, hits int, digest binary, key {key_type}",
    )


def _repeats_in_block(chunks: pa.Table, window_bytes: int) -> pa.Table:
    """Sort the suffixes of distinct chunks and return the byte ranges covered by runs of repeated windows."""
    sizes = pc.binary_length(chunks["data"]).to_numpy()
    offsets = lengths_to_offsets(sizes)
    sorter = SuffixSorter(b"".join(chunks["data"].to_pylist()), window_bytes)
    in_duplicate_chunk = np.repeat(chunks["copies"].to_numpy() > 1, sizes)
    is_repeated = np.zeros(offsets[-1], bool)
    for starts, is_group_start in sorter.buckets(
        concat_ranges(offsets[:-1], sizes - window_bytes + 1)
    ):
        is_repeated[starts] = tie_mask(is_group_start) | in_duplicate_chunk[starts]
    begins, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    chunk_ids = np.searchsorted(offsets, begins, side="right") - 1
    return pa.table(
        {
            "digest": chunks["digest"].take(chunk_ids),
            "begin": begins - offsets[chunk_ids],
            "end": ends + window_bytes - 1 - offsets[chunk_ids],
        }
    )


def _find_repeated_ranges(
    texts: DataFrame,
    window_bytes: int,
    num_ngrams: int,
    skew_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the byte ranges (`key`, `begin`, `end`) of repeated windows in `texts` (`key`, `data`)."""
    with Scratch(texts.sparkSession) as local_scratch:
        chunks = checkpoint_to_table(
            _split_into_pieces(texts, window_bytes, num_ngrams), local_scratch
        )
        repeated_minimizers = aggregate_for_skew_join(
            chunks, "anchor", F.sum("hits").alias("total")
        ).filter("total > 1")
        chunks = checkpoint_to_table(
            chunks.join(repeated_minimizers, "anchor", "left_semi"), scratch
        )
    distinct_chunks = chunks.groupBy("anchor", "digest", "size").agg(
        count("*").alias("copies"), F.min(struct("key", "start")).alias("origin")
    )
    distinct_chunks = checkpoint_to_table(
        distinct_chunks.select("anchor", "digest", "size", "copies", "origin.*"),
        scratch,
    )
    is_skewed = (count("*") > skew_threshold) & lit(num_ngrams > 1)
    minimizer_stats = aggregate_for_skew_join(
        distinct_chunks,
        "anchor",
        is_skewed.alias("crowded"),
        F.sum("size").alias("bytes"),
    )
    has_skew, total_bytes = minimizer_stats.agg(
        F.max("crowded"), F.sum("bytes")
    ).first()

    chunk_data = distinct_chunks.join(texts, "key").select(
        "anchor",
        "digest",
        "copies",
        substring("data", col("start") + 1, col("size")).alias("data"),
    )
    skewed_spans = None
    if has_skew:
        chunk_data = checkpoint_to_table(
            chunk_data.join(minimizer_stats.drop("bytes"), "anchor"), scratch
        )
        skewed_chunks = chunk_data.filter("crowded")
        chunk_data = chunk_data.filter("not crowded")
        capped_copies = explode(
            array_repeat("data", least("copies", lit(2)).cast("int"))
        )
        skewed_texts = skewed_chunks.select(
            col("digest").alias("key"), capped_copies.alias("data")
        )
        # Merge first to avoid joining every copy of a chunk to each of its many small ranges.
        skewed_spans = _merge_spans_by_key(
            _find_repeated_ranges(
                skewed_texts,
                window_bytes,
                max(num_ngrams // 16, 1),
                skew_threshold,
                scratch,
            )
        )

    block_count = lit((total_bytes or 0) // BLOCK_BYTES + 1)
    by_block = chunk_data.select(
        shard_id("anchor", block_count).alias("block"), "digest", "copies", "data"
    )
    repeated_ranges = by_block.groupBy("block").applyInArrow(
        lambda block: _repeats_in_block(block, window_bytes),
        "digest binary, begin long, end long",
    )
    if skewed_spans is not None:
        repeated_ranges = repeated_ranges.unionByName(
            skewed_spans.select(col("key").alias("digest"), inline("spans"))
        )
    begin, end = (
        (col("start") + col(bound)).alias(bound) for bound in ("begin", "end")
    )
    return chunks.join(repeated_ranges, "digest").select("key", begin, end)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent byte ranges. The ranges must be sorted and must not be nested."""

    def has_gap_before(span: Column, index: Column) -> Column:
        return (index == 0) | (span["begin"] > get(ranges, index - 1)["end"])

    def has_gap_after(span: Column, index: Column) -> Column:
        return coalesce(span["end"] < get(ranges, index + 1)["begin"], lit(True))

    return zip_with(
        F.filter(ranges, has_gap_before),
        F.filter(ranges, has_gap_after),
        lambda first, last: struct(
            first["begin"].alias("begin"), last["end"].alias("end")
        ),
    )


def _merge_spans_by_key(ranges: DataFrame) -> DataFrame:
    """Merge the byte ranges of each `key` into maximal `spans`."""
    sorted_ranges = ranges.groupBy("key").agg(
        sort_array(collect_set(struct("begin", "end"))).alias("all")
    )
    return sorted_ranges.select("key", _merge_ranges(col("all")).alias("spans"))


def _repeated_spans(
    docs: DataFrame, window_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return `key` and `spans` for documents containing a repeated substring of `window_bytes` bytes."""
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(row_key(), raw_text().cast("binary").alias("data"))
        return checkpoint_to_table(
            _merge_spans_by_key(
                _find_repeated_ranges(
                    texts, window_bytes, window_bytes * 4 // 5, skew_threshold, scratch
                )
            )
        )


def _with_kept_parts(docs: DataFrame, min_bytes: int, skew_threshold: int) -> DataFrame:
    """Return each document's `key`, `row`, `n_bytes`, repeated `spans` and the `parts` between them.

    Parts are sliced at byte offsets, which may split a multi-byte character.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}.")
    df = to_keyed_rows(docs).join(
        _repeated_spans(docs, min_bytes, skew_threshold), "key", "left"
    )
    df = df.select(
        "key",
        "row",
        coalesce("spans", array()).alias("spans"),
        coalesce("row.text", lit("")).cast("binary").alias("data"),
    )
    parts = zip_with(
        array_prepend(col("spans.end").cast("array<int>"), 0),
        array_append(col("spans.begin").cast("array<int>"), length("data")),
        lambda begin, end: substring("data", begin + 1, end - begin).cast("string"),
    )
    n_bytes = length("data").cast("long")
    return df.select(
        "key", "row", "spans", n_bytes.alias("n_bytes"), parts.alias("parts")
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    skew_threshold: int = PIECES_PER_ANCHOR,
    passage_bytes: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, removed `spans` (`begin`, exclusive `end`) and `kept` bytes per document.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs at another
    position, in the same or another document. All occurrences are removed, so no tie-breaking is needed, and
    duplicate rows count as repeats of each other. Null texts are treated as empty, and long texts are not
    truncated. Each input row produces one output row, even with a null or duplicate id; other columns are
    ignored. `skew_threshold`, the limit on distinct chunks per minimizer, only affects partitioning.

    If `passage_bytes` is set, a second pass adds `passages`: the spans covered by repeated substrings of that
    length. This reports repeats too short to be removed and does not affect other columns.
    """
    if passage_bytes is not None and passage_bytes < MIN_DEPTH:
        raise ValueError(f"passage_bytes must be at least {MIN_DEPTH}.")
    docs = docs.select("doc_id", "text")
    df = _with_kept_parts(docs, min_bytes, skew_threshold)
    columns = [
        "row.doc_id",
        "n_bytes",
        "spans",
        array_join("parts", "").cast("binary").alias("kept"),
    ]
    if passage_bytes is not None:
        passages = _repeated_spans(docs, passage_bytes, skew_threshold)
        df = df.join(passages.withColumnRenamed("spans", "passages"), "key", "left")
        columns.append(coalesce("passages", array()).alias("passages"))
    return df.select(*columns)


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, leaving other columns unchanged.

    Characters split by a span boundary are also removed, and documents reduced to whitespace are dropped.
    Documents without repeats, including null and empty ones, pass through unchanged.
    """
    df = _with_kept_parts(docs, min_bytes, PIECES_PER_ANCHOR)
    valid_utf8_parts = transform(
        "parts", lambda part: btrim(make_valid_utf8(part), lit("\ufffd"))
    )
    df = df.select(
        "row", when(size("spans") > 0, array_join(valid_utf8_parts, "")).alias("rest")
    )
    df = df.filter(coalesce(col("rest").rlike(r"\S"), lit(True)))
    stripped = col("row").withField("text", coalesce("rest", "row.text"))
    return df.select(stripped.alias("row")).select("row.*")
