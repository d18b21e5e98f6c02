"""Test suffix sorting against a naive sort, and repeat removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampyard.llm.difference_cover import COVER, PERIOD, SuffixSorter
from ampyard.llm.queries import repeated_passages
from ampyard.llm.repeats import find_repeats, strip_repeats
from tests.llm.corpus import (
    collect_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


def reference_remove_repeats(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    hash_windows = lambda data: (
        hash(data[start : start + window_size])
        for start in range(len(data) - window_size + 1)
    )
    counts = Counter(
        window_hash for data in texts for window_hash in hash_windows(data)
    )
    for (doc_id, _), data in zip(rows, texts):
        repeat_mask = np.zeros(len(data), bool)
        for start in np.flatnonzero(
            [counts[window_hash] > 1 for window_hash in hash_windows(data)]
        ):
            repeat_mask[start : start + window_size] = True
        spans = [
            {"begin": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", repeat_mask.tobytes())
        ]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~repeat_mask
        ].tobytes()


def make_rows_with_repeats():
    passage = generate_text(0, 400)
    rng = random.Random(1)
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[1000:1399]}]",
        passage,
        generate_text(1, 30) * 9,
        "ab" * 201,
        "xy" * 200,
    ]
    texts += [
        generate_text(2, 200)[:300],
        generate_text(2, 200)[300:600],
        generate_text(2, 200),
        "é" + generate_text(3, 90),
        "©" + generate_text(3, 90),
    ]
    texts += [
        generate_text(4, 99)[:400] + generate_text(5, 99)[:400],
        generate_text(4, 99),
        generate_text(5, 99),
        generate_text(903, 30_000)[65_300:65_900],
    ]
    for i in range(25):
        start = rng.randrange(1500, 1700)
        texts.append(
            generate_text(10 + i, 40)
            + passage[start : start + rng.randrange(350, 700)]
            + generate_text(50 + i, 40)
        )
    return [*enumerate(texts + [generate_text(6, 100)] * 20), *make_edge_case_rows()]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"\x00" * 70, b"ab" * 45, b"\xff", b" " * 64, b"a" * 130]),
        min_size=8,
        max_size=20,
    ),
    st.sampled_from([128, 191, 250, 400]),
)
def test_concatenated_buckets_form_suffix_array(fragments, depth):
    data = b"".join(fragments) + b"z" * depth
    starts = np.arange(len(data) - depth + 1)
    suffix_array, is_group_start = map(
        np.concatenate, zip(*SuffixSorter(data, depth).buckets(starts, size=100))
    )
    windows = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and windows == sorted(windows)
    assert list(is_group_start) == [
        previous != window for previous, window in zip([None, *windows], windows)
    ]


@pytest.mark.parametrize(
    ("length", "pieces_per_anchor"), [(400, 1000), (400, 3), (128, 1000)]
)
def test_repeat_removal_matches_reference(spark_at_scale, length, pieces_per_anchor):
    result_df = find_repeats(
        documents(spark_at_scale, make_rows_with_repeats()), length, pieces_per_anchor
    )
    assert_rows_equal(
        result_df, reference_remove_repeats(make_rows_with_repeats(), length)
    )


def test_shorter_passages_are_flagged_without_affecting_removal(spark_at_scale):
    rows = make_rows_with_repeats()
    result_df = find_repeats(documents(spark_at_scale, rows), passage_bytes=250)
    passage_spans = [spans for _, _, spans, _ in reference_remove_repeats(rows, 250)]
    assert_rows_equal(
        result_df,
        [
            (*row, spans)
            for row, spans in zip(reference_remove_repeats(rows, 400), passage_spans)
        ],
    )


def test_job_reports_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    short_passage = generate_text(0, 51)
    long_passage = generate_text(1, 90)
    unique_text = generate_text(2, 90)
    assert len(short_passage) < 400 < len(long_passage)
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}] ({long_passage})",
        f"-{long_passage}-",
        unique_text,
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    hash_text = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [
        (0, len(texts[0]), 0, 0, hash_text(texts[0]), len(short_passage)),
        (
            1,
            len(texts[1]),
            len(long_passage),
            1,
            hash_text(f"[{short_passage}] ()"),
            len(short_passage) + len(long_passage),
        ),
        (2, len(texts[2]), len(long_passage), 1, hash_text("--"), len(long_passage)),
        (3, len(unique_text), 0, 0, hash_text(unique_text), 0),
        (4, 0, 0, 0, hash_text(""), 0),
    ]
    assert_rows_equal(repeated_passages(spark, str(tmp_path)), expected)


def test_strip_repeats_respects_utf8_boundaries_and_preserves_columns(spark):
    passage = generate_text(0, 90)
    unchanged_rows = [(4, None), (5, ""), (6, "\ufffd" + generate_text(1, 90))]
    rows = [
        (1, f"one é{passage}à two"),
        (2, f"©{passage}á"),
        (3, f" {passage}\n"),
        *unchanged_rows,
    ]
    assert_rows_equal(
        strip_repeats(documents(spark, rows)),
        collect_document_rows([(1, "one  two"), *unchanged_rows]),
    )


def test_find_repeats_handles_empty_input_and_rejects_short_windows(spark):
    assert find_repeats(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 128"):
        find_repeats(documents(spark, []), 50)
