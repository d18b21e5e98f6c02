"""Test the compression-based quality classifier on held-out texts. The corrupted text is synthetic."""

import pytest

from ampyard.llm.quality import fit_quality, filter_by_quality, score_quality
from ampyard.llm.training import labelled_sample
from ampyard.session import create_single_partition_df
from tests.llm.corpus import (
    collect_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id long, label int"
TEXT_CORRUPTIONS = (
    lambda text: "!! ".join(text.upper().split()),
    lambda text: "### ".join(text.split()),
    lambda text: f"{text.split()[0]} " * len(text.split()),
)


def make_document_text(doc_id):
    text = generate_text(doc_id, 40 + doc_id % 200)
    return text if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % 3](text)


TRAINING_ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(500)]


def labels(spark):
    return create_single_partition_df(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(500)]
        + [(1, None), (None, 1)],
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(documents(spark, TRAINING_ROWS), labels(spark))


def test_held_out_scores_are_calibrated(spark, model):
    scores = score_quality(
        documents(
            spark,
            [(doc_id, make_document_text(doc_id)) for doc_id in range(1000, 1200)],
        ),
        model,
    ).collect()
    assert (
        sum((score - (doc_id % 4 > 0)) ** 2 for doc_id, score in scores) / len(scores)
        < 0.01
    )


def test_scores_each_edge_case_row_and_uses_full_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 300) + TEXT_CORRUPTIONS[1](generate_text(2, 20_000))),
    ]
    scores = score_quality(documents(spark, rows), model).collect()
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        scores_by_id[900] == scores_by_id[901] == 0
        and scores_by_id[1] < 0.5 < scores_by_id[903]
    )


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in (1001, 1001, 1004)]
    assert_rows_equal(
        filter_by_quality(documents(spark, [*rows, (5, None)]), model),
        collect_document_rows(rows[:2]),
    )
    assert filter_by_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("known", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_class_is_missing(spark, known, share):
    docs_df = documents(spark, TRAINING_ROWS[:3])
    scores_df = score_quality(
        docs_df,
        fit_quality(docs_df, create_single_partition_df(spark, known, LABEL_SCHEMA)),
    )
    assert_rows_equal(scores_df, [(doc_id, share) for doc_id in range(3)])


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, [(0, None), (1, "x")])
    assert (
        score_quality(docs_df, fit_quality(docs_df, labels(spark)))
        .where("score between 0 and 1")
        .count()
        == 2
    )


def test_sample_respects_limits_and_weights_sum_to_distinct_text_count(spark):
    sample_pdf = labelled_sample(
        documents(spark, TRAINING_ROWS * 2), labels(spark), 30, 25_000
    ).toPandas()
    label_groups = sample_pdf.assign(size=sample_pdf["text"].str.len()).groupby("label")
    assert (
        label_groups.size().max() <= 30 and label_groups["size"].sum().max() <= 25_000
    )
    assert list(label_groups["weight"].sum()) == pytest.approx([125, 375])
