"""Test the corpus pipeline and jobs end to end. The injected low-quality documents are synthetic."""

import hashlib
import zlib

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from ampyard.llm import bpe, queries
from ampyard.llm.inputs import WORD_TOKENIZER, tokenizer_file
from ampyard.llm.near_duplicates import near_duplicate_classes
from ampyard.session import map_concurrently, create_single_partition_df
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_sample_dir

TOKENIZER = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
SAMPLE_DIR = get_sample_dir("sf0.01")
SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
LEADING_COLUMNS = {
    queries.unigram_token_counts: "doc_id:bigint,n_pretokens:bigint,n_tokens:bigint",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    queries.quality_scores: SCORES_SCHEMA,
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.near_duplicates: "doc_id:bigint,class_id:bigint",
    queries.licence_scan: "doc_id:bigint,licences:array<string>",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
}


def write_corpus(spark, corpus_dir, texts, quality_labels, benchmark_texts):
    rows = [
        (doc_id, text, None, "test", len(text or "")) for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": with_conflicting_columns(
            create_single_partition_df(spark, rows, schema)
        ),
        "labels": create_single_partition_df(
            spark, quality_labels.items(), "doc_id long, quality int"
        ),
        "benchmark": create_single_partition_df(
            spark, enumerate(benchmark_texts), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(80)}
    low_quality_texts = {
        doc_id: "### ".join(generate_text(doc_id, 150).upper().split())
        for doc_id in range(100, 140)
    }
    repeated_passage = generate_text(1000, 55)
    benchmark_text = generate_text(1001, 20)
    passage_contexts = {
        203: (generate_text(203, 60) + ".", "?" + generate_text(-1, 9)),
        204: (generate_text(204, 60) + "!", ";" + generate_text(-2, 9)),
    }
    injected_texts = {
        200: clean_texts[0],
        201: clean_texts[1] + " tail",
        202: f"{generate_text(202, 90)} {benchmark_text}",
        205: None,
        206: "",
    }
    injected_texts |= {
        doc_id: repeated_passage.join(context)
        for doc_id, context in passage_contexts.items()
    }
    quality_labels = dict.fromkeys(clean_texts, 1) | dict.fromkeys(low_quality_texts, 0)
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean_texts | low_quality_texts | injected_texts,
        quality_labels,
        [benchmark_text],
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)

    expected_texts = clean_texts | {
        doc_id: "".join(context) for doc_id, context in passage_contexts.items()
    }
    expected_token_ids = {
        doc_id: TOKENIZER.encode(text).ids for doc_id, text in expected_texts.items()
    }
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(ids), ids, TOKENIZER.decode(ids))
            for doc_id, ids in expected_token_ids.items()
        ],
    )


def test_filter_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, {}, {}, [])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filtered_dfs, tokens_df = (
        stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and tokens_df.isEmpty()
    )


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor was lost.")

    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id // 2, 99) + " end" * (doc_id % 2))
            for doc_id in range(20)
        ],
    )
    flaky_df = docs_df.select("doc_id", "text").mapInArrow(
        fail_first_attempt, "doc_id long, text string"
    )
    assert_rows_equal(
        near_duplicate_classes(flaky_df),
        [(doc_id, doc_id - doc_id % 2, 2) for doc_id in range(20)],
    )
    expected = [
        (row.doc_id, TOKENIZER.encode(row.text).ids) for row in docs_df.collect()
    ]
    assert_rows_equal(bpe.encode(flaky_df, tokenizer_file(WORD_TOKENIZER)), expected)


@pytest.fixture(scope="module")
def results(spark):
    def run_job(job):
        result_df = job(spark.newSession(), SAMPLE_DIR)
        return result_df.schema.simpleString(), result_df.toPandas()

    return map_concurrently(spark, run_job, LEADING_COLUMNS)


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_job_returns_expected_schema_and_row_count(spark, results, job):
    schema, result_pdf = results[job]
    table_name = {
        queries.nearest_neighbours: "embeddings",
        queries.page_texts: "pages",
    }.get(job, "documents")
    source_df = spark.read.parquet(f"{SAMPLE_DIR}/{table_name}.parquet")
    assert schema.startswith(f"struct<{LEADING_COLUMNS[job]}")
    assert len(result_pdf) == (
        5 * source_df.where("vec_id % 50 = 0").count()
        if table_name == "embeddings"
        else source_df.count()
    )


@pytest.mark.parametrize(
    ("job", "label", "modulus", "remainder", "threshold"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.5),
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, results, job, label, modulus, remainder, threshold
):
    scores_pdf = results[job][1]
    assert list(scores_pdf["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % modulus == remainder
        for doc_id in scores_pdf["doc_id"]
    ]
    assert list(scores_pdf["predicted"]) == list(scores_pdf["score"] >= threshold)
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        spark.read.parquet(f"{SAMPLE_DIR}/labels.parquet").toPandas()
    )
    assert (held_out_pdf["predicted"] == held_out_pdf[label]).mean() > 0.9


def test_bpe_round_trip_reports_digests_of_ids_and_text(spark, results):
    result_pdf = results[queries.bpe_round_trip][1].merge(
        spark.read.parquet(f"{SAMPLE_DIR}/documents.parquet").toPandas()
    )
    for row, encoding in zip(
        result_pdf.itertuples(), TOKENIZER.encode_batch(list(result_pdf["text"]))
    ):
        texts = " ".join(map(str, encoding.ids)), TOKENIZER.decode(
            encoding.ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(encoding.ids),
            *digests,
        ]
