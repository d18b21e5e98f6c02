"""Jobs that run each corpus operator on the full tables in a source directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, length, lit, sha2, size

from ampyard.llm import bpe
from ampyard.llm.decontamination import find_contamination
from ampyard.llm.extraction import extract_main_text
from ampyard.llm.inputs import (
    QUALITY_FOLD,
    TOXICITY_FOLD,
    UNIGRAM_MODEL,
    WORD_TOKENIZER,
    Fold,
    read_table,
    tokenizer_file,
    training_labels,
)
from ampyard.llm.licences import scan_licences
from ampyard.llm.near_duplicates import near_duplicate_classes
from ampyard.llm.neighbours import build_index, search
from ampyard.llm.quality import THRESHOLD as QUALITY_THRESHOLD
from ampyard.llm.quality import fit_quality, score_quality
from ampyard.llm.repeats import PASSAGE_BYTES, find_repeats
from ampyard.llm.token_counts import count_tokens
from ampyard.llm.toxicity import fit_toxicity, score_toxicity

QUERY_SAMPLE_INTERVAL = 50
TOXICITY_THRESHOLD = 0.3


def _predictions(scores: DataFrame, fold: Fold, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id", fold.held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def _total_span_bytes(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["begin"],
    )


def unigram_token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model."""
    return count_tokens(
        read_table(spark, source, "documents"),
        tokenizer_file(UNIGRAM_MODEL, tokenizer_dir),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, source, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, source, "documents"), tokenizer_path
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    decoded = bpe.decode(
        encoded, tokenizer_path, keep=("doc_id", "n_tokens", "ids_sha256")
    )
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of each document is in repeated 400-byte substrings, and hash the remaining text.

    A 50-word passage is often shorter than 400 bytes, so `n_repeated` counts the bytes in repeated 250-byte
    substrings, whether or not they are removed.
    """
    return find_repeats(
        read_table(spark, source, "documents"), passage_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_span_bytes("passages").alias("n_repeated"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality model on two thirds of the labels and score every document."""
    documents = read_table(spark, source, "documents")
    model = fit_quality(documents, training_labels(spark, source, QUALITY_FOLD))
    return _predictions(
        score_quality(documents, model), QUALITY_FOLD, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the toxicity model on three quarters of the labels and score every document."""
    documents = read_table(spark, source, "documents")
    model = fit_toxicity(documents, training_labels(spark, source, TOXICITY_FOLD))
    return _predictions(
        score_toxicity(documents, model), TOXICITY_FOLD, TOXICITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Say for every document which benchmark items it holds, as they are or with other parameters."""
    return find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its near-duplicate class."""
    return near_duplicate_classes(read_table(spark, source, "documents"))


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read_table(spark, source, "documents"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
