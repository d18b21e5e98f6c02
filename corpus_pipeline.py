"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables, and
processes the full output of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ampyard.llm import bpe
from ampyard.llm.corpus import checkpoint_to_table
from ampyard.llm.decontamination import drop_contaminated
from ampyard.llm.inputs import (
    QUALITY_FOLD,
    WORD_TOKENIZER,
    read_table,
    tokenizer_file,
    training_labels,
)
from ampyard.llm.near_duplicates import drop_near_duplicates
from ampyard.llm.quality import fit_quality, filter_by_quality
from ampyard.llm.repeats import PASSAGE_BYTES, strip_repeats
from ampyard.session import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; it rejects null and empty texts."""
    return filter_by_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir, QUALITY_FOLD))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages, drop the documents left empty as a result, and recompute `n_chars`."""
    stripped_df = strip_repeats(docs, PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, the token `ids` and their `decoded` text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    encoded_df = bpe.encode(docs, tokenizer_path).withColumn(
        "n_tokens", size("ids").cast("long")
    )
    return bpe.decode(encoded_df, tokenizer_path, keep=("doc_id", "n_tokens", "ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            docs = checkpoint_to_table(stage(spark, docs, sf_dir), scratch)
    return docs
