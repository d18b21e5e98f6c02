"""Helpers for reading input tables and labels and locating tokenizers for the corpus jobs."""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

UNIGRAM_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


class Fold(NamedTuple):
    """A column of the `labels` table and the hash-based holdout split that is excluded from training."""

    label: str
    modulus: int
    remainder: int

    def held_out(self) -> Column:
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return coalesce(checksum % self.modulus == self.remainder, lit(False))


QUALITY_FOLD = Fold("quality", modulus=3, remainder=1)
TOXICITY_FOLD = Fold("toxic", modulus=4, remainder=2)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def training_labels(spark: SparkSession, source: str, fold: Fold) -> DataFrame:
    """Return `doc_id` and `label` for the labelled documents outside the holdout set."""
    labels = read_table(spark, source, "labels").filter(~fold.held_out())
    return labels.select("doc_id", col(fold.label).alias("label"))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
