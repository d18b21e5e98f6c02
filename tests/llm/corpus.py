"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ampyard.session import create_single_partition_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa an er in ol".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "words",
    "ids",
    "spans",
    "node",
    "data",
    "found",
    "hash",
    "turn",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of two to four syllables, so that different texts rarely share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a null ID, an ID with two texts, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, generate_text(903, 30_000)),
        (904, "z" * 5_000),
        (None, generate_text(905, 80)),
        (906, generate_text(906, 80)),
        (906, generate_text(907, 80)),
        (908, generate_text(908, 80)),
        (908, generate_text(908, 80)),
        (
            909,
            "Ünï çödé İß ΟΔΟΣ 日本語のテキスト 🙂\x00\ufeff e\u0301\u2028x\x1cy\u00a0z",
        ),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from `rows`, with `CONFLICTING_COLUMNS` appended."""
    return with_conflicting_columns(
        create_single_partition_df(spark, rows, DOCUMENT_SCHEMA).repartition(2)
    )


def collect_document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Append the extra column values to `rows` so that they match the output of `documents`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
