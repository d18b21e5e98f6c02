"""Size-limited stratified sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from ampyard.llm.corpus import doc_id, checkpoint_to_table, select_texts
from ampyard.session import Scratch, create_single_partition_df

ROWS_PER_CLASS = 6000
BYTES_PER_CLASS = 24 << 20


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> DataFrame:
    """Sample full texts for `labels` (`doc_id`, `label` 0 or 1), within per-class row and byte limits.

    Returns `draw` (the text hash used as the sampling key), `label`, `text` and `weight` (the number of
    labelled texts a row represents). Duplicate texts count once. Other labels, including null, are ignored.
    """
    texts = select_texts(docs).withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1)
    )
    valid_labels = labels.select(doc_id(), col("label").cast("int")).filter(
        "label in (0, 1)"
    )
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    sampled_rows = []
    with Scratch(docs.sparkSession) as scratch:
        sizes = checkpoint_to_table(
            sizes.select("label", "draw", "size").distinct(), scratch
        )
        for label, count in sizes.groupBy("label").count().collect():
            # Hashes are uniform, so a threshold limits the sort to about twice the requested rows.
            below_threshold = (
                col("draw") / 2.0**63 <= (2 * rows_per_class + 100) / count
            )
            candidates = (
                sizes.filter(below_threshold & (col("label") == label))
                .orderBy("draw")
                .limit(rows_per_class)
            )
            sampled_hashes, remaining_bytes = [], bytes_per_class
            for _, text_hash, size in candidates.collect():
                if size <= remaining_bytes:
                    sampled_hashes.append(text_hash)
                    remaining_bytes -= size
            sampled_rows += [
                (text_hash, label, count / len(sampled_hashes))
                for text_hash in sampled_hashes
            ]
    sample_keys = create_single_partition_df(
        docs.sparkSession, sampled_rows, "draw long, label int, weight double"
    )
    return (
        texts.join(broadcast(sample_keys), "draw")
        .select("draw", "label", "weight", "text")
        .distinct()
    )
