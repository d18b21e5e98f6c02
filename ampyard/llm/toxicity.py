"""Toxicity scoring: deobfuscate each text (see `deobfuscation`), then match it against learned cues.

A cue is a binary feature learned from labelled texts: a word or word prefix occurs at least a given number of
times. The score is a noisy-OR in which each matched cue contributes an independent probability of toxicity.
One insult is thus enough in a text of any length, while a stem that is harmless once can count when repeated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log
from pyspark.sql.types import StructType

from ampyard.llm.arrays import (
    blocks,
    dictionary_encode_words,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from ampyard.llm.character_model import CharacterModel, fit_character_model
from ampyard.llm.corpus import broadcast, checkpoint_to_table, select_texts
from ampyard.llm.deobfuscation import restore_texts
from ampyard.llm.training import BYTES_PER_CLASS, ROWS_PER_CLASS, labelled_sample
from ampyard.session import Scratch, get_parallelism

# Stems are word prefixes of these lengths, counting a trailing space as the end-of-word marker.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 40)
MAX_STEM_COUNT = 3
# Stem counts in longer texts are normalised to this many words, so length alone doesn't inflate them.
WORDS_PER_COUNT = 400
MAX_CANDIDATE_CUES = 4000
# Pseudo-count of non-toxic texts added to each cue, which shrinks the probabilities of redundant cues
# towards zero.
CUE_PRIOR_STRENGTH = 3.0
EM_STEPS = 200
_BLOCK_BYTES = 4 << 20
_TRAINING_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The language model for deobfuscation, the `cues` (`stem`, `times`, `chance`), and the base rate."""

    characters: CharacterModel
    cues: pa.Table
    base_rate: float


def _map_restored_texts(
    df: DataFrame,
    char_model: CharacterModel,
    schema: str | StructType,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda block: block,
) -> DataFrame:
    """Deobfuscate `text` and apply `postprocess` to each block in the same Python worker."""
    broadcast_model = broadcast(df.sparkSession, char_model)
    text_index = df.columns.index("text")

    def deobfuscate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            yield postprocess(
                block.set_column(
                    text_index,
                    "text",
                    restore_texts(block["text"], broadcast_model.value),
                )
            )

    return df.mapInArrow(deobfuscate_batches, schema)


def deobfuscate(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Return `doc_id` and the deobfuscated, lowercased `text` of each document. Null texts become empty."""
    return _map_restored_texts(
        select_texts(docs), char_model, "doc_id long, text string"
    )


def _extract_cues(
    texts: pa.Array, allowed_stems: pa.ChunkedArray | None = None
) -> pa.Table:
    """Extract cues from deobfuscated texts: the text at `row` has at least `times` occurrences of `stem`."""
    tokens, token_ids, offsets = dictionary_encode_words(pc.split_pattern(texts, " "))
    words = pc.split_pattern_regex(tokens, r"[^\pL\pM]+")
    terminated_words = pc.binary_join_element_wise(words.flatten(), "", " ")
    word_lengths = pc.utf8_length(terminated_words).to_numpy()
    word_token_ids = words.value_parent_indices().to_numpy()
    stems, stem_token_ids = [], []
    for prev_length, length in zip((1, *STEM_LENGTHS), STEM_LENGTHS):
        prefixes = pc.utf8_slice_codeunits(terminated_words, 0, length)
        mask = word_lengths > prev_length
        if allowed_stems is not None:
            mask &= pc.is_in(prefixes, allowed_stems).to_numpy(zero_copy_only=False)
        stems.append(prefixes.filter(mask))
        stem_token_ids.append(word_token_ids[mask])
    stems = pa.concat_arrays(stems).dictionary_encode()
    stem_token_ids = np.concatenate(stem_token_ids)
    stem_offsets = lengths_to_offsets(
        np.bincount(stem_token_ids, minlength=len(tokens))
    )
    token_stems = to_list_array(
        stems.indices.take(np.argsort(stem_token_ids, kind="stable")), stem_offsets
    ).take(token_ids)
    row_ids = lengths_to_segment_ids(np.diff(token_stems.offsets.to_numpy()[offsets]))
    pairs, counts = np.unique(
        row_ids << 32 | token_stems.flatten().to_numpy(), return_counts=True
    )
    counts = (
        counts
        * WORDS_PER_COUNT
        // np.maximum(np.diff(offsets), WORDS_PER_COUNT)[pairs >> 32]
    )
    counts = np.clip(counts, 1, MAX_STEM_COUNT)
    row_ids, stem_ids = np.divmod(np.repeat(pairs, counts), 1 << 32)
    return pa.table(
        {
            "row": row_ids,
            "stem": stems.dictionary.take(stem_ids),
            "times": concat_ranges(1, counts),
        }
    )


def _match_cues(texts: pa.Array, cues: pa.Table) -> pa.ListArray:
    """Return the sorted indices of the `cues` matched by each deobfuscated text."""
    indexed_cues = cues.select(["stem", "times"]).append_column(
        "cue", pa.array(np.arange(cues.num_rows))
    )
    matches = _extract_cues(texts, cues["stem"]).join(
        indexed_cues, ["stem", "times"], join_type="inner", use_threads=False
    )
    row_ids = matches["row"].to_numpy()
    cue_ids = matches["cue"].to_numpy()
    return to_list_array(
        cue_ids[np.lexsort((cue_ids, row_ids))],
        lengths_to_offsets(np.bincount(row_ids, minlength=len(texts))),
    )


def _select_candidate_cues(sample: DataFrame, toxic_prior: float) -> pa.Table:
    """Select the cues most strongly associated with toxic texts, relative to the class prior."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _TRAINING_BLOCK_BYTES):
            cues = _extract_cues(block["text"])
            for name in ("label", "weight"):
                cues = cues.append_column(name, block[name].take(cues["row"]))
            by_class = cues.group_by(
                ["stem", "times", "label", "weight"], use_threads=False
            )
            yield from by_class.aggregate([("row", "count")]).to_batches()

    partial_counts = sample.mapInArrow(
        count_cues, "stem string, times long, label int, weight double, row_count long"
    )
    cue_stats = partial_counts.groupBy("stem", "times").agg(
        expr("sum(label * row_count) as toxic"),
        expr("sum(label * weight * row_count) / sum(weight * row_count) as share"),
    )
    precision = F.round("share", 9)
    association_score = col("toxic") * precision * log(precision / toxic_prior)
    candidates = cue_stats.filter(
        (col("toxic") >= 2) & (precision >= toxic_prior + (1 - toxic_prior) / 3)
    )
    top_candidates = candidates.orderBy(
        association_score.desc(), "stem", "times"
    ).limit(MAX_CANDIDATE_CUES)
    return top_candidates.select("stem", "times").toArrow()


def _fit_noisy_or(
    matches: pa.ListArray, labels: np.ndarray, weights: np.ndarray, num_cues: int
) -> tuple[np.ndarray, float]:
    """Estimate each cue's probability and the base rate by expectation-maximisation."""
    row_ids = matches.value_parent_indices().to_numpy()
    cue_ids = matches.flatten().to_numpy()
    smoothed_counts = (
        np.bincount(cue_ids, weights[row_ids], num_cues)
        + CUE_PRIOR_STRENGTH * weights.max()
    )
    cue_probs, base_rate = np.full(num_cues, 0.1), 0.1
    for _ in range(EM_STEPS):
        toxic_probs = -np.expm1(
            np.log1p(-base_rate)
            + np.bincount(row_ids, np.log1p(-cue_probs)[cue_ids], len(labels))
        )
        posterior_scale = weights * labels / toxic_probs
        cue_probs *= (
            np.bincount(cue_ids, posterior_scale[row_ids], num_cues) / smoothed_counts
        )
        base_rate = (base_rate * posterior_scale.sum() + 0.01) / (weights.sum() + 1)
    return cue_probs, base_rate


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit the language model on all texts, and the cues on `labels` (`doc_id`, `label` 1 for toxic).

    The cue training sample is capped by `rows_per_class` and `bytes_per_class`. If there are no toxic labels,
    all scores are 0.
    """
    spark = docs.sparkSession
    char_model = fit_character_model(docs)
    sample = labelled_sample(docs, labels, rows_per_class, bytes_per_class)
    with Scratch(spark) as scratch:
        repartitioned = sample.repartition(get_parallelism(spark), "draw")
        sample = checkpoint_to_table(
            _map_restored_texts(repartitioned, char_model, sample.schema), scratch
        )
        toxic_weight, total_weight = sample.agg(
            F.sum(col("label") * col("weight")), F.sum("weight")
        ).first()
        cues = _select_candidate_cues(
            sample, toxic_weight / total_weight if toxic_weight else 1.0
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, _BLOCK_BYTES):
                yield block.drop_columns("text").append_column(
                    "found", _match_cues(block["text"], cues)
                )

        features = sample.mapInArrow(
            extract_features, "draw long, label int, weight double, found array<long>"
        ).toArrow()
    features = features.sort_by([("draw", "ascending"), ("label", "ascending")])
    cue_probs, base_rate = np.zeros(0), 0.0
    if toxic_weight:
        targets = features["label"].to_numpy()
        weights = features["weight"].to_numpy()
        cue_probs, base_rate = _fit_noisy_or(
            features["found"].combine_chunks(), targets, weights, cues.num_rows
        )
    selected_cues = cues.append_column("chance", pa.array(cue_probs)).filter(
        cue_probs > 1e-3
    )
    return ToxicityModel(char_model, selected_cues, float(base_rate))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (toxicity probability) and the stems of the matched `cues` for each document.

    The score depends only on the full text, so identical texts score the same. Null and empty texts get the
    base rate. Each input row produces one output row, even with a null or duplicate id; other columns are
    ignored.
    """
    cues, base_rate = model.cues, model.base_rate

    def score_block(block: pa.RecordBatch) -> pa.RecordBatch:
        matches = _match_cues(block["text"], cues)
        matched_cues = cues.take(matches.flatten())
        nontoxic_log_probs = np.bincount(
            matches.value_parent_indices(),
            np.log1p(-matched_cues["chance"].to_numpy()),
            len(matches),
        )
        stems = to_list_array(
            pc.utf8_rtrim(matched_cues["stem"].combine_chunks(), " "), matches.offsets
        ).to_pylist()
        distinct_stems = pa.array(
            [sorted(set(doc_stems)) for doc_stems in stems], pa.list_(pa.string())
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "score": 1 - (1 - base_rate) * np.exp(nontoxic_log_probs),
                "cues": distinct_stems,
            }
        )

    return _map_restored_texts(
        select_texts(docs),
        model.characters,
        "doc_id long, score double, cues array<string>",
        score_block,
    )
