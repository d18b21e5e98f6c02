"""Compression-based text quality classifier.

One zstandard dictionary is trained per class (good and bad). Logistic regression converts the difference
between the two compressed sizes, per byte of text, into a probability, and is fitted on out-of-fold features.
The smaller compressed size is also a feature: highly compressible text, such as a single repeated word, gains
nothing from either dictionary.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ampyard.llm.corpus import doc_id, raw_text
from ampyard.llm.training import BYTES_PER_CLASS, ROWS_PER_CLASS, labelled_sample

DICTIONARY_BYTES = 192 << 10
COMPRESSION_LEVEL = 3
# Compress in sections; otherwise a long text would mostly reference its own content instead of the dictionary.
SECTION_BYTES = 1024
NUM_FOLDS = 4
THRESHOLD = 0.5
_FRAME_BYTES = 9
_RIDGE_PENALTY = 1e-3


def _split_sections(text: bytes) -> list[bytes]:
    return [
        text[start : start + SECTION_BYTES]
        for start in range(0, len(text), SECTION_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, or use the concatenated texts if they fit in `DICTIONARY_BYTES`."""
    if sum(map(len, texts)) <= DICTIONARY_BYTES:
        return b"".join(texts)
    sections = [section for text in texts for section in _split_sections(text)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, sections, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _train_class_dictionaries(
    texts: np.ndarray, labels: np.ndarray
) -> tuple[bytes, bytes]:
    return _train_dictionary(texts[labels == 0]), _train_dictionary(texts[labels == 1])


def _compression_features(
    texts: Iterable[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return each text's intercept term and the per-byte difference (bad - good) and minimum of its compressed sizes."""
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]
    features = []
    for text in texts:
        sections, raw_size = _split_sections(text), len(text) + _FRAME_BYTES
        bad_size, good_size = (
            sum(len(compressor.compress(section)) for section in sections)
            for compressor in compressors
        )
        features.append(
            (
                1.0,
                (bad_size - good_size) / raw_size,
                min(bad_size, good_size) / raw_size,
            )
        )
    return np.array(features).reshape(-1, 3)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method with backtracking line search."""

    def loss(coef: np.ndarray) -> float:
        logits = features @ coef
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY / 2 * coef @ coef
        )

    coef = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ coef)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coef))
        step = np.linalg.solve(
            hessian, features.T @ (weights * (labels - probs)) - _RIDGE_PENALTY * coef
        )
        while loss(coef + step) > loss(coef):
            step /= 2
        if loss(coef) - loss(coef + step) < 1e-9:
            return coef + step
        coef += step


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and the logistic regression coefficients (`slopes`)."""

    dictionaries: tuple[bytes, bytes]
    slopes: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that the text is of good quality, or 0 if it is empty."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                features = _compression_features(
                    (value.as_py() for value in texts), self.dictionaries
                )
                probs = _sigmoid((features * self.slopes).sum(axis=1))
                yield pa.array(np.where(features[:, 2] > 0, probs, 0.0))

        return quality(text.cast("binary"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> QualityModel:
    """Fit a model on `labels` (`doc_id`, `label` = 1 for good), within the per-class row and byte limits.

    If either class has no labelled text, the model predicts the smoothed prior of the good class.
    """
    sample = labelled_sample(docs, labels, rows_per_class, bytes_per_class).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    texts = np.array(sample["text"].cast(pa.binary()).to_pylist(), object)
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    if len(set(targets)) < 2:
        prior_odds = (weights @ targets + 1) / (weights @ (1 - targets) + 1)
        return QualityModel((b"", b""), (float(np.log(prior_odds)), 0.0, 0.0))
    features = np.zeros((len(texts), 3))
    fold_ids = np.arange(len(texts)) % NUM_FOLDS
    for held_out in (fold_ids == fold for fold in range(NUM_FOLDS)):
        features[held_out] = _compression_features(
            texts[held_out],
            _train_class_dictionaries(texts[~held_out], targets[~held_out]),
        )
    coef = _fit_logistic_regression(features, targets, weights / weights.mean())
    return QualityModel(_train_class_dictionaries(texts, targets), tuple(coef.tolist()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` (the probability of good quality) for every document.

    The score depends only on the full text, so identical texts get the same score. Null and empty texts score 0.
    The output has one row per input row, including rows with null or duplicate ids. Other columns are ignored.
    """
    return docs.select(doc_id(), model.score(raw_text()).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score at least `threshold`, preserving all columns."""
    return docs.filter(model.score(raw_text()) >= threshold)
