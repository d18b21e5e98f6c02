"""Test Viterbi decoding against exhaustive search, and toxicity scoring on held-out texts.

The insults and their obfuscated variants are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ampyard.llm.arrays import code_points
from ampyard.llm.character_model import preceding_contexts
from ampyard.llm.deobfuscation import build_lattice, restore_texts, viterbi
from ampyard.llm.toxicity import deobfuscate, fit_toxicity, score_toxicity
from ampyard.session import create_single_partition_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "!d!ot": "idiot",
    "id*ot": "idiot",
    "$tup1d": "stupid",
    "S T U P I D": "stupid",
    "s.t.u.p.i.d": "stupid",
    "stu pid": "stupid",
    "l-0-s-3-r": "loser",
    "loooooserrr": "loser",
    "w0rthle55": "worthless",
    "worthlesssss": "worthless",
    "wor\u200bthless": "worthless",
}


def make_text_with_word(seed, word):
    return f"{generate_text(seed, 30)} {word} {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            make_text_with_word(doc_id, INSULTS[doc_id % 4] if doc_id % 5 == 0 else ""),
        )
        for doc_id in range(1, 400)
    ]
    labels_df = create_single_partition_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    return fit_toxicity(documents(spark, rows), labels_df)


@pytest.mark.parametrize(("written", "meant"), OBFUSCATED_INSULTS.items())
def test_restores_obfuscated_words(model, written, meant):
    assert restore_texts(
        pa.array([make_text_with_word(1, written)]), model.characters
    ).to_pylist() == [make_text_with_word(1, meant)]


def test_deobfuscate_preserves_plain_text_numbers_and_punctuation(spark, model):
    rows = [
        (1, f"{generate_text(1, 200)}, 2024: $15 (3.5%)!!! {generate_text(2, 5)}!"),
        (2, ""),
        (3, "1" * 1000),
    ]
    assert_rows_equal(
        deobfuscate(documents(spark, [*rows, (4, None)]), model.characters),
        [*rows, (4, "")],
    )


def test_viterbi_matches_exhaustive_search(model):
    rng, (symbols, log_probs) = random.Random(0), model.characters
    for _ in range(60):
        characters, _ = code_points(
            pa.array(["".join(rng.choices("idots10$!.*", k=6))])
        )
        lattice = build_lattice(characters, model.characters)
        scores = {}
        for arcs in map(
            list, product(*map(range, lattice.offsets[:-1], lattice.offsets[1:]))
        ):
            decoding = lattice.read[arcs]
            emitted_symbols = symbols[decoding[decoding >= 0]]
            score = (
                log_probs[preceding_contexts(emitted_symbols), emitted_symbols].sum()
                - lattice.cost[arcs].sum()
            )
            scores[tuple(decoding)] = max(score, scores.get(tuple(decoding), -np.inf))
        viterbi_decoding = viterbi(
            lattice, np.array([0]), np.array([len(characters)]), model.characters
        )
        assert scores[tuple(viterbi_decoding)] == pytest.approx(
            max(scores.values()), abs=1e-3
        )


def test_detects_obfuscated_insults_when_trained_on_plain_text(spark, model):
    toxic_rows = [
        (doc_id, make_text_with_word(doc_id, word))
        for doc_id, word in enumerate([*INSULTS, *OBFUSCATED_INSULTS], 1000)
    ]
    toxic_rows.append((1999, generate_text(0, 30_000) + " (1d10t)"))
    clean_rows = [
        (doc_id, generate_text(doc_id, 200)) for doc_id in range(2000, 2100)
    ] + make_edge_case_rows()
    scores = score_toxicity(documents(spark, toxic_rows + clean_rows), model).collect()
    assert len(scores) == len(toxic_rows + clean_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.3} == {
        doc_id for doc_id, _ in toxic_rows
    }
    assert "idiot" in next(row.cues for row in scores if row.doc_id == 1999)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some words")]])
def test_scores_are_zero_without_training_labels(spark, rows):
    docs_df = documents(spark, rows)
    scores_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, create_single_partition_df(spark, [], LABEL_SCHEMA)),
    )
    assert_rows_equal(scores_df, [(doc_id, 0.0, []) for doc_id, _ in rows])
