"""Benchmark items in texts, verbatim and with other parameters. All items are made up for the test."""

import pytest

from ampyard.llm.decontamination import drop_contaminated, find_contamination
from ampyard.session import create_single_partition_df
from tests.llm.corpus import (
    collect_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

QUESTION_TEMPLATE = "{} walks {} {} to meet {} and then {} walks {} more before lunch. How far is it in all?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format("Alice", 12, "miles", "Bob", "Alice", 12)
SHORT_QUESTION = "Which river flows through Paris?"
ARITHMETIC_TEXT = "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 + 11 + 12 + 13 = 91"
STORY = f"The {generate_text(8, 19)}. The {generate_text(9, 19)}."
BENCHMARK_TEXTS = [
    BENCHMARK_QUESTION,
    SHORT_QUESTION,
    ARITHMETIC_TEXT,
    generate_text(4, 60),
    None,
    "",
    "Yes or no",
    STORY,
]
BENCHMARK_ITEMS = [(1, BENCHMARK_QUESTION), *enumerate(BENCHMARK_TEXTS, 1)]
# Each case is (passage, expected item IDs, expected reparameterised flag).
CASES = {
    "verbatim": (BENCHMARK_QUESTION, [1], False),
    "upper case": (BENCHMARK_QUESTION.upper(), [1], False),
    "lower case and wrapped": (
        BENCHMARK_QUESTION.lower().replace(" ", "\n"),
        [1],
        False,
    ),
    "title case": (BENCHMARK_QUESTION.title(), [1], False),
    "only some capitals kept": ("which river flows through Paris?", [2], False),
    "other parameters": (
        QUESTION_TEMPLATE.format("Zoë", "1,500.5", "km", "Omar", "Zoë", "1,500.5"),
        [1],
        True,
    ),
    "numbers in words": (
        QUESTION_TEMPLATE.format("Ann", "seven", "yards", "Bob", "Ann", "seven"),
        [1],
        True,
    ),
    "one name for two": (
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Ann", "Ann", 3),
        [],
        False,
    ),
    "two names for one": (
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", "Eve", 3),
        [],
        False,
    ),
    "two numbers for one": (
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", "Ann", 4),
        [],
        False,
    ),
    "two versions": (
        BENCHMARK_QUESTION
        + " "
        + QUESTION_TEMPLATE.format("Ann", 3, "km", "Eve", "Ann", 3),
        [1],
        True,
    ),
    "two items": (f"{SHORT_QUESTION} {ARITHMETIC_TEXT}", [2, 3], False),
    "a table of numbers": (" ".join(map(str, range(100, 140))), [], False),
    "thirteen words": (" ".join(generate_text(4, 60).split()[20:33]), [4], False),
    "twelve words": (" ".join(generate_text(4, 60).split()[20:32]), [], False),
    "too short an item": ("Yes or no", [], False),
    "at the end of a long text": (
        f"{generate_text(0, 30_000)} {BENCHMARK_QUESTION}",
        [1],
        False,
    ),
}
ROWS = [
    (
        doc_id,
        f"{generate_text(doc_id + 10, 20)} {case[0]} {generate_text(doc_id + 50, 20)}",
    )
    for doc_id, case in enumerate(CASES.values())
]
PARTIAL_MATCH_DOCUMENT = (
    100,
    f"The {generate_text(8, 19)}. Another {generate_text(10, 19)}.",
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_single_partition_df(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def found(spark_at_scale):
    docs_df = documents(
        spark_at_scale, [*ROWS, PARTIAL_MATCH_DOCUMENT, *make_edge_case_rows()]
    )
    return find_contamination(docs_df, benchmark(spark_at_scale)).collect()


@pytest.mark.parametrize(("key", "name"), list(enumerate(CASES)))
def test_matches_passages_by_template_and_slots(found, key, name):
    _, item_ids, reparameterised = CASES[name]
    (row,) = (row for row in found if row.doc_id == key)
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )
    assert row.coverage == (13 / 60 if item_ids == [4] else float(bool(item_ids)))


def test_verbatim_passage_matches_when_next_word_conflicts_with_slot(found):
    assert [tuple(row) for row in found if row.doc_id == 100] == [
        (100, True, [8], 0.5, False)
    ]


def test_edge_case_rows_are_preserved_and_not_flagged(found):
    edge_case_rows = [row for row in found if row.doc_id is None or row.doc_id >= 900]
    assert len(edge_case_rows) == len(make_edge_case_rows()) and not any(
        row.contaminated for row in edge_case_rows
    )


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    clean_rows = [(1, generate_text(1, 20)), (2, None), (2, None)]
    docs_df = documents(
        spark, [*clean_rows, (1, BENCHMARK_QUESTION), (None, BENCHMARK_QUESTION)]
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark(spark)), collect_document_rows(clean_rows)
    )


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_QUESTION)]), benchmark(spark, [])
    )
    assert_rows_equal(result_df, [(1, False, [], 0.0, False)])
