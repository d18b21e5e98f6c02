"""Rule-based licence detection using only Spark SQL functions, with no shuffle.

Each text is split into sentences. Those containing a licence keyword are normalised and mapped to known
sentence ids, and the id sequence is matched against ordered rules (see `licence_rules`).
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ampyard.llm.corpus import doc_id, raw_text
from ampyard.llm.licence_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    LICENCE_KEYWORDS,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

UNKNOWN = "UNKNOWN"
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"
# Matches a full stop (except in "v. 2.0") or a line without words. A single line break doesn't end a sentence.
_SENTENCE_END = r"(?<!\bv)\.(?=\s)|\n[^\p{L}\p{N}\n]*+\n"


def _has_licence_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LICENCE_KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise the spelling, punctuation and whitespace of a lowercased sentence and remove negated clauses."""
    normalised = replace(
        replace(sentence, lit("licenc"), lit("licens")), lit("©"), lit(" copyright ")
    )
    normalised = regexp_replace(normalised, r"(?<=\d)\+", " or later ")
    without_dots = regexp_replace(normalised, r"(?<!\d)\.|\.(?!\d)", " ")
    words = regexp_replace(
        concat(lit(" "), without_dots, lit(" ")), r"[^\p{L}\p{N}.]++", " "
    )
    return regexp_replace(words, NEGATION_PATTERN, " ")


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the ids matching a normalised sentence, in text order. Several can match if full stops are missing."""
    positions = array(
        *(
            regexp_instr(sentence, lit(f" (?:{pattern}) "))
            for pattern in SENTENCE_PATTERNS.values()
        )
    )
    matches = zip_with(
        positions,
        lit(list(SENTENCE_PATTERNS)),
        lambda pos, name: struct(pos.alias("at"), name.alias("name")),
    )
    return sort_array(F.filter(matches, lambda match: match["at"] > 0))["name"]


def _sentence_ids(lower_text: Column) -> Column:
    candidates = F.filter(split(lower_text, _SENTENCE_END), _has_licence_keyword)
    matched_ids = transform(
        transform(candidates, _normalise_sentence), _match_sentence_patterns
    )
    ids_or_unknown = transform(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN]))
    )
    return when(_has_licence_keyword(lower_text), flatten(ids_or_unknown)).otherwise(
        array()
    )


def _matching_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the matching rules' indices in text order. Each rule replaces the ids it matches with its index."""
    sequence = array_join(sentence_ids, " ")
    for index, rule in enumerate(rules):
        sequence = regexp_replace(sequence, rf"\b{rule.sentences}\b", f"#{index}")
    rule_indices = regexp_extract_all(sequence, lit(r"#(\d+)")).cast("array<int>")
    return when(size(sentence_ids) > 0, rule_indices).otherwise(array())


def scan_licences(docs: DataFrame, rules: Sequence[LicenceRule] = RULES) -> DataFrame:
    """Return each document's `doc_id`, `licences`, most restrictive `category` and matched `sentence_ids`.

    Licences are sorted SPDX identifiers, without a version if the text gives none. "All rights reserved" is
    reported, as category `reserved`, only if no licence matches, since it also opens most BSD notices. The
    category is `unclear` if known sentences match no rule, and `none` if there are no known sentences, as for
    null and empty texts. Long texts are not truncated. Each input row produces one output row, even with a
    null or duplicate id; other columns are ignored.
    """
    lowercased = docs.select(doc_id(), lower(raw_text()).alias("lower_text"))
    with_sentence_ids = lowercased.select(
        "doc_id", _sentence_ids(col("lower_text")).alias("sentence_ids")
    )
    with_rules = with_sentence_ids.withColumn(
        "rules", _matching_rules(col("sentence_ids"), rules)
    )

    def lookup_by_rule(values: list) -> Column:
        return transform("rules", lambda index: lit(values)[index])

    has_licence = size("rules") > 0
    is_reserved = ~has_licence & array_contains("sentence_ids", "RIGHTS_RESERVED")
    licences = sort_array(
        array_distinct(lookup_by_rule([rule.licence for rule in rules]))
    )
    strictest_index = array_max(
        lookup_by_rule([CATEGORIES.index(rule.category) for rule in rules])
    )
    known_ids = array_remove("sentence_ids", UNKNOWN)
    category = (
        when(has_licence, lit(list(CATEGORIES))[strictest_index])
        .when(is_reserved, "reserved")
        .when(size(array_except(known_ids, lit(list(QUALIFIERS)))) > 0, "unclear")
        .otherwise("none")
    )
    return with_rules.select(
        "doc_id",
        when(is_reserved, lit([ALL_RIGHTS_RESERVED]))
        .otherwise(licences)
        .alias("licences"),
        category.alias("category"),
        known_ids.alias("sentence_ids"),
    )
