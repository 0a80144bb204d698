"""Rule-based license detection, implemented entirely in Spark SQL.

Each text is split into sentences. License-related sentences are normalized and mapped to known
sentence IDs, and ordered rules then match ID sequences to licenses. This distinguishes BSD variants
by their clauses, and an added or reordered clause breaks the match. Rows are processed
independently, so no shuffle is needed.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from canvass.llm.corpus import select_texts
from canvass.llm.license_catalogue import (
    LICENSE_KEYWORDS,
    FAMILIES,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_NORMALIZATIONS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A sentence ends at a blank line, or at terminal punctuation followed by whitespace (except after
# common abbreviations). A single newline is not a boundary because license texts are hard-wrapped.
_SENTENCE_END = r"[.!?\n](?:(?<!\n)(?=\s)(?<!\Wv\.)(?<!\Wver\.)(?<!\Winc\.)(?<!\Wltd\.)|(?<=\n)[ \t\r]*\n)"


def find_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return each row's `doc_id`, its sorted `licenses`, and their most restrictive `family`.

    `sentence_ids` lists the matched sentences in text order. License-related sentences missing from
    the catalogue appear as 'unknown', and `n_unknown` counts them for review. Matching ignores
    case, punctuation, comment markers and line wrapping.

    A null or empty text, like any text without a license, yields empty arrays and a null family.
    Null IDs and duplicate rows pass through unchanged, other columns are ignored, and empty input
    returns no rows.
    """

    def has_keyword(sentence: Column) -> Column:
        return reduce(or_, (sentence.contains(keyword) for keyword in cues))

    def to_sentence_ids(sentence: Column) -> Column:
        return _match_sentence_ids(sentence, sentences)

    candidates = when(
        has_keyword(col("text")), F.filter(split("text", _SENTENCE_END), has_keyword)
    )
    sentence_ids = flatten(
        transform(transform(candidates, _normalize_sentence), to_sentence_ids)
    )
    return (
        select_texts(docs)
        .select("doc_id", lower("text").alias("text"))
        .select("doc_id", coalesce(sentence_ids, array()).alias("sentence_ids"))
        .withColumn("licenses", _apply_rules(col("sentence_ids"), rules))
        .select(
            "doc_id",
            "licenses",
            _most_restrictive_family(col("licenses"), rules).alias("family"),
            "sentence_ids",
            size(
                F.filter("sentence_ids", lambda sentence_id: sentence_id == UNKNOWN)
            ).alias("n_unknown"),
        )
    )


def _normalize_sentence(sentence: Column) -> Column:
    normalized = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in SPELLING_NORMALIZATIONS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the IDs of all known sentence patterns found in `sentence`.

    There can be several, since headings and list items without terminal punctuation are not split.
    """

    def lookup_id(matched_text: Column) -> Column:
        cases = [
            when(matched_text.rlike(f"^(?:{pattern})$"), sentence_id)
            for sentence_id, pattern in sentences.items()
        ]
        return coalesce(*cases, lit(UNKNOWN))

    combined_pattern = rf"\b(?:{'|'.join(sentences.values())})\b"
    matched_ids = transform(
        regexp_extract_all(sentence, lit(combined_pattern), 0), lookup_id
    )
    is_license_related = sentence.rlike(
        r"\b(?:licens|copyright|redistribut|permission|warrant|liable)"
    )
    return (
        when(sentence.rlike(combined_pattern), matched_ids)
        .when(is_license_related, array(lit(UNKNOWN)))
        .otherwise(array())
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Match licenses by serializing IDs as '<a><b>' and replacing rule matches with '[license]'."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        pattern = "".join(
            f"(?:<{re.escape(sentence_id.rstrip('?'))}>){'?' * sentence_id.endswith('?')}"
            for sentence_id in rule.sentences.split()
        )
        sequence = regexp_replace(sequence, pattern, f"[{rule.license}]")
    matched = regexp_extract_all(sequence, lit(r"\[(.+?)\]"), 1)
    licenses = sort_array(array_distinct(matched))
    return when(size(sentence_ids) > 0, licenses).otherwise(array())


def _most_restrictive_family(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    licenses_by_family = {family: [] for family in FAMILIES}
    for rule in rules:
        licenses_by_family.setdefault(rule.family, []).append(rule.license)
    cases = [
        when(arrays_overlap(licenses, lit(license_ids)), family)
        for family, license_ids in licenses_by_family.items()
        if license_ids
    ]
    return coalesce(*cases)
