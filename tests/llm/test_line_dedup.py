import random

import numpy as np
import pytest

from canvass.llm import jobs, sql
from canvass.llm.arrays import hash_values
from canvass.llm.corpus import select_identity_and_text
from canvass.llm.line_dedup import (
    _hash_lines,
    _find_candidate_lines,
    _build_duplicate_filter,
    drop_repeated_lines,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples

parametrize_plans = pytest.mark.parametrize(
    "max_filter_bytes", [8, 1 << 20], ids=["sliced", "broadcast"]
)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.repeated_lines(spark, sample_dir), sample_dir, sql.REPEATED_LINES
    )


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (2, "Subscribe today\nshort\nsubscribe today\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé"),
        (5, " SUBSCRIBE TODAY\t\r\nshort\nsubscribe  today\néééééééééé\nééééééééé\n"),
        (9, "subscribe today\néééééééééé"),
    ]
    assert to_sorted_tuples(drop_repeated_lines(make_documents(spark, rows))) == [
        (2, rows[0][1], 5, 0),
        (5, "short\nsubscribe  today\néééééééééé\nééééééééé\n", 6, 1),
        (9, "", 2, 2),
    ]


@parametrize_plans
def test_filter_false_positives_do_not_affect_results(spark, max_filter_bytes):
    rng = random.Random(1)
    pages = [
        [f"line number {rng.randrange(4000)}" for _ in range(9)] for _ in range(300)
    ]
    seen, expected = set(), []
    for doc_id, lines in enumerate(pages):
        lines.append("a footer on every page")
        retained_lines = [line for line in lines if line not in seen]
        expected.append(
            (doc_id, "\n".join(retained_lines), 10, 10 - len(retained_lines))
        )
        seen.update(lines)
    docs = make_documents(spark, enumerate(map("\n".join, pages)))
    assert_same_rows(
        drop_repeated_lines(docs, max_filter_bytes=max_filter_bytes), expected
    )


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    lines = [f"line number {i}" for i in range(20_000)]
    rows = enumerate(lines + lines[:1_000])
    hashed_lines = _hash_lines(
        select_identity_and_text(make_documents(spark, rows)), 10
    )
    is_candidate = _build_duplicate_filter(hashed_lines).contains(
        hash_values(map(str.encode, lines))
    )
    assert is_candidate[:1_000].all() and np.mean(is_candidate[1_000:]) < 0.01
    candidate_ids = [*np.flatnonzero(is_candidate).tolist(), *range(20_000, 21_000)]
    assert_same_rows(
        _find_candidate_lines(hashed_lines).select("identity.doc_id"),
        list(zip(candidate_ids)),
    )


@parametrize_plans
def test_handles_edge_case_rows(spark, max_filter_bytes):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected[3] = (None, "", 1, 1)
    rows = [*EDGE_CASE_ROWS, (None, LONG_TEXT + "\nits own last line")]
    expected.append((None, "its own last line", 12_001, 12_000))
    docs = make_documents(spark, rows)
    assert_same_rows(
        drop_repeated_lines(docs, max_filter_bytes=max_filter_bytes), expected
    )


def test_deduplicates_lines_across_distinct_rows_with_same_id(spark):
    rows = [(1, "a shared line\na"), (1, "a shared line\nb")]
    result = drop_repeated_lines(make_documents(spark, rows))
    assert to_sorted_tuples(result.select("n_dropped")) == [(0,), (1,)]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(drop_repeated_lines(make_documents(spark, []))) == []
