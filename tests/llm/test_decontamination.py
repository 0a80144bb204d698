import random

import pytest

from canvass.llm import jobs
from canvass.llm.cgk import find_closest_substring, repetitions_for
from canvass.llm.decontamination import drop_contaminated, find_leaks
from canvass.sources.stores import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_retained_rows,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import read_rows
from tests.support.plans import get_query_plan


def make_benchmark(spark, items):
    return create_small_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "1 AS doc_id")


def collect_leaks(spark, rows, items, **options):
    leaks_df = find_leaks(
        make_documents(spark, rows), make_benchmark(spark, items), **options
    )
    return to_sorted_tuples(leaks_df.selectExpr("doc_id", "inline(leaks)"))


def reference_edit_distance(pattern, text, anywhere=True):
    """Compute the Levenshtein distance using standard dynamic programming.

    Compare against the closest substring of `text` if `anywhere` is true, otherwise the whole text.
    """
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (pattern_token != text_token),
                )
            )
    return min(row) if anywhere else row[-1]


def test_closest_substring_matches_reference_edit_distance():
    rng = random.Random(0)
    for _ in range(500):
        pattern = rng.choices(range(3), k=rng.randint(1, 70))
        text = rng.choices(range(3), k=rng.randint(0, 90))
        distance, start, end = find_closest_substring(pattern, text)
        assert distance == reference_edit_distance(pattern, text)
        assert distance == reference_edit_distance(
            pattern, text[start:end], anywhere=False
        )


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark")
    expected = [
        (doc["doc_id"], item["item_id"])
        for doc in read_rows(sample_dir, "documents")
        for item in items
        if item["text"].lower() in doc["text"].lower()
    ]
    result = jobs.benchmark_leaks(spark, sample_dir)
    assert_same_rows(result.selectExpr("doc_id", "explode(leaks.item_id)"), expected)
    assert_same_rows(
        result.filter("contaminated").select("doc_id"), {(i,) for i, _ in expected}
    )
    assert expected and "Exchange" not in get_query_plan(result)


def test_meets_recall_target_without_false_positives(spark):
    items = [
        random_text(size, size) for size in (4, 5, 10, 14, 20, 35, 60, 64, 65, 150)
    ]
    rows, expected = [], set()
    for doc_id in range(1_000):
        item_id = doc_id % len(items)
        words = items[item_id].split()
        # Apply the maximum allowed number of edits, plus two more for every third document.
        edited_item = apply_random_edits(
            items[item_id], len(words) // 5 + 2 * (doc_id % 3 == 0), doc_id
        )
        text = f"{random_text(-doc_id - 1000, doc_id % 7)} {edited_item} {random_text(doc_id + 5000, doc_id % 11)}"
        rows.append((doc_id, text))
        if (distance := reference_edit_distance(words, text.split())) <= len(
            words
        ) // 5:
            expected.add((doc_id, item_id, distance))
    actual = {leak[:3] for leak in collect_leaks(spark, rows, enumerate(items))}
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    assert 660 < len(expected) < 900


def test_higher_recall_target_requires_more_repetitions():
    assert repetitions_for(50, 10, 0.9) < repetitions_for(50, 10, 1.0)


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = [
        (1, "Which river flows through the old town?"),
        (2, "哪条河流经老城"),
        (3, "Zyx"),
    ]
    rows = [
        (7, "Quiz: “WHICH river”\nflows—through the  old town!"),
        (8, "问哪条河流过老城? zyx"),
    ]
    assert collect_leaks(spark, rows, items) == [
        (7, 1, 0, 1, 8),
        (8, 2, 1, 1, 8),
        (8, 3, 0, 8, 9),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    words = random_text(1, 40).split()
    halves = [" ".join(words[:20]), " ".join(words[20:])] * 20
    assert collect_leaks(spark, enumerate(halves), [(1, " ".join(words))]) == []


def test_benchmark_above_broadcast_limit_is_searched_in_blocks(spark):
    items = [(item_id, random_text(item_id, 20)) for item_id in range(6)]
    rows = [(1, " ".join(text for _, text in items)), (2, "clean")]
    expected = [
        (1, item_id, 0, 20 * item_id, 20 * item_id + 20) for item_id in range(6)
    ]
    assert collect_leaks(spark, rows, items, block_bytes=400) == expected


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = random_text("item", 30)
    items = [(None, item), (None, item), (2, None), (3, ""), (4, " ?! ")]
    rows = [*EDGE_CASE_ROWS, (None, item), (None, item), (1, f"{LONG_TEXT} {item}")]
    expected = [
        (1, None, 0, 480_000, 480_030),
        (None, None, 0, 0, 30),
        (None, None, 0, 0, 30),
    ]
    assert collect_leaks(spark, rows, items) == expected
    assert_retained_rows(
        drop_contaminated(make_documents(spark, rows), make_benchmark(spark, items)),
        EDGE_CASE_ROWS,
    )


def test_empty_inputs_return_no_leaks_and_invalid_options_raise(spark):
    assert collect_leaks(spark, [], [(1, "a b")]) == []
    for items in ([], [(1, None)]):
        leaks_df = find_leaks(
            make_documents(spark, [(1, "a")]), make_benchmark(spark, items)
        )
        assert to_sorted_tuples(leaks_df) == [(1, [])]
    with pytest.raises(ValueError, match="max_edit_rate"):
        collect_leaks(spark, [], [], max_edit_rate=0.9)
