import random
from itertools import combinations

import numpy as np
import pytest

from canvass.llm import jaccard, jobs, sql
from canvass.llm.arrays import lengths_to_offsets
from canvass.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from canvass.llm.overlaps import count_overlaps
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_retained_rows,
    assert_matches_sql,
    make_documents,
    apply_random_edits,
    id_order,
    random_text,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width=5, min_percent=80):
    sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= min_percent * len(
            sets[a] | sets[b]
        ):
            merged = components[a] | components[b]
            components = [
                merged if i in merged else component
                for i, component in enumerate(components)
            ]
    return [
        (doc_id, len(doc_shingles), min((rows[i][0] for i in component), key=id_order))
        for (doc_id, _), doc_shingles, component in zip(rows, sets, components)
    ]


def make_near_duplicates(seed, size):
    """Generate rows by making small edits to a few base texts, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [random_text(i, rng.randint(30, 150), vocabulary=30) for i in range(6)]
    while len(texts) < size:
        texts.append(
            apply_random_edits(rng.choice(texts), rng.randint(0, 3), len(texts))
        )
    return list(zip(rng.sample(range(10 * size), size), texts))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, sample_dir), sample_dir, sql.NEAR_DUPLICATES
    )


def test_overlaps_match_matrix_product_with_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 5_000)) < np.repeat(
        [0.002, 0.03, 0.5], [1_000, 1_500, 2_500]
    )
    left = np.arange(0, 200)
    right = np.arange(150, 300)
    overlaps = count_overlaps(
        np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(1)), left, right
    )
    assert np.array_equal(overlaps, matrix[left].astype(float) @ matrix[right].T)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(30)]
    # With 8, 10 and 12 shingles, the first and third texts are connected only through the second.
    texts = [
        words[:12],
        words[:14],
        words[:16],
        words[:20],
        words[:2],
        ["W0\tW1"],
        words[:3],
    ]
    result = find_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    expected = [
        (0, 8, 0),
        (1, 10, 0),
        (2, 12, 0),
        (3, 16, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
    ]
    assert to_sorted_tuples(result) == expected


@pytest.mark.parametrize(("width", "min_percent"), [(5, 80), (2, 90)])
def test_components_match_brute_force_with_small_blocks(
    spark, strained, width, min_percent
):
    rows = make_near_duplicates(width, 400)
    options = {"width": width, "min_percent": min_percent}
    result = find_near_duplicates(make_documents(spark, rows), block_rows=7, **options)
    assert_same_rows(result, brute_force(rows, **options))


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    base_text = random_text(0, 150)
    original_multiply = jaccard._SimilaritySelfJoin._multiply
    probe_counts = []

    def multiply_spy(self, trips, hosts, spanning):
        probe_counts.append(trips.count())
        return original_multiply(self, trips, hosts, spanning)

    monkeypatch.setattr(jaccard._SimilaritySelfJoin, "_multiply", multiply_spy)
    rows = [
        (doc_id, apply_random_edits(base_text, 1, doc_id)) for doc_id in range(1_500)
    ]
    result = find_near_duplicates(make_documents(spark, rows), block_rows=20)
    assert to_sorted_tuples(result.groupBy("component_id").count()) == [(0, 1_500)]
    assert sum(probe_counts) <= 1_500


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(make_near_duplicates(1, 200))
    canonical_ids = {}
    expected_members = [
        (i, canonical_ids.setdefault(frozenset(shingles(text)), i)) for i, text in rows
    ]
    expected_pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    actual_pairs, actual_members = find_similar_pairs(
        make_documents(spark, rows), block_rows=10
    )
    assert_same_rows(actual_pairs, expected_pairs)
    assert_same_rows(actual_members, expected_members)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (12, LONG_TEXT + " more"),
        (None, "Only this row has no id and no partner"),
    ]
    docs = make_documents(spark, rows)
    assert_same_rows(find_near_duplicates(docs), brute_force(rows))
    dropped = {EDGE_CASE_ROWS[3], EDGE_CASE_ROWS[4], (2**63 - 1, LONG_TEXT)}
    assert_retained_rows(drop_near_duplicates(docs), set(rows) - dropped)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(find_near_duplicates(make_documents(spark, []))) == []
