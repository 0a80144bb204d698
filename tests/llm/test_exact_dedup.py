import re
from collections import defaultdict
from hashlib import sha256

import pytest

from canvass.llm import jobs, sql
from canvass.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_retained_rows,
    assert_matches_sql,
    make_documents,
    id_order,
    random_text,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.plans import get_query_plan

# A third of the rows are duplicates of a single text.
SKEWED_ROWS = [
    (doc_id, random_text(doc_id % 500 if doc_id % 3 else 0, 100))
    for doc_id in range(1_500)
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, sample_dir), sample_dir, sql.EXACT_DUPLICATES
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a\tb",
        "a \r\n b",
        "a  b",
        " a b",
        "a b\n",
        "A b",
        "a\N{NO-BREAK SPACE}b",
    ]
    result = find_exact_duplicates(make_documents(spark, enumerate(texts)))
    assert [keep_id for _, keep_id, *_ in to_sorted_tuples(result)] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize("key_bits", [0, 8])
def test_hash_collisions_are_resolved_by_chaining_and_byte_comparison(
    spark, strained, key_bits
):
    result = find_exact_duplicates(
        make_documents(spark, SKEWED_ROWS), key_bits=key_bits
    )
    assert_same_rows(result, brute_force(SKEWED_ROWS))


def test_full_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    HashIndex.build(
        make_documents(spark, SKEWED_ROWS), str(tmp_path / "index"), bucket_bytes=20_000
    )
    index = HashIndex(spark, str(tmp_path / "index"))
    directory = to_sorted_tuples(
        index.directory.select("slot", "local_depth", "bucket")
    )
    depths = {depth for _, depth, _ in directory}
    assert len(depths) > 1 and len(directory) == 2 ** max(depths)
    assert all(
        bucket == 2**depth + slot % 2**depth for slot, depth, bucket in directory
    )
    page_sizes = to_sorted_tuples(index.pages.groupBy("bucket", "page").count())
    assert (
        max(size for *_, size in page_sizes) < 40
        and sum(page > 0 for _, page, _ in page_sizes) > 20
    )

    whitespace_variant = SKEWED_ROWS[502][1].replace(" ", "\n")
    query_docs = make_documents(
        spark, [(1, SKEWED_ROWS[3][1]), (2, whitespace_variant), (3, "new")]
    )
    assert to_sorted_tuples(index.look_up(query_docs)) == [
        (1, True, 0),
        (2, True, 2),
        (3, False, None),
    ]


def test_handles_edge_case_rows(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(find_exact_duplicates(docs), brute_force(EDGE_CASE_ROWS))
    dropped = {(7, None), (None, None), (None, "A row without any id at all")}
    assert_retained_rows(drop_exact_duplicates(docs), set(EDGE_CASE_ROWS) - dropped)


def test_deduplication_shuffles_full_rows_once_without_python_udfs(
    spark, sample_dir, strained
):
    plan = get_query_plan(
        drop_exact_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert len(re.findall(r"\) Exchange\nInput .*n_chars", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(find_exact_duplicates(make_documents(spark, []))) == []
