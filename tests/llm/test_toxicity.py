"""Toxicity classifier tests. All texts, including the insults, are synthetic."""

import math
import random
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from canvass.llm import jobs
from canvass.llm.block_max import BlockMaxIndex
from canvass.llm.settings import held_out
from canvass.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from canvass.sources.stores import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_retained_rows,
    make_documents,
    random_text,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples

INSULTS = ["grobnik", "snarfle", "vexwit", "blörg"]


def example(index):
    insults = random.Random(index).choices(INSULTS, k=3) if index % 5 == 0 else []
    return 100 + index, " ".join([random_text(index, 30), *insults])


EXAMPLES = [example(index) for index in range(400)]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in EXAMPLES[:300]]


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int").withColumn(
        "text", lit("clash")
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (101, None),
        (102, 7),
        (5, 0),
        (5, 0),
        (7, 0),
        (10**9, 1),
    ]
    return fit_toxicity(
        make_documents(spark, EXAMPLES + EDGE_CASE_ROWS),
        make_labels(spark, LABELS + edge_case_labels),
    )


@pytest.mark.parametrize("levels", [3, 1_000], ids=["many_ties", "few_ties"])
def test_index_returns_exact_top_k_and_skips_blocks(levels):
    rng = np.random.default_rng(levels)
    matrix = rng.integers(1, levels, (4_000, 60)) * (rng.random((4_000, 60)) < 0.03)
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(
        rows, terms, matrix[rows, terms].astype(float), 60, block_size=8
    )
    num_candidate_blocks = 0
    for query in matrix[:200]:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:5] if scores[row]
        ]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )
        num_candidate_blocks += len(set(np.flatnonzero(scores) // 8))
    assert index.blocks_read < num_candidate_blocks / 2


def test_holdout_scores_are_accurate_and_calibrated(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored = (
        jobs.toxicity_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    score, predicted, toxic = np.array(
        to_sorted_tuples(scored.select("score", "predicted", "toxic"))
    ).T
    concordance = np.sign(score[toxic == 1, None] - score[toxic == 0])
    assert (concordance.mean() + 1) / 2 > 0.93
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01
    assert abs(score.mean() - toxic.mean()) < 0.02


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        jobs.toxicity_scores(spark, sample_dir),
        jobs.toxicity_scores(spark, str(tmp_path)),
    )


def test_evidence_uses_exact_cosine_similarity_with_corpus_wide_idf(spark, model):
    corpus = EXAMPLES + EDGE_CASE_ROWS
    terms = set(model.terms.to_pylist())
    doc_freqs = Counter(
        word for _, text in corpus for word in terms & set((text or "").split())
    )

    def vectorize(text):
        weights = {
            word: (1 + math.log(count))
            * (1 + math.log((1 + len(corpus)) / (1 + doc_freqs[word])))
            for word, count in Counter(text.split()).items()
            if word in INSULTS
        }
        return Counter(
            {word: w / math.hypot(*weights.values()) for word, w in weights.items()}
        )

    query = vectorize("grobnik " * 5 + "vexwit blörg")
    cosines = {
        i: sum(query[w] * x for w, x in vectorize(text).items())
        for i, text in EXAMPLES[:300]
    }
    docs = make_documents(spark, [(1, "Grobnik! " * 5 + "“Vexwit”, BLÖRG.")])
    [prediction] = score_toxicity(docs, model).collect()
    assert prediction.terms[0] == "grobnik" and prediction.score > 0.9
    similarities = [neighbor.similarity for neighbor in prediction.evidence]
    assert similarities == pytest.approx(sorted(cosines.values(), reverse=True)[:3])
    assert similarities == pytest.approx(
        [cosines[neighbor.example_id] for neighbor in prediction.evidence]
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    toxic_rows = [(None, "snarfle vexwit"), (1, LONG_TEXT + " snarfle vexwit")]
    docs = make_documents(spark, EDGE_CASE_ROWS + toxic_rows)
    score_counts = Counter(
        score
        for (score,) in to_sorted_tuples(score_toxicity(docs, model).select("score"))
    )
    assert [score_counts[score] for score in sorted(score_counts)] == [
        len(EDGE_CASE_ROWS),
        2,
    ]
    assert_retained_rows(drop_toxic(docs, model, 0.7), EDGE_CASE_ROWS)


def test_stems_generalize_to_rare_and_unseen_inflections(spark):
    corpus = [
        (
            doc_id,
            f"{random_text(doc_id, 30)} {f'schnörk{doc_id}e schnörk{doc_id}en' * toxic}",
        )
        for doc_id, toxic in LABELS
    ]
    stem_model = fit_toxicity(make_documents(spark, corpus), make_labels(spark, LABELS))
    docs = make_documents(spark, [(1, "Schnörkung, schnörkig!"), (2, "schnell schön")])
    toxic_row, benign_row = score_toxicity(docs, stem_model).orderBy("doc_id").collect()
    assert toxic_row.terms == ["schnörk-"] and toxic_row.score > 0.9
    assert benign_row.terms == [] and benign_row.score < 0.1


def test_repeated_insult_scores_above_single_occurrence_with_same_neighbors(
    spark, model
):
    docs = make_documents(spark, [(1, "grobnik"), (2, "grobnik grobnik grobnik")])
    single, repeated = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert single.evidence == repeated.evidence and single.score < repeated.score


def test_empty_vocabulary_falls_back_to_base_rate(spark):
    docs = make_documents(spark, [(1, None), (2, "?!")])
    empty_vocab_model = fit_toxicity(docs, make_labels(spark, [(1, 0), (2, 0)]))
    [prediction] = score_toxicity(
        make_documents(spark, [(3, "")]), empty_vocab_model
    ).collect()
    assert prediction.score < 0.5 and prediction.terms == []


@pytest.mark.parametrize("bound", [{"max_examples": 50}, {"max_example_bytes": 9_000}])
def test_training_sample_size_is_bounded(spark, bound):
    sampled_model = fit_toxicity(
        make_documents(spark, EXAMPLES), make_labels(spark, LABELS), **bound
    )
    assert 40 < len(sampled_model.example_ids) <= 52


def test_score_defaults_to_one_half_without_training_examples(spark):
    empty_model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert (
        to_sorted_tuples(score_toxicity(make_documents(spark, []), empty_model)) == []
    )
    assert to_sorted_tuples(
        score_toxicity(make_documents(spark, [(1, "a")]), empty_model)
    ) == [(1, 0.5, [], [])]
