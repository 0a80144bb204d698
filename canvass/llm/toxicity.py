"""Toxicity scoring with a k-nearest-neighbour classifier using exact TF-IDF cosine similarity.

With the full vocabulary, neighbours match on topic rather than tone. Features are therefore limited
to terms with a strong, statistically significant association with the label; document frequencies
come from the whole corpus. Individual inflected forms may be too rare to be predictive, so a stem
shared by several words can replace them. Neighbour votes are weighted by similarity and converted
to a probability by Platt scaling fitted on out-of-fold predictions.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bit_count,
    bit_or,
    col,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    struct,
)

from canvass.llm.arrays import (
    as_bytes,
    unflatten_lists,
    flatten_lists,
    hash_values,
    map_slices,
    apply_text_udf,
    split_normalized_words,
    row_offsets,
    run_starts,
)
from canvass.llm.block_max import BlockMaxIndex
from canvass.llm.corpus import select_identity_and_text, select_texts, sanitize_text
from canvass.llm.overlaps import build_shingle_sets
from canvass.llm.storage import Scratch, broadcast
from canvass.operators.grouping import first_per_key

# A predictive term must raise or lower the odds of toxicity by at least this factor.
_MIN_ODDS_RATIO = 4
_FOLDS = 4
# Stem lengths in order of preference, and the suffix that marks a term as a stem.
_STEM_LENGTHS = 7, 5
_STEM_SUFFIX = "-"
# Weight of the base-rate prior in a vote; an exact duplicate has weight 1 per predictive word.
_BASE_WEIGHT = 1.2
_PREDICTION_TYPE = """struct<
    score: double, terms: array<string>,
    evidence: array<struct<example_id: bigint, similarity: double, toxic: int>>
>"""


def score_toxicity(docs: DataFrame, model: "ToxicityModel") -> DataFrame:
    """Return each row's `doc_id`, a toxicity `score` from 0 to 1, and an explanation.

    `terms` lists the text's predictive words or stems (ending in '-'), and `evidence` its nearest
    examples, with ties broken deterministically. The score depends only on the text, so null ids,
    duplicate rows and other columns have no effect. Text without predictive terms, including null
    or empty text, gets the base rate for such texts. Empty input returns no rows.
    """
    prediction = _predict(docs, model, col("text")).alias("verdict")
    return select_texts(docs).select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_toxic(docs: DataFrame, model: "ToxicityModel", threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(_predict(docs, model, sanitize_text())["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_example_bytes: int = 200 << 20,
) -> "ToxicityModel":
    """Fit a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training examples are sampled by hash, up to `max_examples` distinct texts and
    `max_example_bytes`, to bound the size of the broadcast model. Labels with a null id or value
    are ignored, and a text with conflicting labels is toxic if at least half of them are toxic.
    With no training examples, every text scores 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        examples_df = scratch.store(
            _sample_examples(docs, labels, max_examples, max_example_bytes)
        )
        terms, term_masks = _select_predictive_terms(
            _deduplicate_examples(examples_df, scratch)
        )
        idf = _compute_idf(docs, terms)

        def vectorize(batch: pa.RecordBatch) -> list:
            counts = _count_terms(batch["text"], terms)
            offsets = row_offsets(counts.rows, len(batch))
            list_columns = [
                unflatten_lists(part.astype(np.int32), offsets) for part in counts[1:]
            ]
            return [*batch.drop_columns("text").columns, *list_columns]

        base_schema = "doc_id bigint, text_hash bigint, fold int, toxic int"
        schema = f"{base_schema}, terms array<int>, counts array<int>"
        table = (
            map_slices(examples_df, vectorize, schema).toArrow().sort_by("text_hash")
        )

    term_ids, offsets = flatten_lists(table["terms"])
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    counts = _TermCounts(rows, term_ids, flatten_lists(table["counts"])[0])
    folds = table["fold"].to_numpy()
    toxic = table["toxic"].to_numpy()
    oof_log_odds, oof_labels = [], []
    for fold in range(_FOLDS):
        knn = _Voters(
            counts, toxic, folds != fold, idf * term_masks[:, fold], neighbours
        )
        held_out = np.flatnonzero(folds == fold)
        oof_log_odds += [
            votes.log_odds for votes in knn.poll(counts.only(held_out), len(held_out))
        ]
        oof_labels += toxic[held_out].tolist()
    knn = _Voters(
        counts,
        toxic,
        np.ones(len(table), bool),
        idf * term_masks[:, _FOLDS],
        neighbours,
    )
    slopes = _calibrate(np.array(oof_log_odds), np.array(oof_labels))
    return ToxicityModel(terms, table["doc_id"].to_numpy(), knn, slopes)


class ToxicityModel(NamedTuple):
    """A fitted model: predictive terms, indexed training examples and calibration slopes."""

    terms: pa.Array
    example_ids: np.ndarray
    voters: "_Voters"
    slopes: tuple[float, float]

    def judge(self, texts: pa.Array, top_n: int = 3) -> list[tuple]:
        """Return each text's score with its `top_n` highest-weighted terms and nearest examples."""
        predictions = []
        for votes in self.voters.poll(_count_terms(texts, self.terms), len(texts)):
            score = 0.5 + 0.5 * math.tanh(
                self.slopes[votes.log_odds > 0] * votes.log_odds / 2
            )
            evidence = [
                (self.example_ids[example], similarity, self.voters.toxic[example])
                for example, similarity in zip(
                    votes.examples[:top_n], votes.similarities
                )
            ]
            terms = [self.terms[term].as_py() for term in votes.terms[:top_n]]
            predictions.append((score, terms, evidence))
        return predictions


class _TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def only(self, sorted_rows: np.ndarray) -> "_TermCounts":
        """Select the given rows and reindex them from 0."""
        mask = np.isin(self.rows, sorted_rows)
        rows = np.searchsorted(sorted_rows, self.rows[mask])
        return _TermCounts(rows, self.terms[mask], self.counts[mask])

    def totals(self, idf: np.ndarray, row_count: int) -> np.ndarray:
        """Count the occurrences of terms with nonzero `idf` in each row."""
        return np.bincount(self.rows, self.counts * (idf[self.terms] > 0), row_count)

    def unit_vectors(
        self, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return rows, terms and L2-normalized TF-IDF weights, excluding terms with zero `idf`."""
        rows, terms, counts = (part[idf[self.terms] > 0] for part in self)
        weights = (1 + np.log(counts)) * idf[terms]
        return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


class _NeighborVotes(NamedTuple):
    log_odds: float
    terms: np.ndarray | tuple = ()
    examples: np.ndarray | tuple = ()
    similarities: np.ndarray | tuple = ()


class _Voters:
    """A k-NN classifier over the examples in `train_mask`, indexed with the given IDF weights."""

    def __init__(
        self,
        counts: _TermCounts,
        toxic: np.ndarray,
        train_mask: np.ndarray,
        idf: np.ndarray,
        k: int,
    ):
        self.toxic, self._idf, self._k = toxic, idf, k
        rows, terms, weights = counts.unit_vectors(idf)
        is_train = train_mask[rows]
        rows = rows[is_train]
        terms = terms[is_train]
        weights = weights[is_train]
        # Group examples by their highest-weighted term to keep the block-max bounds tight.
        top_entries = np.lexsort((-weights, rows))[run_starts(rows)]
        self._members = rows[top_entries][np.argsort(terms[top_entries], kind="stable")]
        index_ids = np.zeros(len(toxic), np.int64)
        index_ids[self._members] = np.arange(len(self._members))
        self._index = BlockMaxIndex(index_ids[rows], terms, weights, len(idf))
        self._totals = counts.totals(idf, len(toxic))
        no_term_labels = toxic[train_mask & (self._totals == 0)]
        self._base_rate = (no_term_labels.sum() + 0.5) / (len(no_term_labels) + 1)

    def poll(self, counts: _TermCounts, text_count: int) -> Iterator[_NeighborVotes]:
        """Yield the neighbour votes for each text, weighted by squared similarity.

        Cosine similarity can be as high for one matching word as for many, so each weight is
        multiplied by the predictive word count of the text or the example, whichever is smaller.
        """
        rows, terms, weights = counts.unit_vectors(self._idf)
        totals = counts.totals(self._idf, text_count)
        toxic_prior = _BASE_WEIGHT * self._base_rate
        clean_prior = _BASE_WEIGHT * (1 - self._base_rate)
        for start, end in pairwise(row_offsets(rows, text_count).tolist()):
            if start == end:
                yield _NeighborVotes(math.log(toxic_prior / clean_prior))
                continue
            query_terms = terms[start:end]
            query_weights = weights[start:end]
            index_ids, similarities = self._index.nearest(
                query_terms, query_weights, self._k
            )
            examples = self._members[index_ids]
            support = np.minimum(totals[rows[start]], self._totals[examples])
            clean_vote, toxic_vote = np.bincount(
                self.toxic[examples], support * similarities**2, 2
            )
            ranked_terms = query_terms[np.argsort(-query_weights, kind="stable")]
            log_odds = math.log((toxic_prior + toxic_vote) / (clean_prior + clean_vote))
            yield _NeighborVotes(log_odds, ranked_terms, examples, similarities)


def _predict(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)
    return apply_text_udf(
        lambda batch: broadcast_model.value.judge(batch), _PREDICTION_TYPE, text
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample training examples with columns `doc_id`, `text_hash`, `fold`, `toxic` and `text`."""
    mean_labels_df = (
        labels.select(col("doc_id").cast("bigint"), col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
    )
    texts_df = select_identity_and_text(docs).select(
        "identity.doc_id", "identity.text_hash", "text"
    )
    sample_df = (
        texts_df.select("doc_id", "text_hash", octet_length("text").alias("size"))
        .filter(col("size") <= max_bytes)
        .join(mean_labels_df, "doc_id")
        .groupBy("text_hash", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
        .orderBy("text_hash")
        .limit(max_examples)
        .withColumn("size", F.sum("size").over(Window.orderBy("text_hash")))
        .filter(col("size") <= max_bytes)
    )
    fold = pmod("text_hash", lit(_FOLDS)).cast("int").alias("fold")
    return (
        texts_df.join(F.broadcast(sample_df), ["doc_id", "text_hash"])
        .dropDuplicates(["text_hash"])
        .select("doc_id", "text_hash", fold, "toxic", "text")
    )


def _deduplicate_examples(examples_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Remove most near-duplicate examples, which would make all their words appear predictive.

    Near-duplicates are very likely to share their minimum or maximum shingle hash.
    """

    def compute_hash_bounds(batch: pa.RecordBatch) -> list:
        shingles, offsets = build_shingle_sets(batch["text"], 5)
        shingles = np.append(shingles, 0)
        bounds = [
            shingles[idx] * (np.diff(offsets) > 0)
            for idx in (offsets[:-1], offsets[1:] - 1)
        ]
        return [batch["text_hash"], *bounds]

    hashes_df = map_slices(
        examples_df, compute_hash_bounds, "text_hash bigint, low bigint, high bigint"
    )
    for dedup_key in ("low", "high"):
        hashes_df = first_per_key(hashes_df, [dedup_key], ["text_hash"])
    return examples_df.join(
        F.broadcast(scratch.store(hashes_df)), "text_hash", "left_semi"
    )


def _select_predictive_terms(examples_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the words and stems strongly associated with the label, and their selection masks.

    Feature selection runs once with each fold held out, then once on all examples. The G-test
    threshold grows with the number of examples, since more rare words could pass by chance.
    """

    def count_doc_freqs(batch: pa.RecordBatch) -> list:
        words = split_normalized_words(batch["text"])
        codes, rows = np.divmod(
            _distinct(words.codes.astype(np.int64) << 32 | words.rows), 1 << 32
        )
        candidates = _candidate_terms(words.distinct)
        dict_encoded = pa.concat_arrays(candidates).dictionary_encode()
        term_count = len(dict_encoded.dictionary)
        term_ids = dict_encoded.indices.fill_null(-1).to_numpy()
        term_ids = term_ids.astype(np.int64).reshape(
            len(candidates), len(words.distinct)
        )
        term_row_keys = term_ids[:, codes] << 32 | rows
        terms, rows = np.divmod(_distinct(term_row_keys[term_row_keys >= 0]), 1 << 32)
        strata = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        doc_freqs = np.bincount(
            strata[rows] * term_count + terms, minlength=2 * _FOLDS * term_count
        )
        # Each word hashes to one bit, so multiple set bits mean that multiple words share the stem.
        bits = np.broadcast_to(
            1 << hash_values(as_bytes(words.distinct)) % 63, term_ids.shape
        )
        variants = np.zeros(term_count, np.uint64)
        np.bitwise_or.at(variants, term_ids[term_ids >= 0], bits[term_ids >= 0])
        return [
            dict_encoded.dictionary,
            variants.view(np.int64),
            *doc_freqs.reshape(2 * _FOLDS, -1),
        ]

    strata = [(fold, label) for fold in range(_FOLDS) for label in (0, 1)]
    count_cols = {stratum: "fold{}_label{}".format(*stratum) for stratum in strata}
    stratum_sizes = dict(examples_df.groupBy(struct("fold", "toxic")).count().collect())
    schema = ", ".join(
        [
            "term string",
            *(f"{name} long" for name in ["variants", *count_cols.values()]),
        ]
    )
    term_stats = map_slices(examples_df, count_doc_freqs, schema).groupBy("term")
    is_shared = (bit_count(bit_or("variants")) > 1).alias("several")
    term_stats = term_stats.agg(
        is_shared, *(F.sum(name).alias(name) for name in count_cols.values())
    )
    term_stats = term_stats.filter(col("several") | ~col("term").endswith(_STEM_SUFFIX))
    selections = []
    for held_out_fold in range(_FOLDS + 1):
        folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        totals = [
            sum(stratum_sizes.get((fold, label), 0) for fold in folds)
            for label in (0, 1)
        ]
        doc_freqs = [
            sum(col(count_cols[fold, label]) for fold in folds) for label in (0, 1)
        ]
        # Smooth with one pseudocount, split by class proportion, to keep the ratio finite.
        clean, toxic = (
            n * (sum(totals) + 2) / (total + 1) + 1
            for n, total in zip(doc_freqs, totals)
        )
        is_strong = greatest(toxic / clean, clean / toxic) >= _MIN_ODDS_RATIO
        selections.append(
            is_strong
            & (_g_statistic(doc_freqs, totals) > 2 * math.log(sum(totals) + 1))
        )
    selections_df = term_stats.select("term", array(*selections).alias("chosen"))
    table = (
        selections_df.filter(array_contains("chosen", True)).toArrow().sort_by("term")
    )
    term_masks = np.array(table["chosen"].to_pylist(), bool).reshape(-1, _FOLDS + 1)
    return table["term"].combine_chunks(), term_masks


def _g_statistic(present_counts: list[Column], totals: list[int]) -> Column:
    """Compute the G-test statistic for the contingency table of label by term presence."""

    def x_log_x(count: Column | int) -> Column:
        return lit(count) * log(greatest(lit(count), lit(1)))

    absent_counts = [total - count for total, count in zip(totals, present_counts)]
    cells_and_total = [*present_counts, *absent_counts, sum(totals)]
    marginals = [sum(present_counts), sum(absent_counts), *totals]
    return 2 * (sum(map(x_log_x, cells_and_total)) - sum(map(x_log_x, marginals)))


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over the whole corpus."""

    def count_doc_freqs(batch: pa.RecordBatch) -> list:
        return list(
            np.unique(_count_terms(batch["text"], terms).terms, return_counts=True)
        )

    counts_df = map_slices(
        select_texts(docs).select("text"),
        count_doc_freqs,
        "term bigint, holders bigint",
    )
    doc_freqs = np.zeros(len(terms))
    for term, count in counts_df.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _count_terms(texts: pa.Array, terms: pa.Array) -> _TermCounts:
    """Count terms per text, mapping each word to the first of its `_candidate_terms` in `terms`."""
    words = split_normalized_words(texts)
    matches = pc.coalesce(
        *(
            pc.index_in(candidate, terms)
            for candidate in _candidate_terms(words.distinct)
        )
    )
    term_ids = matches.fill_null(-1).to_numpy()[words.codes]
    row_term_keys, counts = np.unique(
        (words.rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return _TermCounts(*np.divmod(row_term_keys, 1 << 32), counts)


def _candidate_terms(words: pa.Array) -> list[pa.Array]:
    """Return each word's candidate terms: its stems (null if it is too short), then the word."""
    lengths = pc.utf8_length(words)
    max_length = pc.max(lengths).as_py() or 0
    stems = [
        pc.if_else(
            pc.greater(lengths, n),
            pc.utf8_replace_slice(words, n, max_length, _STEM_SUFFIX),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    return [*stems, words]


def _distinct(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_counts=True)[0]


def _calibrate(log_odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling slopes for negative and positive log-odds, each regularized towards 1.

    There is no intercept, so a score never contradicts the neighbours reported as its evidence.
    """
    features = np.column_stack([np.minimum(log_odds, 0), np.maximum(log_odds, 0)])
    prior = np.ones(2)
    toxic_count = toxic.sum()
    clean_count = len(toxic) - toxic.sum()
    targets = np.where(
        toxic, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    # Using an upper bound on the Hessian prevents overshooting, even with separable classes.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    slopes, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        scores = 0.5 + 0.5 * np.tanh(features @ slopes / 2)
        step = inv_hessian_bound @ (features.T @ (targets - scores) + prior - slopes)
        slopes = slopes + step
    return float(slopes[0]), float(slopes[1])
