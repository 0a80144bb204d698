"""Campaign page recommendations, using collaborative filtering on the full interaction history."""

import math
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, explode, lit

from canvass.functions.times import timestamp_ntz_lit
from canvass.operators.grouping import union_by_name, top_n_per_key
from canvass.operators.numbering import with_row_number
from canvass.operators.skew import lookup_join
from canvass.plans.audiences.activity import filter_user_actions
from canvass.session import materialize

# ALS hyperparameters: rank, confidence weight of observed interactions (alpha) and L2 penalty.
_NUM_FACTORS = 8
_CONFIDENCE = 20.0
_REG_PARAM = 1.0

# Number of pages whose factors are broadcast at a time. Each block takes a few megabytes.
PAGES_PER_BLOCK = 50_000

_INTERACTIONS_PER_FACTOR_BLOCK = 5_000_000
_SCORES_PER_BATCH = 1 << 22


def recommend_unseen_pages(
    actions: DataFrame, cutoff: datetime, top_n: int
) -> DataFrame:
    """Recommend the `top_n` unseen pages to each user with a page interaction before the cutoff.

    Implicit-feedback ALS learns latent factors for users and pages, and pages are scored by the
    dot product of the two. User histories are not truncated. Actions prompted by a mailing are a
    weak preference signal and are excluded.
    """
    interactions = materialize(
        filter_user_actions(actions)
        .filter("mailing_id IS NULL AND user_id IS NOT NULL AND page_id IS NOT NULL")
        .filter(col("created_at") < timestamp_ntz_lit(cutoff))
        .select("user_id", "page_id")
        .distinct()
    )
    num_interactions = interactions.count()
    if not num_interactions:
        return interactions.select("user_id", lit(1).alias("place"), "page_id")
    # ALS requires 32-bit IDs. Consecutive indices stay within that range for as long as possible.
    pages = with_row_number(
        interactions.select("page_id").distinct(), ["page_id"], "item"
    )
    by_user = lookup_join(interactions, pages, ["page_id"]).groupBy("user_id")
    users = with_row_number(
        by_user.agg(collect_list("item").alias("seen")), ["user_id"], "user"
    )
    als = ALS(
        rank=_NUM_FACTORS,
        regParam=_REG_PARAM,
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        seed=0,
    )
    model = als.setNumBlocks(
        1 + num_interactions // _INTERACTIONS_PER_FACTOR_BLOCK
    ).fit(users.select("user", explode("seen").alias("item"), lit(1.0).alias("rating")))
    users = users.join(model.userFactors.toDF("user", "tastes"), "user")
    pages = pages.join(model.itemFactors.toDF("item", "tastes"), "item")
    candidates = [
        _get_top_pages_in_block(
            users, pages.filter(f"(item - 1) DIV {PAGES_PER_BLOCK} = {block}"), top_n
        )
        for block in range(math.ceil(model.itemFactors.count() / PAGES_PER_BLOCK))
    ]
    top_pages = top_n_per_key(
        union_by_name(*candidates), ["user_id"], [desc("score"), "page_id"], top_n
    )
    return top_pages.select("user_id", "place", "page_id")


def _get_top_pages_in_block(
    users: DataFrame, pages: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's top unseen pages, with `score`, from a block of consecutive item IDs."""
    page_rows = sorted(pages.select("item", "page_id", "tastes").collect())
    broadcast_pages = users.sparkSession.sparkContext.broadcast(
        [np.array(column) for column in zip(*page_rows)]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, page_ids, item_factors = broadcast_pages.value
        chunk_size = max(1, _SCORES_PER_BATCH // len(item_ids))
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            scores = (
                chunk["tastes"].flatten().to_numpy().reshape(len(chunk), -1)
                @ item_factors.T
            )
            rows = np.repeat(np.arange(len(chunk)), chunk["seen"].value_lengths())
            columns = chunk["seen"].flatten().to_numpy() - item_ids[0]
            in_block = (columns >= 0) & (columns < len(item_ids))
            scores[rows[in_block], columns[in_block]] = -np.inf
            top_indices = np.argsort(-scores, kind="stable")[:, :top_n]
            rows, ranks = np.nonzero(
                np.take_along_axis(scores, top_indices, 1) > -np.inf
            )
            page_indices = top_indices[rows, ranks]
            arrays = [
                chunk["user_id"].take(rows),
                page_ids[page_indices],
                scores[rows, page_indices],
            ]
            yield pa.record_batch(arrays, ["user_id", "page_id", "score"])

    scoring_df = users.select("user_id", "seen", "tastes")
    return scoring_df.mapInArrow(
        score_batches, "user_id bigint, page_id bigint, score double"
    )
