"""An exact self-join on edit distance that does not compare all pairs of a large block.

Each text gets signatures such that any two texts within two edits share one. Only texts that share
a signature are compared, and then in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    flatten,
    floor,
    from_json,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from canvass.operators.skew import detect_skewed_keys, pair_join, salted_join
from canvass.session import materialize, get_shuffle_partitions

MAX_EDITS = 2

# In a block of up to this many texts, comparing them directly is cheaper than any signature.
SMALL_BLOCK_SIZE = 32

# Deletion variants grow with the square of the length; longer texts are matched on thirds.
LONG_TEXT = 96


def find_fuzzy_pairs(rows: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    """The pairs of distinct texts in the same block that are one or two edits apart.

    Gives the block columns, `text`, the greater `other_text`, and `edits`.
    """
    texts = _drop_singleton_blocks(
        rows.select(*block, col(text).alias("text")).dropna(), block
    )
    others = texts.selectExpr(*block, "text AS other_text", "number AS other_number")
    return (
        _find_candidate_pairs(texts, block)
        .join(texts, "number")
        .join(others, ["other_number", *block])
        .select(
            *block,
            least("text", "other_text").alias("text"),
            greatest("text", "other_text").alias("other_text"),
            levenshtein("text", "other_text", MAX_EDITS).alias("edits"),
        )
        .filter("edits > 0")
    )


def _drop_singleton_blocks(texts: DataFrame, block: Sequence[str]) -> DataFrame:
    """The distinct texts that are not alone in their block, each with its `size` and a `number`."""
    distinct = texts.distinct()
    sizes = distinct.groupBy(*block).agg(count("*").alias("size")).filter("size > 1")
    sized = salted_join(distinct, sizes, block, detect_skewed_keys(texts, block))
    return materialize(sized.withColumn("number", monotonically_increasing_id()))


def _find_candidate_pairs(texts: DataFrame, block: Sequence[str]) -> DataFrame:
    """The numbers of the texts that share a signature. Only numbers and hashes are multiplied."""

    def signed(rows: DataFrame, signatures: Column) -> tuple[DataFrame, DataFrame]:
        own = (
            rows.repartition(get_shuffle_partitions(texts.sparkSession), "number")
            .withColumn("block_hash", xxhash64(*block))
            .withColumn("signature", explode(signatures))
            .select(xxhash64("block_hash", "signature").alias("signature"), "number")
        )
        # The estimated size is that of the texts, not of their signatures: rule out a broadcast.
        return own, own.toDF("signature", "other_number").hint("merge")

    text = col("text")
    in_small_block = col("size") <= SMALL_BLOCK_SIZE
    direct = array(lit(0).cast("bigint"))
    variants = when(in_small_block, direct).otherwise(
        array_distinct(_deletion_signatures(text))
    )
    own, others = signed(
        texts.filter(in_small_block | (length(text) <= LONG_TEXT)), variants
    )
    matches = own.join(others, "signature")
    # Texts just under the long size get both kinds, as their partners may lie on either side. Any
    # number of texts can share a third, so those matches are spread by their number.
    long = texts.filter(~in_small_block & (length(text) > LONG_TEXT - MAX_EDITS))
    if not long.isEmpty():
        matches = matches.unionByName(
            pair_join(*signed(long, _segment_signatures(text)), ["signature"])
        )
    return matches.filter("number < other_number").drop("signature").distinct()


def _deletion_signatures(text: Column) -> Column:
    """Hashes of all that remains after deleting up to two characters.

    Deleting the edited characters from both texts leaves the same remainder.
    """

    def up_to_one_deleted(source: Column) -> Column:
        positions = sequence(lit(1), length(source) + 1)
        return transform(positions, lambda at: overlay(source, lit(""), at, lit(1)))

    variants = flatten(transform(up_to_one_deleted(text), up_to_one_deleted))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_signatures(text: Column) -> Column:
    """Hashes of the pieces of `text` that could be a third of a partner no longer than it.

    Two edits leave one third of the shorter text untouched, and move it by two places at most.
    """
    placements = [
        [shorter_by, third, shift]
        for shorter_by in range(MAX_EDITS + 1)
        for third in range(3)
        for shift in range(-MAX_EDITS, MAX_EDITS + 1)
        if third > 0 or shift == 0
    ]

    def piece(placement: Column) -> Column:
        partner_length = length(text) - placement[0]
        third = placement[1]
        shift = placement[2]
        size = floor(partner_length / 3).cast("int")
        return xxhash64(
            partner_length, third, substring(text, third * size + shift + 1, size)
        )

    return transform(from_json(lit(str(placements)), "array<array<int>>"), piece)
