"""Exact deduplication in Spark SQL, using an extendible hash index on shared storage.

The low bits of a text's hash key select a *directory* slot, which points to a *bucket*. While a
bucket exceeds the per-task byte capacity, the directory doubles and that bucket splits on one more
bit. Each bucket, a range of keys, is then routed to one partition. There, distinct texts with the
same key form a collision chain, and each row is assigned to the byte-identical entry (`link`).

Splitting cannot separate rows with the same key, so a skewed key is salted across *overflow pages*
that are partitioned separately. Only the first text of each chain entry is compared across pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from canvass.llm.corpus import select_identity_and_text, filter_by_identity
from canvass.llm.storage import Scratch, store
from canvass.operators.skew import lookup_join
from canvass.session import new_checkpoint_path, get_shuffle_partitions

# The directory and the overflow keys are broadcast; each has at most 2 ** MAX_DEPTH rows.
MAX_DEPTH = 20

_ROW_BYTES = 64
_MIN_BUCKET_BYTES = 16 << 10


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns only `doc_id`, `keep_id` (the retained row's id), `group_size`, `kept` and the
    normalised text's `text_sha256` for every row. Each group retains exactly one row, the one with
    the smallest id (nulls last), even if rows are identical. Null texts are grouped with empty
    ones, and empty input returns no rows. `options` are passed to `HashIndex.build`.
    """
    members = HashIndex.build(docs, **options).members()
    return members.select(
        "identity.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows retained by `find_exact_duplicates`, preserving all columns."""
    return filter_by_identity(
        docs, HashIndex.build(docs, **options).members().filter("kept")
    )


class HashIndex:
    """A hash index persisted as the Parquet datasets `directory` and `pages` under one path."""

    def __init__(self, spark: SparkSession, folder: str):
        self.directory = spark.read.parquet(f"{folder}/directory")
        self.pages = spark.read.parquet(f"{folder}/pages")

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = 64 << 20,
        key_bits: int = 63,
    ) -> "HashIndex":
        """Index all rows in a new folder. `bucket_bytes` and `key_bits` do not affect matching."""
        spark = docs.sparkSession
        folder = folder or new_checkpoint_path(spark, "hash-index")
        keyed_docs = _with_hash_key(docs, key_bits)
        with Scratch(spark) as scratch:
            size_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("load")
            key_sizes = scratch.store(keyed_docs.groupBy("key").agg(size_bytes))
            total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 0
            target_bytes = max(
                total_bytes // (8 * get_shuffle_partitions(spark)), _MIN_BUCKET_BYTES
            )
            capacity = max(
                min(bucket_bytes, target_bytes), total_bytes >> (MAX_DEPTH - 2)
            )
            key_sizes = key_sizes.withColumn(
                "page_count", ceil(2 * col("load") / capacity)
            )
            depth = max(0, (total_bytes // capacity).bit_length() - 1)
            directory = _grow_directory(
                key_sizes.filter("page_count = 1"), depth, capacity, scratch
            )
            directory = directory.withColumn("key_bits", lit(key_bits))
            directory = store(directory, f"{folder}/directory")
            overflow_keys = key_sizes.filter("page_count > 1").select(
                "key", "page_count"
            )
            page = (
                pmod(xxhash64("identity", spark_partition_id()), col("page_count")) + 1
            )
            bucketed_docs = (
                _assign_buckets(keyed_docs, directory, directory.count())
                .join(broadcast(overflow_keys), "key", "left")
                .withColumn("page", coalesce(page, lit(0)))
            )
            num_partitions = max(
                get_shuffle_partitions(spark),
                total_bytes // max(4 * bucket_bytes, capacity),
            )
            store(_build_hash_chains(bucketed_docs, num_partitions), f"{folder}/pages")
        return cls(spark, folder)

    def members(self) -> DataFrame:
        """Return `identity`, `keep_id`, `group_size`, `kept` and `text_sha256` per indexed row."""
        text_window = Window.partitionBy("key", "text").orderBy("identity", "page")
        cross_page_groups = self.pages.filter("page > 0 AND kept").select(
            "key",
            "page",
            "link",
            *_group_columns(text_window, col("group_size"), "page_kept"),
        )
        overflow_rows = (
            self.pages.filter("page > 0")
            .drop("keep_id", "group_size")
            .join(cross_page_groups, ["key", "page", "link"])
            .withColumn("kept", col("kept") & col("page_kept"))
        )
        all_rows = self.pages.filter("page = 0").unionByName(
            overflow_rows.drop("page_kept")
        )
        return all_rows.select(
            "identity", "keep_id", "group_size", "kept", "text_sha256"
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Look up a new batch by text, returning `doc_id`, `indexed` and `keep_id` for each row.

        The index does not store the texts, so hash key collisions are resolved by SHA-256 here.
        """
        num_slots, key_bits = self.directory.agg(count("*"), F.max("key_bits")).first()
        join_keys = ["bucket", "key", "text_sha256"]
        probes = _assign_buckets(
            _with_hash_key(docs, key_bits), self.directory, num_slots
        ).selectExpr(
            "identity.doc_id", "bucket", "key", "sha2(text, 256) AS text_sha256"
        )
        entries = (
            self.pages.filter("kept")
            .groupBy(*join_keys)
            .agg(F.min("keep_id").alias("keep_id"))
        )
        joined = lookup_join(
            probes, entries.withColumn("indexed", lit(True)), join_keys, "left"
        )
        return joined.select("doc_id", isnotnull("indexed").alias("indexed"), "keep_id")


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    # Skip single spaces, which are by far the most common run and need no replacement.
    normalised = regexp_replace(
        "text", r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " "
    )
    key = xxhash64("text").bitwiseAND((1 << key_bits) - 1)
    return (
        select_identity_and_text(docs)
        .withColumn("text", normalised)
        .withColumn("key", key)
    )


def _assign_buckets(df: DataFrame, directory: DataFrame, num_slots: int) -> DataFrame:
    """Add a `bucket` column by looking up each row's key in the directory."""
    slot_to_bucket = broadcast(directory.select("slot", "bucket"))
    return (
        df.withColumn("slot", col("key") % num_slots)
        .join(slot_to_bucket, "slot", "left")
        .drop("slot")
    )


def _grow_directory(
    key_sizes: DataFrame, depth: int, capacity: int, scratch: Scratch
) -> DataFrame:
    """Double a directory of `2 ** depth` slots until all buckets fit `capacity`, up to `MAX_DEPTH`.

    A bucket id is a leading 1 bit followed by the `local_depth` bits that its keys share.
    """
    bucket_id = expr("shiftleft(1L, local_depth) + slot % shiftleft(1L, local_depth)")
    slots = key_sizes.sparkSession.range(1 << depth).toDF("slot")
    directory = slots.withColumn("local_depth", lit(depth)).withColumn(
        "bucket", bucket_id
    )
    while depth < MAX_DEPTH:
        buckets = _assign_buckets(key_sizes, directory, 1 << depth).groupBy("bucket")
        bucket_sizes = buckets.agg(F.sum("load").alias("load"))
        oversized = scratch.store(bucket_sizes.filter(col("load") > capacity))
        if oversized.isEmpty():
            break
        doubled = directory.join(broadcast(oversized), "bucket", "left").select(
            explode(array("slot", col("slot") + (1 << depth))).alias("slot"),
            (col("local_depth") + isnotnull("load").cast("int")).alias("local_depth"),
        )
        directory = doubled.withColumn("bucket", bucket_id)
        depth = depth + 1
    return directory


def _build_hash_chains(bucketed_docs: DataFrame, num_partitions: int) -> DataFrame:
    """Build one index record per row, with `link` as its position in the key's collision chain."""
    text_window = Window.partitionBy("owner", "bucket", "page", "key", "text").orderBy(
        "identity"
    )
    chain_window = Window.partitionBy("owner", "bucket", "page", "key").orderBy("text")
    return (
        bucketed_docs.drop("page_count")
        .withColumn(
            "owner", ((col("bucket") + col("page")) % num_partitions).cast("int")
        )
        .repartitionById(num_partitions, col("owner"))
        .select("*", *_group_columns(text_window, lit(1), "kept"))
        .withColumn("link", dense_rank().over(chain_window))
        .withColumn("text_sha256", sha2("text", 256))
        .withColumn("text", when(col("kept") & (col("page") > 0), col("text")))
    )


def _group_columns(
    window: WindowSpec, row_count: Column, is_first_col: str
) -> list[Column]:
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return [
        F.min("identity.doc_id").over(full_window).alias("keep_id"),
        F.sum(row_count).over(full_window).alias("group_size"),
        (row_number().over(window) == 1).alias(is_first_col),
    ]
