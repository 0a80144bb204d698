"""Exact Jaccard similarity self-join on word shingles, as a blocked sparse matrix product.

If A is the document-by-shingle matrix, A times its transpose contains all intersection sizes. Only
the tiles that can contain a match, given the set sizes, are computed:

1. Pruning: the fraction of a row's shingles that occur elsewhere must meet the threshold. This
   removes most rows, and identical sets are deduplicated.
2. Prefix and positional filtering: with shingles ordered by ascending frequency, two similar rows
   share a prefix shingle and have enough shingles after it to reach the required overlap.
3. Blocking: build-side rows (`host`) are packed into blocks of bounded size. A probe row (`guest`)
   is sent to each block that contains a candidate match, and one task multiplies a block by a
   bounded subset of its probe rows.

Each tile emits only a spanning forest of its edges. Where a large cluster would make step 3
quadratic, each row first probes a single block; rows connected that way are not compared again.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from canvass.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    map_slices,
    run_starts,
)
from canvass.llm.corpus import (
    IDENTITY_TYPE,
    select_identity_and_text,
    filter_by_identity,
    select_texts,
)
from canvass.llm.overlaps import count_overlaps, build_shingle_sets, label_components
from canvass.llm.storage import Scratch
from canvass.operators.graphs import connected_components
from canvass.operators.grouping import union_by_name
from canvass.operators.skew import detect_skewed_keys, is_broadcastable, salted_join
from canvass.session import materialize, get_shuffle_partitions

# Each task holds one stripe in memory at a time.
_SHINGLES_PER_STRIPE = 3_000_000
_SURELY_SHARED = 0
# Above this many block probes per row, an extra round to connect large clusters first pays off.
_LOW_COST_VISITS = 3


def find_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Cluster near-duplicates, returning only `doc_id`, `n_shingles` and `component_id` per row.

    A document's shingles are its distinct n-grams of `width` (5) words, split on ASCII whitespace
    with A-Z lowercased; a shorter text is one shingle. Shingles are compared by 64-bit hash. Two
    documents share an edge if their Jaccard similarity is at least `min_percent` (80) percent,
    and `component_id` is the smallest id in the connected component.

    Null, empty or blank texts have no shingles and no edges. `component_id` is null only if all ids
    in the component are. Duplicate rows get the same result, and empty input returns no rows.
    """
    return _compute_components(docs, **options).select(
        "identity.doc_id", "n_shingles", col("component.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the first row of each `find_near_duplicates` component, preserving all columns."""
    return filter_by_identity(
        docs, _compute_components(docs, **options).filter("identity = component")
    )


def find_similar_pairs(docs: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """Return all `find_near_duplicates` edges between distinct shingle sets, and set membership.

    Edges are `(doc_id, other_id, overlap, jaccard)` between the first documents of two sets, and
    membership is `(doc_id, first_id)` for every row. The number of edges can be quadratic.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilaritySelfJoin(docs, scratch, **options)
        pairs = join.all_links().selectExpr(
            "a.doc_id", "b.doc_id AS other_id", "overlap", "overlap / united AS jaccard"
        )
        members = join.members(join.classes.withColumnRenamed("first", "component"))
        members = members.selectExpr("identity.doc_id", "component.doc_id AS first_id")
        return materialize(pairs), materialize(members)


def _compute_components(docs: DataFrame, **options) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilaritySelfJoin(docs, scratch, **options)
        roots = join.components().withColumnRenamed("node", "first")
        set_components = join.classes.join(roots, "first", "left").select(
            "digest", coalesce("component", "first").alias("component")
        )
        return materialize(join.members(scratch.store(set_components)))


class _SimilaritySelfJoin:
    """The materialized stages of one similarity self-join.

    Joins on potentially skewed keys are either salted or run between materialized tables, so AQE
    can split them. `block_shingles` and `block_rows` control tile size and do not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        scratch: Scratch,
        width: int = 5,
        min_percent: int = 80,
        block_shingles: int = 400_000,
        block_rows: int = 800,
    ):
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError("width must be positive, and min_percent within 1 to 100")
        self._docs, self._store = docs, scratch.store
        self._width, self._percent = width, min_percent
        # Fraction of a block's capacity used by one row.
        self._load = greatest(col("size") / block_shingles, lit(1 / block_rows))
        self._profiles = self._store(_profiles(docs, width))
        non_empty_groups = self._profiles.filter("size > 0").groupBy("digest", "size")
        self.classes = self._store(
            non_empty_groups.agg(F.min("identity").alias("first"))
        )
        self._sets = self._store(self._candidate_sets())
        self._prefixes = self._store(self._prefix_entries())
        self._crowded = detect_skewed_keys(self._prefixes, ["shingle"])

    def members(self, set_components: DataFrame) -> DataFrame:
        """Return each row's `identity` and `n_shingles`, with `component` from `set_components`."""
        profiles = self._profiles.withColumnRenamed("size", "n_shingles")
        non_empty = profiles.filter("n_shingles > 0").join(
            set_components.select("digest", "component"), "digest"
        )
        empty = profiles.filter("n_shingles = 0").withColumn(
            "component", col("identity")
        )
        return non_empty.unionByName(empty).drop("digest")

    def components(self) -> DataFrame:
        """Return each matched `node` and its `component`, as identities of set representatives."""
        entries = self._prefixes.withColumn("label", col("node"))
        edge_dfs, prev_num_probes = [], float("inf")
        while True:
            probe_entries, build_rows, block_index = self._arrange(entries)
            num_entries, num_probes = self._cost(probe_entries, block_index)
            is_final_round = (
                num_probes <= _LOW_COST_VISITS * num_entries
                or num_probes > prev_num_probes / 2
            )
            probes = (
                self._visits(probe_entries, block_index)
                if is_final_round
                else self._first_visits(probe_entries, block_index)
            )
            edge_dfs.append(self._multiply(probes, build_rows, spanning=True))
            components = connected_components(union_by_name(*edge_dfs).select("a", "b"))
            if is_final_round:
                return components
            entries = self._labelled(self._store(components))
            prev_num_probes = num_probes

    def all_links(self) -> DataFrame:
        """Return each similar pair of sets once: identities `a` < `b`, `overlap` and `united`."""
        probe_entries, build_rows, block_index = self._arrange(
            self._prefixes.withColumn("label", col("node"))
        )
        edges = self._multiply(
            self._visits(probe_entries, block_index), build_rows, spanning=False
        )
        return edges.withColumns(
            {"a": least("a", "b"), "b": greatest("a", "b")}
        ).distinct()

    def _candidate_sets(self) -> DataFrame:
        """Return distinct sets sharing enough shingles: `node`, `identity`, `size`, `shingles`."""
        width = self._width
        total_shingles = self._profiles.agg(F.sum("size")).first()[0] or 0
        candidates = self._store(
            self.classes.withColumn("holder", coalesce("first.doc_id", lit(0)))
            .join(_estimate_shared_counts(self._docs, width, total_shingles), "holder")
            .filter(100 * col("shared") >= self._percent * col("size"))
            .select(col("first").alias("identity"))
        )

        def with_shingles(batch: pa.RecordBatch) -> list:
            shingles, offsets = build_shingle_sets(batch["text"], width)
            return [
                batch["identity"],
                np.diff(offsets),
                unflatten_lists(shingles, offsets),
            ]

        candidate_keys = (
            broadcast(candidates) if is_broadcastable(candidates) else candidates
        )
        candidate_docs = select_identity_and_text(self._docs).join(
            candidate_keys, "identity", "left_semi"
        )
        schema = f"identity {IDENTITY_TYPE}, size bigint, shingles array<bigint>"
        sets = map_slices(
            candidate_docs.dropDuplicates(["identity"]), with_shingles, schema
        )
        return sets.withColumn("node", monotonically_increasing_id())

    def _prefix_entries(self) -> DataFrame:
        """Return a `(shingle, node, size, reach)` entry for each shingle in a row's prefix.

        If this is a pair's rarest shared shingle, their overlap is at most the `remaining` shingles
        from this position on. `reach` is the largest set size that can match with that overlap.
        """
        entries = self._sets.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        shared_shingles = self._store(
            entries.groupBy("shingle").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        max_match_size = (
            f"{100 + self._percent} * remaining DIV {self._percent} - size AS reach"
        )
        return (
            entries.join(shared_shingles, "shingle")
            .withColumn("remaining", row_number().over(frequency_window).cast("bigint"))
            .filter(100 * col("remaining") >= self._percent * col("size"))
            .selectExpr("shingle", "node", "size", max_match_size)
        )

    def _labelled(self, components: DataFrame) -> DataFrame:
        """Return the prefix entries with a `label` that rows share only if they are connected."""
        nodes = self._sets.select("identity", "node")
        labels = (
            components.toDF("identity", "component")
            .join(nodes.toDF("component", "label"), "component")
            .join(nodes, "identity")
        )
        joined = self._prefixes.join(labels.select("node", "label"), "node", "left")
        return self._store(joined.withColumn("label", coalesce("label", "node")))

    def _arrange(self, entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Assign prefix entries to the probe and build sides of the join.

        For each shingle, only rows outside its most frequent label probe, which avoids comparing
        that label's already connected rows. The build side has the rows with that label, plus any
        that can be the smaller row of a pair. Returns the probe entries, each build row's `block`,
        and an inverted index from shingle to blocks and their size bounds.
        """
        label_counts = entries.groupBy("shingle", "label").count()
        multi_label_shingles = self._store(
            label_counts.groupBy("shingle")
            .agg(
                F.max(struct("count", "label")).alias("commonest"),
                F.sum("count").alias("holders"),
            )
            .filter("commonest.count < holders")
            .selectExpr("shingle", "holders", "commonest.label AS home_label")
        )
        entries = self._store(
            salted_join(entries, multi_label_shingles, ["shingle"], self._crowded)
        )
        probe_entries = entries.filter("label <> home_label").select(
            "shingle", "node", "size", "reach"
        )
        build_entries = entries.filter("label = home_label OR reach >= size")
        # Rows with the same most frequent shingle are likely to match, so co-locate them in blocks.
        top_shingle = F.max(struct("holders", "shingle"))["shingle"].alias("group")
        build_rows = self._split(
            self._store(build_entries.groupBy("node", "size").agg(top_shingle)), "group"
        )
        build_rows = self._store(
            build_rows.select("node", xxhash64("group", "part").alias("block"))
        )
        block_index = build_entries.join(build_rows, "node").groupBy("shingle", "block")
        block_index = block_index.agg(
            count("*").alias("rows"),
            F.min("size").alias("least"),
            F.max("reach").alias("most"),
        )
        return probe_entries, build_rows, self._store(block_index)

    def _split(self, df: DataFrame, key: str) -> DataFrame:
        """Hash each key's rows into block-sized `part`s. Expects a materialized DataFrame."""
        part_counts = df.groupBy(key).agg(ceil(F.sum(self._load)).alias("parts"))
        joined = df.join(self._store(part_counts.filter("parts > 1")), key, "left")
        part = pmod(xxhash64("node", key), coalesce("parts", lit(1)))
        return joined.withColumn("part", part)

    def _cost(
        self, probe_entries: DataFrame, block_index: DataFrame
    ) -> tuple[int, int]:
        """Count the probe entries and the rows in their unfiltered join with the block index."""
        combined = union_by_name(
            probe_entries.selectExpr("shingle", "1D AS guests"),
            block_index.selectExpr("shingle", "1D AS pieces"),
        )
        counts = combined.groupBy("shingle").agg(
            *(F.sum(c).alias(c) for c in ("guests", "pieces"))
        )
        num_entries, num_probes = counts.selectExpr(
            "sum(guests)", "sum(guests * pieces)"
        ).first()
        return num_entries or 0, num_probes or 0

    def _meetings(self, probe_entries: DataFrame, block_index: DataFrame) -> DataFrame:
        joined = salted_join(probe_entries, block_index, ["shingle"], self._crowded)
        return joined.filter("least <= reach AND size <= most")

    def _visits(self, probe_entries: DataFrame, block_index: DataFrame) -> DataFrame:
        """Return every candidate block for each probe row."""
        return (
            self._meetings(probe_entries, block_index)
            .select("node", "size", "block")
            .distinct()
        )

    def _first_visits(
        self, probe_entries: DataFrame, block_index: DataFrame
    ) -> DataFrame:
        """Return only the block most likely to contain a match for each probe row."""
        largest_block = F.max(struct("rows", "block", "least", "most")).alias("fullest")
        top_blocks = self._store(
            block_index.groupBy("shingle")
            .agg(largest_block)
            .select("shingle", "fullest.*")
        )
        probes = (
            self._meetings(probe_entries, top_blocks)
            .groupBy("node", "size")
            .agg(largest_block)
        )
        return probes.select("node", "size", "fullest.block")

    def _multiply(
        self, probes: DataFrame, build_rows: DataFrame, spanning: bool
    ) -> DataFrame:
        """Compute the edges in every tile; a tile pairs a block with one part of its probe rows."""
        min_percent = self._percent
        probe_rows = self._store(self._split(self._store(probes), "block"))
        tiles = self._store(probe_rows.select("block", "part").distinct())
        assignments = union_by_name(
            probe_rows.selectExpr("block", "part", "node", "true AS guest"),
            build_rows.join(tiles, "block").withColumn("host", lit(True)),
        )
        side_flags = [(count(side) > 0).alias(side) for side in ("guest", "host")]
        tile_rows = (
            assignments.groupBy("block", "part", "node")
            .agg(*side_flags)
            .join(self._sets, "node")
        )

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile.sort_by("node"), min_percent, spanning)

        count_fields = "" if spanning else ", overlap bigint, united bigint"
        schema = f"a {IDENTITY_TYPE}, b {IDENTITY_TYPE}{count_fields}"
        return self._store(
            tile_rows.groupBy("block", "part").applyInArrow(find_edges, schema)
        )


def _find_tile_edges(tile: pa.Table, min_percent: int, spanning: bool) -> pa.Table:
    shingles, offsets = flatten_lists(tile["shingles"])
    probe_idx, build_idx = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("guest", "host")
    )
    overlaps = count_overlaps(shingles, offsets, probe_idx, build_idx)
    sizes = np.diff(offsets)
    union_sizes = sizes[probe_idx, None] + sizes[build_idx] - overlaps
    matches = np.nonzero(
        (100 * overlaps >= min_percent * union_sizes)
        & (probe_idx[:, None] != build_idx)
    )
    a = probe_idx[matches[0]]
    b = build_idx[matches[1]]
    counts = (
        {}
        if spanning
        else {"overlap": overlaps[matches], "united": union_sizes[matches]}
    )
    if spanning:
        roots = label_components(a, b, len(tile))
        b = np.flatnonzero(roots != np.arange(len(tile)))
        a = roots[b]
    return pa.table(
        {"a": tile["identity"].take(a), "b": tile["identity"].take(b), **counts}
    )


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `identity` with the `size` and 128-bit `digest` of its shingle set."""

    def profile_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = build_shingle_sets(batch["text"], width)
        digests = [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        return [batch["identity"], np.diff(offsets), digests]

    return map_slices(
        select_identity_and_text(docs),
        profile_batch,
        f"identity {IDENTITY_TYPE}, size bigint, digest binary",
    )


def _estimate_shared_counts(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return an upper bound on the number of `shared` shingles for each doc_id (`holder`).

    This is the only shuffle of all shingles, so they are sent as 32-bit hash tags, packed by column
    stripe. Tag collisions and duplicate ids can only increase the counts. A frequent shingle is
    emitted only twice per slice of rows; its other occurrences are marked as shared directly.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_stripes = num_partitions * (
        1 + total_shingles // (num_partitions * _SHINGLES_PER_STRIPE)
    )

    def pack_by_stripe(batch: pa.RecordBatch) -> list:
        shingles, offsets = build_shingle_sets(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].fill_null(0).to_numpy(), np.diff(offsets))
        tags = shingles.astype(np.uint32)
        stripe_ids = (shingles >> 32) % num_stripes
        order = np.argsort(shingles)
        excess = order[2:][shingles[order[2:]] == shingles[order[:-2]]]
        tags[excess], stripe_ids[excess] = (
            _SURELY_SHARED,
            (doc_ids[excess] + excess) % num_stripes,
        )
        order = np.argsort(
            stripe_ids.astype(np.min_scalar_type(num_stripes)), kind="stable"
        )
        starts = run_starts(stripe_ids[order])
        bounds = np.append(starts, len(order))
        packed = [
            unflatten_bytes(values[order], values.itemsize * bounds)
            for values in (tags, doc_ids)
        ]
        return [stripe_ids[order[starts]], *packed]

    def find_shared_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stripe = pa.concat_batches(list(batches))
        tags = flatten_bytes(stripe["tags"])[0].view(np.uint32)
        doc_ids = flatten_bytes(stripe["holders"])[0].view(np.int64)
        order = np.argsort(tags)
        duplicates = np.flatnonzero(np.diff(tags[order]) == 0)
        is_shared = tags == _SURELY_SHARED
        is_shared[order[duplicates]] = is_shared[order[duplicates + 1]] = True
        yield pa.record_batch({"holder": doc_ids[is_shared]})

    # Sort so that a retried task gets the same slices and routes each entry deterministically.
    sorted_docs = select_texts(docs).sortWithinPartitions("doc_id", "text")
    packed_stripes = map_slices(
        sorted_docs, pack_by_stripe, "stripe int, tags binary, holders binary"
    )
    return (
        packed_stripes.repartitionById(num_partitions, col("stripe"))
        .groupBy("stripe")
        .applyInArrow(find_shared_occurrences, "holder bigint")
        .groupBy("holder")
        .agg(count("*").alias("shared"))
    )
