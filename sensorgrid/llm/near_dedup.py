"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

The algorithm neither materializes all candidate pairs in a bucket nor caps bucket sizes:

1. Collapse documents with identical shingle sets into a single node.
2. Verify each node against one candidate, the most common centre of its buckets. This resolves a group of near
   duplicates of any size with one comparison per member.
3. In buckets that still contain multiple groups, prune nodes whose overlap with other groups is provably too small.
4. Compare the remaining nodes exactly in bounded-size tiles, each of which returns only a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.llm import minhash
from sensorgrid.llm.arrays import RaggedArray
from sensorgrid.llm.components import find_connected_components, forest_roots, relabel
from sensorgrid.llm.frames import (
    WorkerSingleton,
    with_row_key,
    map_text_batches,
    row_key,
    bloom_prefilter,
    stored,
    target_partition_count,
    with_group_aggregates,
)
from sensorgrid.runtime import create_empty_df

# Each set counts as at least this many shingles when sizing blocks, which bounds the number of sets per block.
_MIN_LOAD = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    miss_chance: float = 1e-6,
    block_shingles: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if the Jaccard similarity of
    their shingle sets is at least ``percent`` percent. A component's id is its smallest ``doc_id``, and that
    document is kept. Every edge is verified on the full sets. ``miss_chance`` is the false negative rate exactly at
    the threshold; it is far lower for more similar pairs. A tile holds two blocks of about ``block_shingles`` each.

    Texts that are null or have no words match nothing. A text shorter than a shingle yields one shingle, and long
    texts are not truncated. Every row is returned and evaluated on its own text, even if its id is duplicated; when
    texts in a component tie, one is kept. Null ids sort last, so ``component_id`` is null only if the component has
    no other id. Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < percent <= 100 and 0 < miss_chance < 1 and shingle_words > 0):
        raise ValueError(
            "percent must be 1 to 100, miss_chance between 0 and 1, and shingle_words positive"
        )
    hasher = WorkerSingleton(
        docs.sparkSession,
        minhash.CirculantMinHash,
        *minhash.choose_lsh_params(percent / 100, miss_chance),
        seed,
    )

    def compute_sketches(batch: pa.Array) -> pa.Array:
        return hasher.value.sketch(minhash.shingle_sets(batch, shingle_words))

    texts = docs.select("doc_id", row_key(), "text")
    sketches = texts.select(
        "doc_id",
        "row_key",
        map_text_batches(F.col("text"), compute_sketches, minhash.SKETCH_SCHEMA).alias(
            "sketch"
        ),
    )
    sketches = stored(sketches.select("doc_id", "row_key", "sketch.*"), "sketches")
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    nodes = sketches.where(F.col("size") > 0).groupBy("set_key", "size")
    nodes = nodes.agg(
        F.min(sort_key).alias("first"), F.any_value("buckets").alias("buckets")
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = stored(
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1"),
        "crowds",
    )
    members = stored(
        bloom_prefilter(members, "bucket", bucket_sizes).join(bucket_sizes, "bucket"),
        "members",
    )
    shingle_sets = _build_shingle_sets(
        texts, nodes.join(members, "node", "semi"), shingle_words
    )
    roots = forest_roots(_link_to_bucket_centres(members, shingle_sets, percent))
    members = relabel(
        members.select("bucket", "node", "size", F.col("node").alias("group")),
        "group",
        roots,
    )
    components = find_connected_components(
        _find_remaining_edges(
            stored(members, "members"), shingle_sets, percent, block_shingles
        )
    )

    groups = nodes.select("set_key", "first", F.col("node").alias("group"))
    groups = stored(
        relabel(relabel(groups, "group", roots), "group", components), "groups"
    )
    representatives = stored(
        with_group_aggregates(groups, "group", leader=F.min("first")).select(
            "set_key", "leader"
        ),
        "leaders",
    )
    representative = F.coalesce("leader", sort_key)
    return sketches.join(representatives, "set_key", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["row_key"] == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`find_near_duplicate_groups`.

    Rows without words are always kept. Other rows with the same id and text are deduplicated using their remaining
    columns as a deterministic tie-breaker. Map-side partial aggregation prevents a heavily duplicated row from
    skewing a single task.
    """
    key_counts = (
        find_near_duplicate_groups(docs, **kwargs)
        .where("n_shingles > 0")
        .groupBy("row_key", "kept")
        .count()
    )
    duplicate_keys = stored(
        key_counts.where("NOT kept OR count > 1").drop("count"), "surplus"
    )
    keyed_docs = with_row_key(docs)
    kept_duplicate_keys = duplicate_keys.where("kept")
    deduplicated = keyed_docs.join(duplicate_keys, "row_key", "anti")
    if not kept_duplicate_keys.isEmpty():
        first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(kept_duplicate_keys, "row_key", "semi")
            .groupBy("row_key")
            .agg(first_row)
        )
    return deduplicated.select("row.*")


def _is_similar(overlap, size, other_size, percent: int):
    """Check whether Jaccard similarity meets the ``percent`` threshold. Accepts columns or arrays."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each ``node`` with its ``shingles``, recomputed here because most documents never need them."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return minhash.shingle_sets(batch, shingle_words).to_lists()

    candidates = stored(nodes.select("node", "first.row_key"), "candidates")
    candidate_texts = (
        bloom_prefilter(texts, "row_key", candidates)
        .join(candidates, "row_key")
        .dropDuplicates(["row_key"])
    )
    return stored(
        candidate_texts.select(
            "node",
            map_text_batches(F.col("text"), compute_shingles, "array<long>").alias(
                "shingles"
            ),
        ),
        "sets",
    )


def _link_to_bucket_centres(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return a forest of verified edges from each ``node`` to its ``parent``, the most common centre of its buckets.

    A bucket's centre is the member whose buckets are largest overall, typically the original among near duplicates.
    A parent always ranks higher in centrality than its child, so there are no cycles.
    """
    centrality = F.sum(F.ceil(16 * F.log2("crowd"))).over(Window.partitionBy("node"))
    ranked = members.select(
        "bucket", F.struct(centrality, -F.col("size"), "node").alias("centre")
    )
    centres = stored(
        ranked.groupBy("bucket").agg(F.max("centre").alias("centre")), "centres"
    )
    votes = (
        members.join(centres, "bucket")
        .where(F.col("node") != F.col("centre.node"))
        .groupBy("node", "centre")
    )
    pairs = (
        votes.count()
        .groupBy("node")
        .agg(F.max(F.struct("count", "centre"))["centre"]["node"].alias("parent"))
    )
    pairs = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("parent", "parent_shingles"), "parent"
    )
    overlap = F.arrow_udf(minhash.paired_overlaps, "long")(
        "shingles", "parent_shingles"
    )
    sizes = (F.size(name).cast("long") for name in ("shingles", "parent_shingles"))
    return pairs.where(_is_similar(overlap, *sizes, percent)).select("node", "parent")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep only the members of buckets that contain multiple groups.

    Adds each bucket's minimum set size (``smallest``), minimum node id (``first_node``) and the group with the most
    members in it (``main_group``).
    """
    members = members.drop("smallest", "first_node", "main_group")
    group_stats = members.groupBy("bucket", "group").agg(
        F.count("*").alias("crowd"),
        F.min("size").alias("size"),
        F.min("node").alias("node"),
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        F.min("size").alias("smallest"),
        F.min("node").alias("first_node"),
        F.max(F.struct("crowd", "group"))["group"].alias("main_group"),
    )
    return members.join(
        stored(bucket_stats.where("groups > 1").drop("groups"), "mixed-buckets"),
        "bucket",
    )


def _find_shared_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return each node with the ``shingles`` it may share with another group, and their count as ``bound``.

    A node that belongs to the main group in all its buckets keeps its full set. The other node in any candidate pair
    still has a tight upper bound on the overlap, and this avoids shuffling the shingles of a very large group.
    """
    is_outlier = F.bool_or(F.col("group") != F.col("main_group")).alias("outsider")
    nodes = stored(
        members.groupBy("node", "group", "size")
        .agg(is_outlier)
        .join(shingle_sets, "node"),
        "mixed-sets",
    )
    shingles = nodes.select(
        "node", "group", "size", "outsider", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("mixed")
    )
    shared_shingles = shingles.where("outsider").join(
        stored(shingle_flags.where("mixed").drop("mixed"), "mixed-shingles"), "shingle"
    )
    shared_shingles = shared_shingles.groupBy("node", "group", "size").agg(
        F.collect_list("shingle").alias("shingles")
    )
    main_group_sets = nodes.where("NOT outsider").drop("outsider")
    return shared_shingles.unionByName(main_group_sets).withColumn(
        "bound", F.size("shingles").cast("long")
    )


def _find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all groups that have similar members in the same bucket."""
    empty_edges = create_empty_df(members.sparkSession, {"a": "bigint", "b": "bigint"})
    members = stored(_filter_mixed_buckets(members), "mixed")
    if members.isEmpty():
        return empty_edges

    # Prune nodes whose overlap bound rules out any match, then those that cannot match their bucket's smallest set.
    bound, size = F.col("bound"), F.col("size")
    shared_shingles = stored(
        _find_shared_shingles(members, shingle_sets).where(
            _is_similar(bound, size, bound, percent)
        ),
        "shared-shingles",
    )
    members = _filter_mixed_buckets(
        members.join(shared_shingles.select("node", "bound"), "node")
    )
    members = stored(
        members.where(_is_similar(bound, size, F.col("smallest"), percent)), "hopeful"
    )
    members = stored(_filter_mixed_buckets(members), "open")
    if members.isEmpty():
        return empty_edges

    # Cluster buckets that share members, so each pair is compared once rather than once per band.
    clusters = find_connected_components(
        members.select(F.col("node").alias("a"), F.col("first_node").alias("b"))
    )
    nodes = relabel(
        members.select("node", F.col("node").alias("cluster")).distinct(),
        "cluster",
        clusters,
    )
    return _compare_in_tiles(
        stored(nodes.join(shared_shingles, "node"), "clusters"), percent, block_shingles
    )


def _compare_in_tiles(nodes: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Compare each cluster's blocks pairwise, skipping pairs where both belong to its largest group.

    Blocks 0 to ``minor_blocks - 1`` hold the other groups, so a very large group with a few outliers takes linear time.
    """
    group_loads = nodes.groupBy("cluster", "group").agg(
        F.sum(F.greatest("bound", F.lit(_MIN_LOAD))).alias("load")
    )
    tile_plans = group_loads.groupBy("cluster").agg(
        F.max(F.struct("load", "group"))["group"].alias("major"),
        F.ceil(F.max("load") / block_shingles).alias("major_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("minor_blocks"),
    )
    minor_blocks = F.col("minor_blocks")
    major_blocks = F.col("major_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        F.col("group") == F.col("major"), minor_blocks + F.pmod(node_hash, major_blocks)
    ).otherwise(F.pmod(node_hash, minor_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(F.col("block") < minor_blocks, minor_blocks + major_blocks).otherwise(
            minor_blocks
        )
        - 1,
    )
    tiled = nodes.join(stored(tile_plans, "tile-plans"), "cluster").withColumn(
        "block", block
    )
    tiled = tiled.select(
        "cluster",
        "block",
        "group",
        "size",
        "shingles",
        F.explode(paired_blocks).alias("partner"),
    )
    tiled = tiled.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        blocks = np.asarray(tile["block"])
        left, right = (
            tile.filter(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        overlaps = minhash.overlap_matrix(
            RaggedArray.from_lists(left["shingles"]),
            RaggedArray.from_lists(right["shingles"]),
        )
        adjacency = _is_similar(
            overlaps,
            np.asarray(left["size"])[:, None],
            np.asarray(right["size"]),
            percent,
        )
        a, b = minhash.find_spanning_edges(
            np.asarray(left["group"]), np.asarray(right["group"]), adjacency
        )
        return pa.table({"a": a, "b": b})

    tile_keys = ("cluster", "low", "high")
    tiles = tiled.repartition(
        target_partition_count(nodes.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(compare_blocks, "a long, b long")
