"""Near-duplicate detection using MinHash LSH with star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated into one node, so they add no more work.
2. Each node is hashed to one bucket per band. A bucket emits only a star: an edge from each member
   to its centre. Edges are verified on the full shingle sets and merged into connected components.
3. Two leaves may be similar to each other but not to their centre. Stars whose leaves still span
   several components are therefore split into bounded-size tiles. Each task takes the members of
   its tile as centres in turn and returns only the edges that merge two components.

Bucket sizes are not capped. A huge bucket takes linear work whether its members are all similar or
just share a template; only members slightly below the threshold are compared with all the others.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    size,
    struct,
    xxhash64,
)

from wardflow.llm.bloom import BloomFilter
from wardflow.llm.frames import pack_row_struct, document_key, unpack_row_struct
from wardflow.llm.groups import salted_join, prefiltered_salted_join
from wardflow.llm.minhash import SimilarityConfig
from wardflow.llm.words import lengths_to_offsets
from wardflow.operators.components import connected_components
from wardflow.operators.joins import lookup_join
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize

# Fixed overhead added to each member's shingle count, to bound both bytes and members per tile.
_MEMBER_WEIGHT = 2_000


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the `document` key for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. `component_id` is the minimum id in
    the connected component, and `kept` flags that document. Null, empty and blank texts never
    match. Null ids sort last. Rows with the same id and text count as one document and get the
    same result; rows that share only an id are distinct documents. Other columns are ignored,
    and empty input gives an empty result. `block_weight` sets tile size without affecting results.
    """
    sketch_structs = documents.select(
        document_key().alias("document"), config.sketch().alias("of")
    )
    sketches = materialize(
        sketch_structs.selectExpr(
            "document", "of.size AS n_shingles", "of.digest", "of.buckets"
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            *map(
                expr,
                ("min(document) node", "count(*) size", "any_value(buckets) buckets"),
            )
        )
    )
    star_edges = _build_star_edges(_bucket_members(nodes))
    shingle_sets = _shingle_sets(documents, star_edges, config)
    roots = connected_components(
        _verify_star_edges(shingle_sets, config), "node", "star"
    )
    leaves = materialize(_with_root(star_edges, roots))
    cross_edges = _find_cross_component_edges(
        leaves, shingle_sets.select("node", "shingles"), config, block_weight
    )
    merged_roots = connected_components(cross_edges, "node", "other").toDF(
        "root", "merged"
    )
    labels = lookup_join(
        _with_root(nodes.drop("buckets"), roots), merged_roots, ["root"], "left"
    )
    labels = materialize(
        labels.selectExpr("digest", "size", "coalesce(merged, root) AS root")
    )
    return salted_join(
        sketches.drop("buckets"), labels, "digest", "document", "left"
    ).selectExpr(
        "document.doc_id",
        "n_shingles",
        "coalesce(root, document).doc_id AS component_id",
        "coalesce(root, document) = document AS kept",
        "document",
    )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    Documents that the Bloom filter rules out as duplicates pass through without a shuffle.
    """
    row_counts = (
        find_near_duplicate_groups(documents, config)
        .groupBy("document", "kept")
        .count()
    )
    duplicates = materialize(row_counts.filter("NOT kept OR count > 1"))
    rows = pack_row_struct(documents, document=document_key())
    candidates, unique_rows = BloomFilter.of_keys(duplicates, "document").split(
        rows, "document"
    )
    deduplicated = candidates.groupBy("document").agg(expr("first(row) AS row"))
    canonical_rows = deduplicated.join(
        duplicates.filter("NOT kept"), "document", "left_anti"
    )
    return unpack_row_struct(concatenate(unique_rows, canonical_rows))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical members."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(expr("count(*) AS size"), expr("bit_xor(xxhash64(node)) AS membership"))
        .filter("size > 1")
        .groupBy("membership", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("membership")
    )
    return materialize(
        prefiltered_salted_join(
            members, materialize(candidate_buckets), "bucket", "node"
        )
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build an edge from each `node` to the centre (`star`) of each of its buckets.

    The centre is the member with the largest sum of bucket sizes. It is usually the text that the
    others were derived from, and it is the same in most bands, which yields fewer distinct edges.
    """
    centres = materialize(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
        .groupBy("bucket", "size")
        .agg(F.max(struct("company", "node"))["node"].alias("star"))
    )
    edges = salted_join(members.drop("size"), centres, "bucket", "node").filter(
        "node <> star"
    )
    return materialize(edges.select("star", "node", "n_shingles").distinct())


def _shingle_sets(
    documents: DataFrame, star_edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each candidate's full `shingles`, its `stars` and the `size` of its own star.

    Shingle sets are the largest data here, so edges are aggregated per node before computing them.
    """
    endpoints = concatenate(star_edges, star_edges.selectExpr("star AS node"))
    agg_exprs = expr("collect_list(star) AS stars"), expr(
        "count_if(star IS NULL) AS size"
    )
    candidates = materialize(endpoints.groupBy("node").agg(*agg_exprs))
    texts = documents.select(document_key().alias("node"), "text")
    prefiltered, _ = BloomFilter.of_keys(candidates, "node").split(texts, "node")
    matched = prefiltered.dropDuplicates(["node"]).join(candidates, "node")
    return materialize(
        matched.select(*candidates.columns, config.shingles().alias("shingles"))
    )


def _verify_star_edges(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    leaves = shingle_sets.select("node", "shingles", explode("stars").alias("star"))
    centres = shingle_sets.filter("size > 0").selectExpr(
        "node AS star", "size", "shingles AS central"
    )
    pairs = salted_join(leaves, centres, "star", "node")
    arrays = (array_intersect("shingles", "central"), "shingles", "central")
    verified = pairs.filter(
        config.holds(*(size(array).cast("long") for array in arrays))
    )
    return materialize(verified.select("node", "star"))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_cross_component_edges(
    leaves: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return edges between the roots of components that have similar leaves in the same star."""
    multi_component_stars = _find_multi_component_stars(leaves, block_weight)
    if not (large_stars := multi_component_stars.filter("other_blocks > 1")).isEmpty():
        prunable = _find_prunable_leaves(
            salted_join(leaves, large_stars, "star", "node"), shingle_sets, config
        )
        leaves = materialize(leaves.join(prunable, ["star", "node"], "left_anti"))
        multi_component_stars = _find_multi_component_stars(leaves, block_weight)
    assignments = materialize(
        _assign_tiles(salted_join(leaves, multi_component_stars, "star", "node"))
    )
    prefiltered, _ = BloomFilter.of_keys(assignments, "node").split(
        shingle_sets, "node"
    )
    tiles = lookup_join(assignments, prefiltered, ["node"])
    schema = tiles.selectExpr("root AS node", "root AS other").schema
    tile_members = tiles.select(
        xxhash64("star", "tile").alias("tile"), "root", "shingles"
    )
    edges = tile_members.groupBy("tile").applyInArrow(
        lambda t: _link_tile_components(t, config), schema
    )
    return materialize(edges)


def _find_multi_component_stars(leaves: DataFrame, block_weight: int) -> DataFrame:
    """Return stars spanning several components, with block counts for the `main` one and the rest."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_weight)

    return materialize(
        leaves.groupBy("star", "root")
        .agg(
            expr("count(*) AS size"),
            expr(f"sum(n_shingles + {_MEMBER_WEIGHT}) AS weight"),
        )
        .groupBy("star")
        .agg(
            F.sum("size").alias("size"),
            F.max(struct("weight", "root"))["root"].alias("main"),
            count_blocks(F.max("weight")).alias("main_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )


def _find_prunable_leaves(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return leaves with too many unique shingles to match any other leaf in their star.

    The similarity upper bound assumes a match that contains all of the leaf's shared shingles and
    has the lowest unique shingle count in the star.
    """
    unique_counts = (
        shingle_sets.join(candidates, "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(expr("count(*) AS holders"), expr("min(node) AS node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(expr("count(*) AS own"))
    )
    leaves = candidates.select("star", "node", "n_shingles").join(
        unique_counts, "node", "left"
    )
    leaves = materialize(leaves.fillna({"own": 0}))
    star_stats = leaves.groupBy("star").agg(
        expr("count(*) AS size"), expr("min(own) AS fewest")
    )
    n_shared = col("n_shingles") - col("own")
    can_match = config.holds(n_shared, col("n_shingles"), n_shared + col("fewest"))
    return salted_join(leaves, materialize(star_stats), "star", "node").filter(
        ~can_match
    )


def _assign_tiles(leaves: DataFrame) -> DataFrame:
    """Assign each star's leaves to tiles so that any two from different components share a tile.

    A tile pairs a block of non-main components with any other block, so the main component is
    never compared with itself.
    """
    block_expr = """if(root = main, other_blocks + pmod(xxhash64(node), main_blocks),
                  pmod(xxhash64(node), other_blocks))"""
    partner_expr = (
        "explode(sequence(0, other_blocks - 1 + if(root = main, 0, main_blocks)))"
    )
    return (
        leaves.withColumn("block", expr(block_expr))
        .withColumn("partner", expr(partner_expr))
        .filter("block <> partner")
        .selectExpr("star", "sort_array(array(block, partner)) AS tile", "node", "root")
    )


def _link_tile_components(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the edges that merge components within a tile.

    Each member is compared with all later members, until the remaining ones form one component.
    """
    roots = tile["root"].combine_chunks()
    label_by_root = {}
    labels = [
        label_by_root.setdefault(tuple(root.values()), len(label_by_root))
        for root in roots.to_pylist()
    ]
    # Sort by ascending component size so that members of the largest never become centres.
    order = np.lexsort([labels, np.bincount(labels)[labels]])
    labels = np.array(labels)[order]
    shingle_sets = tile["shingles"].combine_chunks().take(order)
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    shingle_ids = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    edges = []
    for centre in range(len(labels)):
        start = centre + 1
        if (labels[start:] == labels[centre]).all():
            break
        in_centre = np.zeros(len(shingle_ids), bool)
        in_centre[shingle_ids[offsets[centre] : offsets[start]]] = True
        is_shared = in_centre[shingle_ids[offsets[start] :]]
        set_starts = offsets[start:-1] - offsets[start]
        intersection_sizes = np.add.reduceat(is_shared, set_starts, dtype=np.int64)
        is_similar = config.holds(intersection_sizes, sizes[centre], sizes[start:])
        for member in start + np.flatnonzero(
            is_similar & (labels[start:] != labels[centre])
        ):
            if labels[member] != labels[centre]:
                labels[labels == labels[member]] = labels[centre]
                edges.append((order[centre], order[member]))
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"node": roots.take(endpoints[0]), "other": roots.take(endpoints[1])}
    )
