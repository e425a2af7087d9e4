"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one vertex.
2. Generate candidate pairs with chosen-path trees. Their connected components are neighbourhoods.
3. Shuffle only the candidates' texts, once, and compare their full shingle sets.
4. Take the connected components of the verified edges as the clusters.

A large neighbourhood is split into blocks that share a few anchors, so even a huge cluster of
near-duplicates is verified in linear time. To avoid missing edges, members left outside the main
cluster are then compared, block by block, with every member that an exact bound cannot prune.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from riskframe.llm.chosen_paths import ChosenPathForest, build_sketches
from riskframe.llm.components import connected_components, find_local_roots
from riskframe.llm.expressions import index_range
from riskframe.llm.shingles import (
    compute_minhash_signatures,
    build_shingle_sets,
    find_similar_pairs,
)
from riskframe.llm.tasks import bytes_of, per_group, apply_text_udf, pin, row_key
from riskframe.llm.words import list_array, sizes_to_offsets, struct_array

_SKETCH_DDL = "set_key binary, n_shingles bigint, sketch binary, nodes array<bigint>"
# When sizing blocks, a text with more shingles than this counts as multiple members.
_SHINGLES_PER_MEMBER = 1_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    block_size: int = 512,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the cluster's smallest doc_id) and kept per row.

    The similarity threshold is inclusive. Null, empty and blank texts never match, and long texts
    are not truncated. Duplicate rows each get a result. A row with a null doc_id is clustered like
    any other, but its ``kept`` is false. Extra columns are ignored, and empty input produces empty
    output.
    """
    return _cluster_documents(docs, shingle_words, forest, block_size).drop("first_row")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    block_size: int = 512,
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each cluster, preserving all columns.

    Rows with no words are retained, but identical rows are still deduplicated.
    """
    clustered = _cluster_documents(docs, shingle_words, forest, block_size)
    canonical_keys = clustered.filter("doc_id <=> component_id").select(
        col("first_row").alias("row_key")
    )
    distinct_rows = docs.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return distinct_rows.join(pin(canonical_keys), "row_key", "semi").select("row.*")


def _cluster_documents(
    docs: DataFrame, width: int, forest: ChosenPathForest, block_size: int
) -> DataFrame:
    sketch = apply_text_udf(
        docs.sparkSession, partial(_sketch_texts, width, forest), _SKETCH_DDL
    )
    sketched = docs.select("doc_id", row_key(), sketch.alias("set"))
    sketched = pin(sketched.select("doc_id", "row_key", "set.*"))
    sets = sketched.drop("doc_id").filter("n_shingles > 0").dropDuplicates(["set_key"])
    sets = pin(sets.withColumn("vertex", monotonically_increasing_id()))

    neighbourhoods = connected_components(forest.suspect_links(sets))
    weight = greatest(col("n_shingles") / _SHINGLES_PER_MEMBER, lit(1)) / block_size
    candidates = sets.join(
        neighbourhoods.toDF("vertex", "neighbourhood"), "vertex"
    ).select("row_key", "vertex", "neighbourhood", "n_shingles", weight.alias("weight"))
    texts = docs.select(row_key(), bytes_of().alias("text"))
    members = texts.join(candidates.hint("shuffle_hash"), "row_key").dropDuplicates(
        ["row_key"]
    )
    edges = _verify_candidates(pin(members.drop("row_key")), width, forest.min_percent)
    clusters = connected_components(edges)

    roots = sets.join(clusters, "vertex", "left").select(
        "set_key", coalesce("root", "vertex")
    )
    rows = sketched.drop("sketch", "nodes")
    clustered = pin(
        rows.filter("n_shingles > 0").join(roots.toDF("set_key", "root"), "set_key")
    )
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))
    canonical_cols = canonical.doc_id.alias("component_id"), canonical.row_key.alias(
        "first_row"
    )
    canonical_docs = pin(clustered.groupBy("root").agg(*canonical_cols))
    singleton_cols = {"component_id": col("doc_id"), "first_row": col("row_key")}
    empty_docs = rows.filter("n_shingles = 0").withColumns(singleton_cols)
    is_canonical = coalesce(col("doc_id") == col("component_id"), lit(False)).alias(
        "kept"
    )
    return empty_docs.unionByName(
        clustered.join(canonical_docs, "root").drop("root")
    ).select("doc_id", "n_shingles", "component_id", is_canonical, "first_row")


def _sketch_texts(width: int, forest: ChosenPathForest, texts: list[bytes]) -> pa.Array:
    sets = build_shingle_sets(texts, width)
    signatures = compute_minhash_signatures(sets)
    return struct_array(
        set_key=pa.array(
            [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
        ),
        n_shingles=np.array([len(shingles) for shingles in sets]),
        sketch=build_sketches(signatures),
        nodes=forest.first_nodes(signatures),
    )


def _verify_candidates(members: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return edges that connect exactly the members whose full shingle sets are similar."""
    compare_fn = partial(_compare_tiles, width, min_percent)

    def compare_by_tile(df: DataFrame, tiles: Column) -> DataFrame:
        exploded = df.select(
            explode(tiles).alias("tile"), "vertex", "is_anchor", "text"
        )
        return per_group(
            exploded,
            "tile",
            compare_fn,
            "vertex bigint, root bigint, is_outside boolean",
        )

    sizes = members.groupBy("neighbourhood").agg(
        _count_blocks(lit(True)).alias("n_blocks")
    )
    n_blocks = col("n_blocks")
    # Anchors (about 1/16 of a block) are replicated to every block. Null if there is only one block.
    is_anchor = when(n_blocks > 1, _hash_bucket("anchor", 16 * n_blocks) == 0)
    members = members.join(pin(sizes), "neighbourhood").withColumn(
        "is_anchor", is_anchor
    )
    blocks = when(is_anchor, index_range(n_blocks)).otherwise(
        array(_hash_bucket("block", n_blocks))
    )
    edges = pin(
        compare_by_tile(
            members, transform(blocks, lambda block: _tile_key("first", block))
        )
    )

    outliers = edges.filter("is_outside").drop("root")
    if outliers.isEmpty():
        return edges.drop("is_outside")
    multi_block_df = _add_unique_shingle_ratio(members.filter(n_blocks > 1), width)
    multi_block_df = pin(multi_block_df.join(outliers.distinct(), "vertex", "left"))
    max_ratio = (100 / min_percent - 1) * (1 + 1e-9)
    is_central = col("apartness") <= max_ratio / 2
    can_match = col("apartness") <= max_ratio
    # A pair can reach the similarity threshold only if at least one member is central.
    join_sides = {
        "central": (col("is_outside") & is_central, can_match),
        "others": (col("is_outside") & ~is_central & can_match, is_central),
    }
    counts = (
        array(*map(_count_blocks, sides)).alias(name)
        for name, sides in join_sides.items()
    )
    with_counts = multi_block_df.join(
        pin(multi_block_df.groupBy("neighbourhood").agg(*counts)), "neighbourhood"
    )
    tiles = concat(
        *(_cross_join_tiles(name, *sides) for name, sides in join_sides.items())
    )
    return edges.union(compare_by_tile(with_counts, tiles)).drop("is_outside")


def _add_unique_shingle_ratio(members: DataFrame, width: int) -> DataFrame:
    """Add ``apartness``, each member's ratio of unique to shared shingles in its neighbourhood.

    For any pair, |union| >= |intersection| * (1 + ratio_a + ratio_b). This bound prunes pages built
    from the same template, which become candidates without being similar enough to match.
    """

    def shingle_texts(texts: list[bytes]) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        return list_array(
            sizes_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    shingled = members.withColumn(
        "set", apply_text_udf(members.sparkSession, shingle_texts, "array<bigint>")
    )
    exploded = shingled.select(
        "vertex", "neighbourhood", explode("set").alias("shingle")
    )
    unique_vertex = when(count("*") == 1, F.min("vertex")).alias("vertex")
    unique_counts = (
        exploded.groupBy("neighbourhood", "shingle")
        .agg(unique_vertex)
        .groupBy("vertex")
        .count()
    )
    ratio = col("count") / greatest(col("n_shingles") - col("count"), lit(1))
    return (
        members.join(unique_counts, "vertex", "left")
        .fillna(0, "count")
        .withColumn("apartness", ratio)
    )


def _cross_join_tiles(name: str, is_left: Column, is_right: Column) -> Column:
    """Return a member's tile keys for a cross join of the left blocks with the right blocks.

    The column ``name`` holds the block counts of the two sides.
    """
    n_left, n_right = col(name)[0], col(name)[1]
    left = _hash_bucket("left", n_left)
    right = _hash_bucket("right", n_right)
    return concat(
        transform(
            index_range(when(is_left, n_right)),
            lambda other: _tile_key(name, left, other),
        ),
        transform(
            index_range(when(is_right, n_left)),
            lambda other: _tile_key(name, other, right),
        ),
    )


def _count_blocks(is_counted: Column) -> Column:
    return ceil(F.sum(when(is_counted, col("weight")))).cast("int")


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return pmod(xxhash64("vertex", lit(salt)), n_buckets).cast("int")


def _tile_key(name: str, *blocks: Column) -> Column:
    return xxhash64("neighbourhood", lit(name), *blocks)


def _compare_tiles(
    width: int, min_percent: int, tiles: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Assign component roots within each tile and flag members not connected to the main anchor.

    The main anchor has the most edges to other anchors, so it is the same in every block.
    """
    vertices = tiles["vertex"].to_numpy()
    is_anchor = np.array(tiles["is_anchor"].fill_null(False))
    sets = build_shingle_sets(tiles["text"].to_pylist(), width)
    roots = vertices.copy()
    is_outside = np.array(tiles["is_anchor"].is_valid())
    for start, end in pairwise(offsets.tolist()):
        rows = start + vertices[start:end].argsort()
        edges = np.array(find_similar_pairs([sets[row] for row in rows], min_percent))
        roots[rows] = vertices[rows[find_local_roots(len(rows), *edges)]]
        if (anchors := is_anchor[rows]).any():
            degrees = np.bincount(
                edges[:, anchors[edges].all(axis=0)].ravel(), minlength=len(rows)
            )
            is_outside[rows] = roots[rows] != roots[rows[(degrees + anchors).argmax()]]
    return pa.record_batch(
        {"vertex": vertices, "root": roots, "is_outside": is_outside}
    )
