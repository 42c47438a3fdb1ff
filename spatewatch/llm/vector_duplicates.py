"""Find near-duplicate embeddings with an exact cosine similarity search using dual cover tree traversal.

Spark handles the top level of each tree. Distinct vectors with the same label and dimension form a
*space*, which is partitioned into cells around pivots. Cell pairs are pruned when their covering radii
rule out a match. Cells are split into blocks of bounded size, and a task traverses the trees of a pair
of blocks, called a *tile*.

Radius-based pruning works well on clustered data. For uniformly distributed, high-dimensional vectors,
nothing can be pruned and the cost is quadratic in the size of the space, as with any exact method.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from spatewatch.llm.batches import map_cogroups, map_groups
from spatewatch.llm.components import connected_components, union_components, with_roots
from spatewatch.llm.cover_tree import (
    CoverTree,
    Pairs,
    chord_distance,
    find_similar_pairs,
    may_hold_pairs,
)
from spatewatch.llm.tables import join_groups
from spatewatch.operators.spreading import repartition_by_keys
from spatewatch.workspace import materialize

_TILE_KEYS = ("space", "low", "high")


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    The size limits bound per-task memory and do not affect the results.
    """

    threshold: float = 0.93
    block_vectors: int = 4096
    most_cells: int = 256

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold <= 1
            or min(self.block_vectors, self.most_cells) < 1
        ):
            raise ValueError("The threshold must be a cosine, and the sizes 1 at least")

    def neighbours(self, cells: pa.Table) -> pa.Table:
        """For each cell in a space, list the candidate cells left after radius pruning, including itself."""
        centres = _normalize_vectors(cells["centre"])
        radii = cells["radius"].to_numpy()
        cell_structs = (
            cells.select(["cell", "blocks"]).to_struct_array().combine_chunks()
        )
        rows, columns = np.nonzero(
            may_hold_pairs(centres @ centres.T, radii, radii, self.threshold)
        )
        offsets = np.searchsorted(rows, np.arange(len(cells) + 1))
        neighbour_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), cell_structs.take(columns)
        )
        return cells.select(["cell", "members", "blocks"]).append_column(
            "neighbours", neighbour_lists
        )

    def pairs(self, tile: pa.Table) -> Iterator[Pairs]:
        """Yield row indices and cosines of similar pairs across a tile's two blocks, or within its only block."""
        points = _normalize_vectors(tile["vector"])
        low_rows, high_rows = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_low", "is_high")
        )
        if len(low_rows) and len(high_rows):
            left_tree = CoverTree(points[low_rows])
            right_tree = (
                left_tree
                if np.array_equal(low_rows, high_rows)
                else CoverTree(points[high_rows])
            )
            for left_idx, right_idx, cosines in find_similar_pairs(
                left_tree, right_tree, self.threshold
            ):
                yield low_rows[left_idx], high_rows[right_idx], cosines

    def listed_pairs(self, tile: pa.Table) -> pa.Table:
        empty_pairs = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        left_idx, right_idx, cosines = map(
            np.concatenate, zip(empty_pairs, *self.pairs(tile))
        )
        return pa.table(
            {
                "one": tile["id"].take(left_idx),
                "other": tile["id"].take(right_idx),
                "cosine": cosines,
            }
        )

    def summed_pairs(self, tile: pa.Table) -> pa.Table:
        """Aggregate pairs into one row per linked vector, with its link count and its component within the tile."""
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left_idx, right_idx, _ in self.pairs(tile):
            np.add.at(link_counts, left_idx, copy_counts[right_idx])
            np.add.at(link_counts, right_idx, copy_counts[left_idx])
            roots = union_components(roots, left_idx, right_idx)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)


def near_duplicate_vectors(
    embeddings: DataFrame,
    search: CosineSearchConfig = CosineSearchConfig(),
    identifier: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Flag near-duplicates, returning the ID, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors are compared only if they have the same dimension and, when ``label`` is set, the same label.
    ``component_id`` is the smallest ID in the connected component, and the row with that ID is kept.

    A row has no links and is kept if its label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Duplicate rows are linked like any other identical vectors, and
    are all kept if they share the smallest ID. Null IDs sort last. Other columns are ignored, and empty
    input returns no rows.
    """
    prepared = _prepare_embeddings(embeddings, identifier, vector, label)
    points = _deduplicate_vectors(prepared)
    tile_links = materialize(
        map_groups(
            _group_by_tile(points, search),
            search.summed_pairs,
            "node long, root long, links long",
        )
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = with_roots(
        points.drop("space", "vector"),
        connected_components(tile_links.select("node", "root")),
    )
    clustered = materialize(
        clustered.join(link_counts, "node", "left").filter("copies > 1 OR links > 0")
    )
    components = clustered.groupBy("root").agg(
        F.min("id").alias("component_id"), count("*").alias("members")
    )
    component_lookup = join_groups(clustered, components, "root").selectExpr(
        "digest",
        "component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "copies AS members",
    )
    # Replace null digests with the partition ID so that invalid rows do not skew the join onto one key.
    keyed = prepared.select(
        "id", coalesce("digest", spark_partition_id().cast("string")).alias("digest")
    )
    component_id = coalesce("component_id", "id")
    return join_groups(keyed, component_lookup, "digest").select(
        col("id").alias(identifier),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def find_similar_vector_pairs(
    embeddings: DataFrame,
    search: CosineSearchConfig = CosineSearchConfig(),
    identifier: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return the pairs that ``near_duplicate_vectors`` links, as ``low_id``, ``high_id`` and ``cosine``.

    Exact duplicates are represented by their smallest ID and are not paired with each other.
    """
    points = _deduplicate_vectors(
        _prepare_embeddings(embeddings, identifier, vector, label)
    )
    id_type = points.schema["id"].dataType.simpleString()
    pairs = map_groups(
        _group_by_tile(points, search),
        search.listed_pairs,
        f"one {id_type}, other {id_type}, cosine double",
    )
    return pairs.selectExpr(
        "least(one, other) AS low_id", "greatest(one, other) AS high_id", "cosine"
    )


def _prepare_embeddings(
    embeddings: DataFrame, identifier: str, vector: str, label: str | None
) -> DataFrame:
    """Select ``id``, ``space``, ``vector`` and a ``digest`` of the last two, which is null for invalid rows."""
    vector_col = col(vector)
    label_col = col(label) if label else lit(0)
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label_col.isNotNull() & is_finite & exists(vector_col, lambda value: value != 0)
    )
    space = to_json(struct(label_col.alias("label"), size(vector_col).alias("length")))
    digest = concat_ws(
        " ", *(F.hex(xxhash64(lit(seed), space, vector_col)) for seed in range(2))
    )
    return embeddings.select(
        col(identifier).alias("id"),
        space.alias("space"),
        vector_col.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _deduplicate_vectors(prepared: DataFrame) -> DataFrame:
    """Deduplicate the valid vectors and assign each a unique ``node`` ID."""
    by_vector = prepared.dropna(subset="digest").groupBy("digest", "space", "vector")
    points = by_vector.agg(F.min("id").alias("id"), count("*").alias("copies"))
    return materialize(points.withColumn("node", monotonically_increasing_id()))


def _assign_cells(
    points: DataFrame, search: CosineSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their nearest pivot's ``cell`` and ``distance``, and each cell's ``centre``."""
    space_sizes = points.groupBy("space").agg(count("*").alias("members"))
    num_buckets = ceil(col("members") / search.block_vectors)
    bucketed = join_groups(points, space_sizes, "space", "inner").withColumn(
        "part", pmod(xxhash64("digest"), num_buckets)
    )
    pivots = bucketed.groupBy(
        "space", "members", (col("part") % search.most_cells).alias("draw")
    ).agg(
        min_by("node", "digest").alias("cell"),
        min_by("vector", "digest").alias("centre"),
    )
    pivots = materialize(pivots)
    target_bucket = explode(sequence(lit(0), num_buckets - 1)).alias("for_part")
    replicated = repartition_by_keys(pivots, ["cell"]).select(
        col("space").alias("of_space"), target_bucket, "cell", "centre"
    )
    cogrouped = bucketed.groupBy("space", "part").cogroup(
        replicated.groupBy("of_space", "for_part")
    )
    assigned = map_cogroups(
        cogrouped,
        _assign_nearest_pivots,
        f"{bucketed.schema.toNullable().toDDL()}, cell long, distance double",
    )
    return materialize(assigned.drop("digest", "members", "part")), pivots.select(
        "space", "cell", "centre"
    )


def _group_by_tile(points: DataFrame, search: CosineSearchConfig) -> GroupedData:
    """Group points by tile, replicating each point once for every block its own block is compared with."""
    assigned, centres = _assign_cells(points, search)
    cell_stats = assigned.groupBy("cell").agg(
        count("*").alias("members"), F.max("distance").alias("radius")
    )
    cells = cell_stats.join(centres, "cell").withColumn(
        "blocks", ceil(col("members") / search.block_vectors)
    )
    schema = "cell long, members long, blocks long, neighbours array<struct<cell: long, blocks: long>>"
    candidates = join_groups(
        assigned,
        map_groups(cells.groupBy("space"), search.neighbours, schema),
        "cell",
        "inner",
    )
    candidates = candidates.withColumn("neighbour", explode("neighbours"))
    candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), col("neighbour.blocks") - 1))
    )
    own_block = array("cell", pmod(xxhash64("node"), "blocks"))
    other_block = array("neighbour.cell", "block")
    tile_columns = {
        "low": least(own_block, other_block),
        "high": greatest(own_block, other_block),
        "is_low": own_block <= other_block,
        "is_high": own_block >= other_block,
    }
    tiled = candidates.withColumns(tile_columns).select(
        "space", "node", "id", "copies", "vector", *tile_columns
    )
    return repartition_by_keys(tiled, _TILE_KEYS).groupBy(*_TILE_KEYS)


def _assign_nearest_pivots(points: pa.Table, pivots: pa.Table) -> pa.Table:
    centres = _normalize_vectors(pivots["centre"])
    cosines = (
        _normalize_vectors(points["vector"]) @ centres.T
        if len(points)
        else np.empty((0, len(pivots)))
    )
    assigned = points.append_column("cell", pivots["cell"].take(cosines.argmax(axis=1)))
    return assigned.append_column(
        "distance", pa.array(chord_distance(cosines.max(axis=1)))
    )


def _normalize_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in float64, scaling by the largest magnitude first to avoid overflow and underflow."""
    vectors = (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(column), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
