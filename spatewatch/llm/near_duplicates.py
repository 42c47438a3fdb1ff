"""Group near-duplicate texts, using Order MinHash to find candidate pairs and banded alignment to verify them.

Texts that share a signature form a *bucket*. Any two similar texts in a bucket end up in the same
group, at a much lower cost than all-pairs alignment:

1. Exact duplicates are collapsed to a single representative.
2. The most central text in each bucket is its *leader*, and buckets with the same leader are merged.
   Each text is aligned with its leaders, which connects large near-duplicate clusters in linear time.
3. In buckets that still span multiple components, texts with too many unique shingles to match any
   other text are pruned. This breaks up large buckets whose texts only share a passage.
4. The remaining texts are compared block by block, skipping pairs within the bucket's largest component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from spatewatch.llm.alignment import are_similar, could_be_similar
from spatewatch.llm.batches import (
    Batches,
    apply_to_arrays,
    apply_to_texts,
    from_byte_buffer,
    map_batches,
    map_groups,
    to_byte_buffer,
)
from spatewatch.llm.columns import row_key, text_or_empty
from spatewatch.llm.components import LINK, connected_components, with_roots
from spatewatch.llm.sketches import order_minhash, shingle_hashes
from spatewatch.llm.tables import Groups, join_groups, repeat_rows, store
from spatewatch.operators.joins import materialize_and_broadcast_if_small
from spatewatch.workspace import materialize

_SHINGLE_BYTES = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Texts are near duplicates if their sequences of ``shingle_words`` words align to ``threshold`` or more.

    Such a pair shares no signature with a chance of about ``(1 - threshold ** samples) ** signatures``
    at most, by default one in 100,000. The block sizes bound a task's memory and change no result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signatures: int = 16
    samples: int = 3
    block_texts: int = 400
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.signatures,
            self.samples,
            self.block_texts,
            self.block_shingles,
        )
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be 1 at least, and the threshold above 0 and 1 at most"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        sketches = order_minhash(
            *shingle_hashes(texts, self.shingle_words), self.signatures, self.samples
        )
        return pa.FixedSizeListArray.from_arrays(
            sketches.ravel(), self.signatures
        ).cast(pa.list_(pa.int64()))

    def packed_shingles(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_hashes(texts, self.shingle_words)
        return from_byte_buffer(shingles, offsets * _SHINGLE_BYTES).cast(pa.binary())

    def links_to_leaders(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a link for each follower similar to its leader (``root``). Leaders must precede their followers."""
        for batch in batches:
            leader_mask = batch["node"].to_numpy() == batch["root"].to_numpy()
            match_mask = []
            for is_leader, sequence in zip(
                leader_mask, _unpack_sequences(batch["shingles"])
            ):
                if is_leader:
                    leader = sequence
                match_mask.append(
                    not is_leader and are_similar(leader, sequence, self.threshold)
                )
            yield batch.select(["node", "root"]).filter(
                pa.array(match_mask, pa.bool_())
            )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest linking the components in a tile that contain similar texts."""
        packed = tile["shingles"].combine_chunks()
        roots = tile["root"].to_numpy().copy()
        sequences, links = _unpack_sequences(packed), []
        for i, candidate_mask in enumerate(
            np.tril(could_be_similar(*_unpack_shingles(packed), self.threshold), -1)
        ):
            for j in np.flatnonzero(candidate_mask & (roots != roots[i])):
                if roots[j] != roots[i] and are_similar(
                    sequences[i], sequences[j], self.threshold
                ):
                    links.append((roots[i], roots[j]))
                    roots[roots == roots[i]] = roots[j]
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "root"]
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``group_id``, ``group_size`` and ``kept`` flag for each row of ``docs``.

    A group is a connected component of near duplicates, identified by its smallest id. Case and
    whitespace differences are ignored. A text shorter than one shingle only matches texts with the same
    words, so null, empty and blank texts form one group. Rows with null or duplicate ids are grouped like
    any other. Exactly one row per group is kept, preferring non-null ids. Other columns are ignored, and
    empty input gives empty output.
    """
    keyed_docs = docs.select(
        row_key(identifier, text).alias("row_key"), text_or_empty(text).alias("text")
    )
    sketches = keyed_docs.select(
        "row_key",
        monotonically_increasing_id().alias("row"),
        unhex(sha2("text", 256)).alias("digest"),
        apply_to_texts(method.sketch, "text", "array<long>").alias("signatures"),
    )
    sketches = store(sketches, "sketches")
    digest_groups = sketches.groupBy("digest").agg(
        F.min("row").alias("node"), count("*").alias("members")
    )
    rows = join_groups(
        sketches, digest_groups.filter("members > 1"), "digest"
    ).withColumn("node", coalesce("node", "row"))

    entries = rows.filter("row = node").select(
        explode("signatures").alias("bucket"), "node"
    )
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("members"))
    entries = store(
        join_groups(entries, bucket_sizes.filter("members > 1"), "bucket", "inner"),
        "buckets",
    )
    candidates = _find_candidates(keyed_docs, sketches, entries, method)
    entries = _merge_buckets_by_leader(entries, candidates)

    components = connected_components(_link_to_leaders(entries, candidates, method))
    components = connected_components(
        components.union(
            _find_cross_component_links(entries, candidates, components, method)
        )
    )
    return _assign_groups(rows.select("row_key", "row", "node"), components, identifier)


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to the rows that ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    groups = find_near_duplicate_groups(docs, method, identifier, text)
    return repeat_rows(
        docs,
        row_key(identifier, text),
        groups.selectExpr("row_key", "int(kept) AS copies"),
    )


def _find_candidates(
    keyed_docs: DataFrame, sketches: DataFrame, entries: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the ``shingles`` and ``centrality`` (total size of its buckets) of each text that shares a bucket."""
    centralities = entries.groupBy("node").agg(F.sum("members").alias("centrality"))
    keyed_nodes = sketches.select("row_key", col("row").alias("node")).join(
        centralities, "node", "left"
    )
    candidate_keys = keyed_nodes.groupBy("row_key").agg(
        max_by("node", "centrality").alias("node"),
        F.max("centrality").alias("centrality"),
        count("*").alias("members"),
    )
    candidate_keys = Groups.measured(candidate_keys.dropna())
    texts = candidate_keys.join(keyed_docs, "row_key", "inner")
    shingles = apply_to_texts(method.packed_shingles, "text", "binary").alias(
        "shingles"
    )
    candidates = texts.select("node", "centrality", shingles)
    if candidate_keys.facts["most"] > 1:
        candidates = candidates.dropDuplicates(["node"])
    return store(
        candidates.withColumn("length", expr(f"length(shingles) div {_SHINGLE_BYTES}")),
        "candidates",
    )


def _merge_buckets_by_leader(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Re-key each ``bucket`` by its leader, so texts that share many signatures are compared only once."""
    scored_entries = entries.join(candidates.select("node", "centrality"), "node")
    leaders = scored_entries.groupBy("bucket", "members").agg(
        F.max(struct("centrality", "node"))["node"].alias("leader")
    )
    entries_with_leader = join_groups(
        entries.drop("members"), leaders, "bucket", "inner"
    )
    return store(
        entries_with_leader.selectExpr("leader AS bucket", "node").distinct(), "buckets"
    )


def _link_to_leaders(
    entries: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Link followers to similar leaders, hashing the followers into blocks and replicating the leader to each block."""
    followers = entries.filter("node != bucket").selectExpr("node", "bucket AS root")
    leaders = Groups.measured(
        followers.groupBy("root").agg(count("*").alias("members"))
    )
    n_blocks = ceil(col("members") / method.block_texts)
    follower_blocks = leaders.join(followers, "root").select(
        "node", "root", pmod(xxhash64("node"), n_blocks).alias("block")
    )
    block_assignments = follower_blocks.union(
        leaders.table.select("root", "root", explode(F.sequence(lit(0), n_blocks - 1)))
    )
    texts = candidates.select("node", "shingles").join(
        materialize_and_broadcast_if_small(block_assignments), "node"
    )
    sorted_texts = texts.repartition("root", "block").sortWithinPartitions(
        "root", "block", col("node") != col("root")
    )
    return map_batches(sorted_texts, method.links_to_leaders, LINK)


def _find_cross_component_links(
    entries: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    method: OrderMinHash,
) -> DataFrame:
    """Return links between the roots of ``components`` that have similar texts in the same bucket."""
    load = greatest(col("length") / method.block_shingles, lit(1 / method.block_texts))
    unresolved = _filter_multi_component_buckets(
        with_roots(
            entries.join(candidates.select("node", load.alias("load")), "node"),
            components,
        )
    )
    large_bucket_nodes = materialize_and_broadcast_if_small(
        unresolved.filter("bucket_load > 1").select("node")
    )
    low_overlap_nodes = materialize_and_broadcast_if_small(
        _find_low_overlap_nodes(
            candidates.join(large_bucket_nodes, "node", "left_semi"), method
        )
    )
    flagged = unresolved.join(
        low_overlap_nodes.withColumn("is_loner", lit(True)), "node", "left"
    )
    unresolved = _filter_multi_component_buckets(
        flagged.filter("bucket_load <= 1 OR is_loner IS NULL")
    )

    # Within a bucket, blocks of the minor components come before those of the largest. A tile is a pair of blocks.
    in_minor_component = col("root") != col("largest.root")
    node_hash = xxhash64("node")
    n_minor_blocks = ceil(col("bucket_load") - col("largest.load"))
    n_largest_blocks = ceil("largest.load")
    block = (
        when(in_minor_component, pmod(node_hash, n_minor_blocks))
        .otherwise(n_minor_blocks + pmod(node_hash, n_largest_blocks))
        .alias("block")
    )
    n_paired_blocks = (
        when(in_minor_component, n_minor_blocks + n_largest_blocks)
        .otherwise(n_minor_blocks)
        .alias("partners")
    )
    tiles = (
        candidates.join(
            materialize_and_broadcast_if_small(
                unresolved.select("node", "bucket", "root", block, n_paired_blocks)
            ),
            "node",
        )
        .withColumn("partner", explode(F.sequence(lit(0), col("partners") - 1)))
        .filter("block != partner")
        .selectExpr(
            "bucket",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "root",
            "shingles",
        )
    )
    return map_groups(
        tiles.groupBy("bucket", "low", "high"), method.spanning_links, LINK
    )


def _filter_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets that span multiple components. ``load`` is a fraction of one block's capacity."""
    entries = store(entries.select("bucket", "node", "root", "load"), "buckets")
    component_stats = entries.groupBy("bucket", "root").agg(
        count("*").alias("members"), F.sum("load").alias("load")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("members").alias("members"),
        F.sum("load").alias("bucket_load"),
        F.max(struct("load", "root", "members")).alias("largest"),
    )
    return join_groups(
        entries, bucket_stats.filter("members > largest.members"), "bucket", "inner"
    )


def _find_low_overlap_nodes(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the nodes that share too few shingles with the rest of ``texts`` to reach the similarity threshold."""

    def to_shingle_lists(packed: pa.Array) -> pa.Array:
        shingles, offsets = _unpack_shingles(packed)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    shingle_lists = texts.select(
        "node",
        "length",
        apply_to_arrays(to_shingle_lists, "shingles", "array<long>").alias("shingles"),
    )
    by_shingle = shingle_lists.select(
        "node", "length", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.min("length").alias("length"),
        count("*").alias("uses"),
    )
    unshared_counts = (
        shingle_stats.filter("node = last")
        .groupBy("node", "length")
        .agg(F.sum("uses").alias("private"))
    )
    shared_count = col("length") - col("private")
    return unshared_counts.filter(
        shared_count < floor(col("length") * method.threshold)
    ).select("node")


def _assign_groups(
    rows: DataFrame, components: DataFrame, identifier: str
) -> DataFrame:
    """Join each component's representative row and size back to its distinct texts and their exact duplicates."""
    sort_key = struct(isnull("row_key.id").alias("is_null"), "row_key.id", "row")
    distinct_texts = rows.groupBy("node").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    distinct_texts = materialize(with_roots(distinct_texts, components))
    groups = distinct_texts.groupBy("root").agg(
        F.min("first").alias("keeper"),
        F.sum("rows").alias("group_size"),
        count("*").alias("members"),
    )
    node_groups = join_groups(
        distinct_texts, groups.filter("group_size > 1"), "root", "inner"
    )
    return join_groups(
        rows,
        node_groups.selectExpr("node", "keeper", "group_size", "rows AS members"),
        "node",
    ).select(
        col("row_key.id").alias(identifier),
        coalesce("keeper.id", "row_key.id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        expr("coalesce(keeper.row = row, true) AS kept"),
        "row_key",
    )


def _unpack_shingles(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return data.view(np.uint64), offsets // _SHINGLE_BYTES


def _unpack_sequences(packed: pa.Array) -> list[np.ndarray]:
    shingles, offsets = _unpack_shingles(packed)
    return [shingles[start:stop] for start, stop in zip(offsets, offsets[1:])]
