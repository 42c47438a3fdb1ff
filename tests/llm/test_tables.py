import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from spatewatch.llm import batches
from spatewatch.llm.batches import ArrowLruCache, Pieces, iter_slices
from spatewatch.llm.columns import row_key
from spatewatch.llm.components import connected_components
from spatewatch.llm.tables import join_groups, repeat_rows
from tests.llm.support import (
    get_physical_plan,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def test_slicing_does_not_split_or_drop_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["", "a" * 35, "b", "", "c" * 9, "d" * 9, ""]
    slices = [text_slice.to_pylist() for text_slice in iter_slices(pa.array(texts))]
    assert len(slices) > 2 and sum(slices, []) == texts


def test_words_split_on_ascii_whitespace_only():
    words = Pieces.words(
        pa.array(["skipped", " a\tb\x0b\x0ca\xa0b\x1c ", "", " \n", "a"])[1:]
    )
    assert words.counts.tolist() == [3, 0, 0, 1]
    assert words.distinct.take(words.codes).to_pylist() == ["a", "b", "a\xa0b\x1c", "a"]


def test_cache_evicts_least_recently_used_and_returns_correct_values():
    cache_misses = []
    cache = ArrowLruCache(
        lambda words: cache_misses.extend(words)
        or pa.array([word.upper() for word in words], pa.string()),
        35,
    )
    for words in (["a", "b"], ["c", "a"], [], ["d"], ["b", "a"], ["x" * 100, "a"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]
    assert cache_misses == [*"abcdb", "x" * 100]


def test_join_spreads_skewed_key_across_partitions_without_losing_rows(
    spark, as_if_large
):
    skewed_df = spark.range(0, 600, numPartitions=12).withColumn(
        "key", expr("if(id % 2 = 0, 0, id)")
    )
    joined_df = join_groups(
        skewed_df,
        skewed_df.groupBy("key").agg(count("*").alias("members")).filter("key < 500"),
        "key",
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.members for row in rows) == {300: 300, 1: 250, None: 50}
    assert len({row.task for row in rows if row.key == 0}) > 1
    assert "SortMergeJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("way", ["configure", "as_if_large"])
def test_repeat_rows_sums_copy_counts_of_duplicate_rows(spark, request, way):
    request.getfixturevalue(way)
    copy_counts = [
        (1, "a", 2),
        (1, "a", 1),
        (1, "b", 0),
        (None, None, 1),
        (None, None, 0),
        (None, "", 3),
        (2, "a", 1),
    ]
    copy_counts_df = spark.createDataFrame(
        copy_counts, "doc_id long, text string, copies int"
    )
    docs_df = with_conflicting_columns(copy_counts_df.drop("copies"))
    key = row_key("doc_id", "text")
    repeated_df = repeat_rows(
        docs_df, key, copy_counts_df.select(key.alias("row_key"), "copies")
    )
    assert repeated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in repeated_df.collect()) == {
        (1, "a"): 3,
        (None, None): 1,
        (None, ""): 3,
        (2, "a"): 1,
    }


@pytest.mark.parametrize("way", ["configure", "as_if_large"])
def test_connected_components_handles_chains_stars_and_self_loops(spark, request, way):
    request.getfixturevalue(way)
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(150, 250)),
        (7, 7),
        (399, 399),
    ]
    edges += [(rng.randrange(260, 390), rng.randrange(260, 390)) for _ in range(80)]
    actual = collect_by_key(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        "node",
        "root",
    )
    assert actual == {
        node: root
        for node, root in enumerate(find_connected_components(400, edges))
        if node != root
    }
