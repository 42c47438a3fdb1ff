import numpy as np
import pyarrow as pa
import pytest

from spatewatch.llm import cover_tree, queries, statements
from spatewatch.llm.cover_tree import CoverTree, find_similar_pairs
from spatewatch.llm.vector_duplicates import (
    CosineSearchConfig,
    near_duplicate_vectors,
    find_similar_vector_pairs,
)
from tests.llm.support import (
    find_connected_components,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_by_key


def generate_clustered_vectors(seed, size, dimensions, spread, clusters=12):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(clusters, dimensions))[rng.integers(clusters, size=size)]
    points += rng.normal(size=points.shape) * spread * rng.random((size, 1))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def list_similar_pairs(left, right, threshold):
    pairs = [
        pair
        for left_indices, right_indices, _ in find_similar_pairs(left, right, threshold)
        for pair in zip(left_indices, right_indices)
    ]
    return sorted((min(pair), max(pair)) if left is right else pair for pair in pairs)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(0, 500, 3, 0.3))
    for depth, (level, child_level) in enumerate(zip(tree.levels, tree.levels[1:])):
        centres = tree.points[level.centres]
        radius = 2 / 2**depth
        assert np.array_equal(
            child_level.centres[level.child_bounds[:-1]], level.centres
        )
        assert level.radii.max() <= radius + 1e-9
        if depth:
            parents = np.repeat(
                np.arange(len(child_bounds := tree.levels[depth - 1].child_bounds) - 1),
                np.diff(child_bounds),
            )
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (
                distances[np.triu(parents[:, None] == parents, 1)] > radius - 1e-9
            ).all()
    assert sorted(tree.levels[-1].centres) == list(range(500))


@pytest.mark.parametrize(
    ("dimensions", "spread"),
    [(1, 1), (2, 0.5), (8, 0.4), (64, 0.5), (64, 1e-9), (64, 50)],
)
@pytest.mark.parametrize("threshold", [0.2, 0.93, 0.9999])
def test_tree_traversal_matches_brute_force_search(dimensions, spread, threshold):
    points = generate_clustered_vectors(1, 400, dimensions, spread)
    is_similar = points @ points.T >= threshold
    tree = CoverTree(points)
    assert list_similar_pairs(tree, tree, threshold) == sorted(
        zip(*np.nonzero(np.triu(is_similar, 1)))
    )
    for split in (1, 150):
        expected = sorted(zip(*np.nonzero(is_similar[:split, split:])))
        assert (
            list_similar_pairs(
                CoverTree(points[:split]), CoverTree(points[split:]), threshold
            )
            == expected
        )


def test_radius_pruning_skips_most_comparisons_on_clustered_data(monkeypatch):
    tree = CoverTree(generate_clustered_vectors(2, 6000, 32, 0.15, clusters=300))
    comparison_counts = []
    original_check = cover_tree.may_hold_pairs

    def count_comparisons(cosines, *args):
        comparison_counts.append(cosines.size)
        return original_check(cosines, *args)

    monkeypatch.setattr(cover_tree, "may_hold_pairs", count_comparisons)
    assert (
        list_similar_pairs(tree, tree, 0.99) and sum(comparison_counts) < 0.2 * 6000**2
    )


@pytest.mark.parametrize("way", ["configure", "as_if_large"])
def test_partitioned_search_with_exact_duplicates_matches_brute_force(
    spark, request, way
):
    request.getfixturevalue(way)
    points = np.vstack(
        [
            generate_clustered_vectors(3, 200, 6, 0.6),
            generate_clustered_vectors(4, 100, 6, 0.05, clusters=1),
        ]
    )
    points = np.vstack([points, points[[0] * 40 + [250] * 3]])
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    )
    vectors_df = with_conflicting_columns(vectors_df)
    config = CosineSearchConfig(block_vectors=25, most_cells=8)
    is_similar = points @ points.T >= 0.93
    components = find_connected_components(len(points), zip(*np.nonzero(is_similar)))

    actual = collect_by_key(
        near_duplicate_vectors(vectors_df, config, label=None), "vec_id"
    )
    assert [actual[vec_id]["n_links"] for vec_id in range(len(points))] == (
        is_similar.sum(axis=1) - 1
    ).tolist()
    assert [
        actual[vec_id]["component_id"] for vec_id in range(len(points))
    ] == components
    pairs = find_similar_vector_pairs(vectors_df, config, label=None).collect()
    assert sorted(pair[:2] for pair in pairs) == sorted(
        zip(*np.nonzero(np.triu(is_similar[:300, :300], 1)))
    )


def test_duplicate_embeddings_query_matches_reference_sql(spark, corpus):
    result_df = queries.duplicate_embeddings(spark, corpus)
    assert_tables_equal(
        result_df.toArrow(), run_reference_sql(statements.DUPLICATE_EMBEDDINGS, corpus)
    )
