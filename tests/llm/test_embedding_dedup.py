"""Test collision-counting deduplication against brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpora import brute_force_components, with_conflicting_columns
from wattfold.llm.collisions import calibrate_search, meets_collision_threshold
from wattfold.llm.embedding_dedup import embedding_near_duplicates
from wattfold.llm.queries import embedding_near_dedup


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_near_duplicates(matrix):
    is_similar = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    components = brute_force_components(
        range(len(matrix)), lambda a, b: is_similar[a, b]
    )
    return [
        (n, n_links, component_id, n == component_id)
        for n, (n_links, component_id) in enumerate(components)
    ]


@pytest.mark.parametrize("targets", [0, 1, 64, 255, 256])
@pytest.mark.parametrize(("projections", "window"), [(12, 40), (1, 2), (48, 200)])
def test_collision_threshold_matches_brute_force_count(targets, projections, window):
    queries, candidates = np.split(
        np.random.default_rng(1).integers(256, size=(40 + targets, projections)), [40]
    )
    counts = (abs(queries[:, None] - candidates) <= window).sum(axis=2)
    for threshold in range(1, projections + 1):
        bits = meets_collision_threshold(
            queries.astype(np.uint8), candidates.astype(np.uint8), window, threshold
        )
        assert np.array_equal(
            np.unpackbits(bits, axis=1, bitorder="little").nonzero(),
            np.nonzero(counts >= threshold),
        )


def test_collision_threshold_has_few_false_positives():
    search = calibrate_search(10**9, 0.95, 0.9999, 1024, 0)
    queries, targets = np.split(
        search.sketches(
            normalize_rows(np.random.default_rng(1).normal(size=(2000, 64)))
        ),
        2,
    )
    assert (
        np.bitwise_count(
            meets_collision_threshold(
                queries, targets, search.window, search.min_collisions
            )
        ).sum()
        < 10
    )


def test_counts_each_link_once_with_skewed_cells_and_many_partitionings(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(150, 24))
    dense_cluster = centers[0] + 0.15 * rng.normal(size=(120, 24))
    matrix = np.vstack(
        [
            centers,
            dense_cluster,
            centers[:60] + 0.25 * rng.normal(size=(60, 24)),
            [centers[1]] * 30,
        ]
    )
    result = embedding_near_duplicates(
        table(spark, list(enumerate(matrix.tolist()))), cell_rows=48, recall=0.999999
    )
    assert sorted(map(tuple, result.collect())) == brute_force_near_duplicates(matrix)


def test_meets_recall_just_above_threshold_and_links_no_pairs_below_it(spark):
    rng, n_pairs = np.random.default_rng(2), 1000
    base = normalize_rows(rng.normal(size=(2 * n_pairs, 48)))
    noise = rng.normal(size=(2 * n_pairs, 48))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.repeat([0.950001, 0.949999], n_pairs)[:, None]
    matrix = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    result = embedding_near_duplicates(
        table(spark, list(enumerate(matrix.tolist()))), recall=0.95, cell_rows=256
    )
    link_counts = [row.n_links for row in result.orderBy("vec_id").collect()]
    assert (
        sum(link_counts[:n_pairs]) >= 0.94 * n_pairs
        and sum(link_counts[n_pairs : 2 * n_pairs]) == 0
    )


def test_cost_per_vector_grows_slowly_with_dataset_size():
    small, large = (
        calibrate_search(count, 0.95, 0.9999, 1024, 0) for count in (10**5, 10**9)
    )
    assert (
        large.cuttings < 6 * small.cuttings
        and large.min_collisions == small.min_collisions
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
    ]
    rows += [(None, [2.0, 2.0]), (30, [1.0, -1.0]), (30, [1.0, -1.0])]
    result = embedding_near_duplicates(
        with_conflicting_columns(table(spark, rows), "row", "digest", "cells", "kept")
    )
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 22]]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (30, 1, 30, True),
        (30, 1, 30, False),
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert embedding_near_duplicates(table(spark, [])).isEmpty()


def test_query_matches_brute_force_on_injected_near_duplicates(spark, sample, tmp_path):
    base = np.array(
        [
            row.embedding
            for row in spark.read.parquet(f"{sample}/embeddings.parquet").collect()
        ]
    )
    matrix = np.vstack(
        [
            base,
            normalize_rows(base)
            + 0.32 * normalize_rows(np.random.default_rng(3).normal(size=base.shape)),
        ]
    )
    table(spark, list(enumerate(matrix.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = brute_force_near_duplicates(matrix)
    assert (
        sorted(map(tuple, embedding_near_dedup(spark, str(tmp_path)).collect()))
        == expected
    )
    assert 100 < sum(not kept for *_, kept in expected) < len(base)
