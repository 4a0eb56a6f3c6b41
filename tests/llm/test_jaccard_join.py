"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    brute_force_components,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
)
from wattfold.llm import incidence
from wattfold.llm.incidence import Tile, count_shared_shingles
from wattfold.llm.jaccard_join import _JaccardJoin, drop_near_duplicates, jaccard_join


def shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard_join(texts, width=5, min_percent=80):
    sets = [shingles(text, width) for text in texts]

    def is_similar(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= min_percent * len(
            sets[a] | sets[b]
        )

    components = brute_force_components(range(len(texts)), is_similar)
    return [
        (n, len(sets[n]), component_id, n == component_id, n_links)
        for n, (n_links, component_id) in enumerate(components)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "changed", "two more"])
    return " ".join(words)


@pytest.fixture(scope="module")
def tangle():
    """Return texts and expected rows for exact duplicates, clustered and chained near-duplicates, and partial overlaps."""
    rng = random.Random(1)
    shared_passage = generate_prose(0, 100)
    chain = [generate_prose(1, 90)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    texts = [
        *chain,
        *[generate_prose(2)] * 40,
        *(
            apply_random_edits(generate_prose(3, 100), rng, rng.randint(1, 3))
            for _ in range(120)
        ),
        *(
            f"{shared_passage} {generate_prose(seed, rng.choice([4, 11, 14, 60]))}"
            for seed in range(10, 70)
        ),
        *(generate_prose(seed) for seed in range(100, 120)),
        *EDGE_CASE_TEXTS * 2,
        *("WORD", "Word word", "àé İ ΣΑΣ é ﬁ 漢字", "a " * 5, "A " * 500),
    ]
    rng.shuffle(texts)
    return texts, brute_force_jaccard_join(texts)


@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_with_small_blocks_and_tiles(spark, tangle, count_links):
    texts, expected = tangle
    result = jaccard_join(
        make_documents(spark, texts),
        count_links=count_links,
        block_bytes=30_000,
        tile_rows=16,
    )
    assert sorted(map(tuple, result.collect())) == [
        row[: 4 + count_links] for row in expected
    ]


def test_prunes_candidate_tile_pairs_for_pages_sharing_a_template(spark, monkeypatch):
    def record_tile_pairs(*args):
        pair_counts.append(
            original_meetings(*args).select("tile", "other_tile").distinct().count()
            // 2
        )
        return original_meetings(*args)

    pair_counts = []
    original_meetings = _JaccardJoin.meetings
    monkeypatch.setattr(_JaccardJoin, "meetings", record_tile_pairs)
    # Each page takes 85 of its 100 shingles from one of two templates. The first template is also a standalone page.
    texts = [
        generate_prose(0, 89),
        *(
            f"{generate_prose(n % 2, 89)} {n} {generate_prose(n + 2, 14)}"
            for n in range(120)
        ),
    ]
    result = jaccard_join(make_documents(spark, texts), tile_rows=4)
    assert sorted(map(tuple, result.collect())) == brute_force_jaccard_join(texts)
    assert result.where("NOT kept").count() == 60 and 15 <= sum(pair_counts) <= 20


def test_supports_custom_shingle_size_and_threshold(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(0, 9))) for _ in range(150)]
    result = jaccard_join(
        make_documents(spark, texts), shingle_words=2, min_percent=50, tile_rows=32
    )
    assert sorted(map(tuple, result.collect())) == brute_force_jaccard_join(
        texts, 2, 50
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    texts = [
        make_text("a", 100_000),
        make_text("a", 80_000),
        make_text("b", 100_000),
        make_text("b", 79_999),
    ]
    rows = jaccard_join(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.component_id, row.n_links) for row in rows] == [
        (0, 1),
        (0, 1),
        (2, 0),
        (3, 0),
    ]


def test_sparse_and_dense_steps_sum_to_full_matrix_product(monkeypatch):
    monkeypatch.setattr(incidence, "SPARSE_PRODUCTS_PER_STEP", 50)
    monkeypatch.setattr(incidence, "DENSE_COLUMNS_PER_STEP", 7)
    matrix = np.random.default_rng(1).random((130, 400)) < np.geomspace(0.005, 0.9, 400)
    left, right = (
        Tile(*[part.sum(axis=1)] * 5, np.nonzero(part)[1])
        for part in (matrix[:60], matrix[60:])
    )
    assert (
        count_shared_shingles(left, right) == matrix[:60].astype(int) @ matrix[60:].T
    ).all()


def test_keeps_one_row_per_component_with_edge_case_ids_and_conflicting_columns(spark):
    first = generate_prose(1)
    second = generate_prose(2)
    third = generate_prose(3)
    rows = [
        (7, first),
        (7, first),
        (None, first + " more"),
        (9, first),
        (7, second),
        (None, third),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "identity", "row", "kept", "digest"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(7, first), (7, second), (None, third), (3, None), (4, "")]
    assert sorted(
        (tuple(row)[:2] for row in deduplicated.collect()), key=str
    ) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()
