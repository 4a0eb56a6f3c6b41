"""Near-duplicate detection for embeddings, using collision counts over sorted random projections.

The candidate search shuffles only ids and sketches (see :mod:`wattfold.llm.collisions`). Full vectors
are fetched only for pairs that meet the collision threshold, and are verified exactly in a single
step regardless of table size.

A window contains a fixed fraction of all vectors, so counting over the whole table would be quadratic.
The table is therefore partitioned by the signs of additional projections into cells (LSH buckets),
which Spark distributes. The partitioning is repeated enough times for a near-duplicate pair to share
at least one cell with high probability.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.llm.collisions import (
    NUM_PROJECTIONS,
    SearchParams,
    calibrate_search,
    meets_collision_threshold,
)
from wattfold.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    group_by_digest,
    label_components,
    summarize_links,
)
from wattfold.llm.scratch import ScratchTables
from wattfold.llm.workers import prepare_workers, repartition_by_keys
from wattfold.operators.joins import join_skewed
from wattfold.operators.ordering import with_row_number
from wattfold.operators.sizing import fits_broadcast

# Each partitioning shuffles the sketches once, so limiting the number per job bounds disk usage.
PARTITIONINGS_PER_JOB = 8
# Partitionings searched in a preliminary pass, used only to co-locate likely matches.
ORDERING_PARTITIONINGS = 3
# A node, its label, and the label of a node with which it meets the collision threshold.
PARTNER_SCHEMA = "node long, label long, partner long"


def embedding_near_duplicates(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.95,
    recall: float = 0.9999,
    cell_rows: int = 1024,
    seed: int = 0
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (minimum id in the connected component) and ``kept`` (true for exactly one row per
    component). A pair at the threshold is found with probability at least ``recall``, closer pairs with
    higher probability, and exact duplicates always. Pairs below the threshold are never linked.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors are not truncated, and those of different dimensions do not link. Duplicate rows link to each
    other. ``component_id`` is null only if every id in the component is null. Extra columns are ignored,
    and empty input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    prepare_workers(vectors.sparkSession)
    scratch = ScratchTables(vectors.sparkSession)
    vector = F.col("embedding")
    digest = F.when(
        _is_finite_nonzero(vector),
        F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)),
    )
    indexed_vectors = vectors.select(
        "vec_id",
        vector,
        digest.alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed_vectors = scratch.store(indexed_vectors)
    rows = scratch.store(indexed_vectors.drop("embedding"))
    digest_groups = scratch.store(group_by_digest(rows, "vec_id"))
    params = calibrate_search(
        digest_groups.count(), min_cosine, recall, cell_rows, seed
    )

    @F.arrow_udf("sketch binary, cells array<long>")
    def project(embeddings: pa.Array) -> pa.Array:
        return _project(embeddings, params)

    node_vectors = indexed_vectors.dropna(subset="digest").select(
        F.col("row").alias("node"), vector
    )
    projected = node_vectors.select("node", project(vector).alias("projected")).select(
        "node", "projected.*"
    )
    sketches = scratch.store(projected.join(digest_groups, "node", "semi"))
    candidates = _find_candidates(sketches, params, cell_rows, scratch)

    candidate_vectors = candidates.join(
        digest_groups.select("node", "copies"), "node"
    ).join(node_vectors, "node")
    blocks = candidate_vectors.withColumns(
        {"low": F.least("label", "partner"), "high": F.greatest("label", "partner")}
    )
    blocks = repartition_by_keys(blocks, "low", "high").groupBy("low", "high")
    links = scratch.store(
        blocks.applyInArrow(
            lambda block: _verify_candidates(block, min_cosine), LINK_SUMMARY_SCHEMA
        )
    )
    scratch.release(indexed_vectors, sketches, candidates)
    return label_components(rows, "vec_id", digest_groups, links).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _find_candidates(
    sketches: DataFrame, params: SearchParams, cell_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Label nodes in groups of ``cell_rows`` and return the groups that contain each node's candidates.

    Each candidate pair maps to one pair of groups, no matter how many partitionings find it, so
    individual pairs are never materialized.
    """
    exploded_cells = F.posexplode("cells").alias("cutting", "cell")
    # Split oversized cells into tiles so that each pair of tiles is compared in its own task.
    cell_sizes = sketches.select(exploded_cells).groupBy("cutting", "cell").count()
    oversized_cells = cell_sizes.select(
        "cutting", "cell", F.ceil(F.col("count") / (1.5 * cell_rows)).alias("tiles")
    )
    oversized_cells, num_tiles = scratch.store(
        oversized_cells.where(F.col("tiles") > 1)
    ), F.coalesce("tiles", F.lit(1))

    def find_partners(
        labelled: DataFrame, start: int, num_partitionings: int, ordering_pass: bool
    ) -> DataFrame:
        assignments = labelled.select("node", "label", "sketch", exploded_cells)
        assignments = assignments.where(
            F.col("cutting").between(start, start + num_partitionings - 1)
        )
        assignments = join_skewed(
            assignments,
            oversized_cells,
            ["cutting", "cell"],
            "left",
            small=fits_broadcast(oversized_cells),
        )
        other_tile = (
            F.col("tile")
            if ordering_pass
            else F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )
        assignments = assignments.withColumn(
            "tile", F.pmod(F.xxhash64("node"), num_tiles)
        ).withColumn("other", other_tile)
        block_key = F.xxhash64(
            "cutting", "cell", F.least("tile", "other"), F.greatest("tile", "other")
        ).alias("block")
        blocks = assignments.select(
            "cell",
            block_key,
            "node",
            "label",
            "sketch",
            (F.col("tile") - F.col("other")).alias("side"),
        )
        blocks = repartition_by_keys(blocks, "block").groupBy("block", "cell")
        return blocks.applyInArrow(
            lambda block: _find_partner_labels(block, params, ordering_pass),
            PARTNER_SCHEMA,
        )

    neighbours = find_partners(
        sketches.withColumn("label", F.col("node")),
        0,
        ORDERING_PARTITIONINGS,
        ordering_pass=True,
    )
    anchors = neighbours.select("node", "partner").union(
        sketches.select("node", "node")
    )
    anchors = scratch.store(
        anchors.groupBy("node").agg(F.min("partner").alias("anchor"))
    )
    ordered_nodes = with_row_number(anchors, [], ["anchor", "node"], "position")
    labels = scratch.store(
        ordered_nodes.select(
            "node", F.ceil(F.col("position") / cell_rows).alias("label")
        )
    )
    job_results = [
        scratch.store(
            find_partners(
                sketches.join(labels, "node"),
                start,
                PARTITIONINGS_PER_JOB,
                ordering_pass=False,
            )
        )
        for start in range(0, params.cuttings, PARTITIONINGS_PER_JOB)
    ]
    candidates = scratch.store(reduce(DataFrame.union, job_results).distinct())
    scratch.release(oversized_cells, anchors, labels, *job_results)
    return candidates


def _project(embeddings: pa.ListArray, params: SearchParams) -> pa.StructArray:
    dims = embeddings.value_lengths().to_numpy()
    sketches = np.empty((len(dims), NUM_PROJECTIONS), np.uint8)
    cells = np.empty((len(dims), params.cuttings), int)
    for dim in np.unique(dims).tolist():
        unit_vectors = _normalize_embeddings(embeddings.filter(dims == dim))
        sketches[dims == dim], cells[dims == dim] = params.sketches(
            unit_vectors
        ), params.cells(unit_vectors)
    cell_lists = pa.ListArray.from_arrays(
        np.arange(len(cells) + 1) * params.cuttings, cells.ravel()
    )
    return pa.StructArray.from_arrays(
        [pa.array(map(bytes, sketches), pa.binary()), cell_lists], ["sketch", "cells"]
    )


def _find_partner_labels(
    block: pa.Table, params: SearchParams, min_label_only: bool
) -> pa.Table:
    """Return each node's candidate labels, or only the minimum, within a tile or between two tiles of a cell."""
    block = block.sort_by("label")
    nodes, labels, side = (block[name].to_numpy() for name in ("node", "label", "side"))
    sketches = np.frombuffer(b"".join(block["sketch"].to_numpy()), np.uint8).reshape(
        -1, NUM_PROJECTIONS
    )
    queries = np.flatnonzero(side <= 0)
    targets = np.flatnonzero(side >= 0)
    candidate_bitmaps = meets_collision_threshold(
        sketches[queries], sketches[targets], params.window, params.min_collisions
    )
    if side[0] == 0:
        candidate_bitmaps[queries, queries >> 3] ^= (1 << (queries & 7)).astype(
            np.uint8
        )
    # Few queries have any candidates, so unpack only their bitmaps.
    has_candidate = candidate_bitmaps.any(axis=1)
    pair_mask = np.unpackbits(
        candidate_bitmaps[has_candidate], axis=1, count=len(targets), bitorder="little"
    ).view(bool)
    if not pair_mask.size:
        rows, partners = queries[:0], labels[:0]
    elif min_label_only:
        rows = queries[has_candidate]
        partners = labels[targets[pair_mask.argmax(axis=1)]]
    else:
        directions = [(queries[has_candidate], labels[targets], pair_mask)]
        if side.any():
            directions.append((targets, labels[queries[has_candidate]], pair_mask.T))
        rows, partners = np.hstack(
            [_get_row_label_pairs(*direction) for direction in directions]
        )
    return pa.table({"node": nodes[rows], "label": labels[rows], "partner": partners})


def _get_row_label_pairs(
    rows: np.ndarray, sorted_labels: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Return the distinct (row, column label) pairs set in ``pair_mask``, as a 2 x N array."""
    unique_labels, starts = np.unique(sorted_labels, return_index=True)
    row_indices, label_indices = np.logical_or.reduceat(
        pair_mask, starts, axis=1
    ).nonzero()
    return np.array([rows[row_indices], unique_labels[label_indices]])


def _verify_candidates(block: pa.Table, min_cosine: float) -> pa.Table:
    """Check exact cosine similarity within one group or between two, and summarize the resulting links."""
    side = block["label"].to_numpy() - block["partner"].to_numpy()
    unit_vectors = _normalize_embeddings(block["embedding"].combine_chunks())
    queries = np.flatnonzero(side <= 0)
    targets = np.flatnonzero(side >= 0)
    is_similar = unit_vectors[queries] @ unit_vectors[targets].T >= min_cosine
    left, right = np.nonzero(is_similar if side.any() else np.triu(is_similar, 1))
    return summarize_links(
        block["node"].to_numpy(),
        block["copies"].to_numpy(),
        queries[left],
        targets[right],
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    return F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale first so that squaring very large or small elements does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
