"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, ``A @ A.T`` holds all pairwise overlaps. Two sets with
similarity t overlap by at least t times the size of either set, which allows three filters:

- Singleton filter: shingles unique to one document contribute to no overlap, and rows with too few
  remaining shingles are dropped.
- Prefix filter: with shingles sorted rarest first, similar sets intersect within a prefix of (1 - t)
  times their size. Rows are split into tiles, and two tiles are multiplied only for rows whose
  prefixes intersect. Common lines and passages sort last, so they generate no tile pairs.
- Positional filter: the overlap of two sets cannot exceed what remains of either from their first
  common shingle onward. This gives each shingle a maximum match size, its reach. Tiles are paired
  only if both satisfy this bound, so pages that share little more than a template are never paired,
  no matter how many there are.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattfold.llm.arrays import factorize, pack, concat_ranges, sum_by_group, unpack
from wattfold.llm.blocks import BLOCK_BYTES, Block, Blocks
from wattfold.llm.incidence import (
    Tile,
    count_shared_shingles,
    build_shingle_matrix,
    find_equal_ranges,
)
from wattfold.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    group_by_digest,
    label_components,
    summarize_links,
    with_roots,
)
from wattfold.llm.packets import PACKET_SCHEMA, Route, receive, receive_responses
from wattfold.llm.scratch import ScratchTables
from wattfold.llm.text import text_digest
from wattfold.llm.workers import repartition_by_keys
from wattfold.operators.ordering import with_prefix_sums

ROW_FIELDS = pa.schema(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)
FACTOR_FIELDS = pa.schema({"low": pa.int64(), "high": pa.int64(), "rows": pa.binary()})
# Fixed weight added to each row's shingle count, so that tiles are bounded in both entries and rows.
ROW_WEIGHT = 512
# Sentinel ``other_tile`` value that sorts a tile's own rows before its candidate tile pairs.
OWN_ROWS_MARKER = -1


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    carry: tuple[str, ...] = (),
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = 1024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row: ``doc_id``, the passthrough columns in ``carry``, ``n_shingles``,
    ``component_id`` (minimum id in the connected component), ``kept`` (true for exactly one row per
    component, which has that id) and, with ``count_links``, ``n_links`` (number of other rows linked
    directly). Counting links takes quadratic time within a cluster of near-duplicates. Disabling it
    skips tiles already known to be connected and produces the same components.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    produces one shingle, and long texts are not truncated. Null and blank texts are never linked. Rows
    are compared by text only, so duplicate rows link to each other. ``component_id`` is null only if
    every id in the component is null. Extra columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    scratch = ScratchTables(docs.sparkSession)
    input_docs = docs.select(
        "doc_id", F.struct("doc_id", *carry).alias("carried"), "text"
    )
    blocks = Blocks(input_docs, scratch, block_bytes)
    join = _JaccardJoin(
        shingle_words, min_percent, tile_rows, blocks.outward, blocks.homeward
    )

    requests = blocks.outward.deliver(blocks.ask(join.ask_rarity))
    responses = blocks.homeward.deliver(
        requests.groupBy("address").applyInArrow(
            lambda packets: join.answer_rarity(packets), PACKET_SCHEMA
        )
    )
    schema = StructType(
        [*input_docs.drop("text").schema, *from_arrow_schema(ROW_FIELDS)]
    )
    rows = blocks.meet(responses, join.reduce_rows, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    rows = scratch.store(rows)
    scratch.release(blocks.table)

    digest_groups = scratch.store(
        group_by_digest(rows, "doc_id", "n_shingles", "anchor")
    )
    links = join.multiply(
        rows,
        digest_groups.withColumn("root", F.col("node")),
        first_tiles_only=not count_links,
    )
    if not count_links:
        links = links.union(
            join.multiply(
                rows,
                scratch.store(with_roots(digest_groups, links)),
                first_tiles_only=False,
            )
        )
    labelled = label_components(
        rows.select("doc_id", "carried", "n_shingles", "digest", "row"),
        "doc_id",
        digest_groups,
        links,
    )
    return labelled.select(
        "carried.*", "n_shingles", "component_id", "kept", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per component and preserving all columns.

    Rows are keyed by both id and text, so distinct texts are not lost when ids are null or duplicated.
    """
    row_key = text_digest(
        F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )
    keyed_docs = docs.select("doc_id", "text", row_key.alias("identity"))
    components = jaccard_join(
        keyed_docs,
        shingle_words=shingle_words,
        min_percent=min_percent,
        count_links=False,
        carry=("identity",),
    )
    # Duplicates are combined map-side before the shuffle, which the join then reuses.
    distinct_docs = docs.select(
        row_key.alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return distinct_docs.join(
        components.where("kept").select("identity").distinct(), "identity"
    ).select("row.*")


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    min_percent: int
    tile_rows: int
    outward: Route
    homeward: Route

    def ask_rarity(self, block: Block) -> pa.Table:
        # The low 32 bits of a hash select the bucket and the high 32 bits are sent. Collisions
        # overestimate document frequency, but consistently across blocks, so no links are lost.
        shingles, _, columns = build_shingle_matrix(block, self.shingle_words)
        return self.outward.send(
            block.number, self._buckets(shingles), shingles >> 32, np.bincount(columns)
        )

    def answer_rarity(self, packets: pa.Table) -> pa.Table:
        """Send each block ceil(log2(document frequency)) for its shingles; 0 means a single document."""
        block_ids, keys, counts = receive(packets)
        key_indices = factorize(keys)[1]
        log_freqs = np.ceil(np.log2(sum_by_group(key_indices, counts))).astype(np.int64)
        return self.homeward.send(
            packets["address"][0].as_py(), block_ids, log_freqs[key_indices]
        )

    def reduce_rows(self, block: Block, packets: pa.Table) -> pa.Table:
        """Return each document's set size and, if it has enough shared shingles to link, its sparse row."""
        shingles, rows, columns = build_shingle_matrix(block, self.shingle_words)
        log_freqs = receive_responses(packets, self._buckets(shingles), 1)[0][columns]
        sizes = np.bincount(rows, minlength=len(block.docs))
        min_overlaps = (sizes * self.min_percent + 99) // 100
        prefix_lengths = (
            np.bincount(rows[log_freqs > 0], minlength=len(block.docs))
            - min_overlaps
            + 1
        )
        ends = np.cumsum(sizes)
        digests, anchors, shingle_lists = ([None] * len(block.docs) for _ in range(3))
        for doc in np.flatnonzero((sizes > 0) & (prefix_lengths > 0)):
            entries = slice(ends[doc] - sizes[doc], ends[doc])
            doc_shingles = shingles[columns[entries]]
            doc_log_freqs = log_freqs[entries]
            order = np.argsort(doc_log_freqs, kind="stable")[
                np.count_nonzero(doc_log_freqs == 0) :
            ]
            digests[doc], shingle_lists[doc] = (
                xxhash.xxh3_128_digest(doc_shingles),
                doc_shingles[order],
            )
            # Near-duplicates usually share their smallest median-frequency shingle, so sorting by it co-locates them.
            anchors[doc] = doc_shingles[
                doc_log_freqs == doc_log_freqs[order[len(order) // 2]]
            ][0]
        schema = pa.schema([*block.docs.schema, *ROW_FIELDS])
        return pa.table(
            [
                *block.docs.columns,
                sizes,
                digests,
                anchors,
                prefix_lengths,
                shingle_lists,
            ],
            schema,
        )

    def multiply(
        self, rows: DataFrame, digest_groups: DataFrame, *, first_tiles_only: bool
    ) -> DataFrame:
        """Find links between digest groups, skipping product blocks whose rows all share a ``root``.

        ``first_tiles_only`` pairs each tile with only the first tile of each prefix shingle. This runs
        in linear time and connects most of a large cluster of near-duplicates.
        """
        scratch = ScratchTables(rows.sparkSession)
        sort_keys = ["anchor", "root", "n_shingles", "node"]
        ordered_nodes = with_prefix_sums(
            digest_groups.select(*sort_keys, "copies"),
            [],
            sort_keys,
            before=F.col("n_shingles") + ROW_WEIGHT,
        )
        tiled_nodes = ordered_nodes.withColumn(
            "tile", F.floor(F.col("before") / (self.tile_rows * ROW_WEIGHT))
        )
        sparse_rows = rows.where(F.col("digest").isNotNull()).select(
            F.col("row").alias("node"), "prefix", "shingles"
        )
        tiles = scratch.store(tiled_nodes.join(sparse_rows, "node"))

        prefix_index = scratch.store(self._holders(tiles))
        member = F.struct(
            "node", "copies", "n_shingles", "prefix", "root", "shingles"
        ).alias("member")
        members = tiles.select(
            "tile", F.lit(OWN_ROWS_MARKER).cast("long").alias("other_tile"), member
        )
        inputs = members.unionByName(
            self.meetings(prefix_index, first_tiles_only), allowMissingColumns=True
        )
        inputs = repartition_by_keys(inputs, "tile").sortWithinPartitions(
            "tile", "other_tile"
        )
        factors = repartition_by_keys(
            inputs.mapInArrow(_build_factors, from_arrow_schema(FACTOR_FIELDS)),
            "low",
            "high",
        )
        links = scratch.store(
            factors.groupBy("low", "high").applyInArrow(
                lambda pair: self._links(pair), LINK_SUMMARY_SCHEMA
            )
        )
        scratch.release(tiles, prefix_index)
        return links

    def _holders(self, tiles: DataFrame) -> DataFrame:
        """Build an inverted index from prefix shingles to tiles, with size bounds on the matching rows.

        A row can be the smaller set of a link (the leader) only if its reach is at least its own size.
        ``family`` is the rows' common root, or a value unique to the tile if their roots differ.
        """
        prefix_entries = F.posexplode(
            F.slice("shingles", 1, F.col("prefix").cast("int"))
        ).alias("place", "shingle")
        size = F.col("n_shingles")
        remaining = (F.col("listed") - F.col("place")).cast("long")
        max_match_size = (
            F.floor(remaining * (100 + self.min_percent) / self.min_percent) - size
        )
        return (
            tiles.withColumn("listed", F.size("shingles"))
            .select("tile", "root", "n_shingles", "listed", prefix_entries)
            .groupBy("shingle", "tile")
            .agg(
                F.min(size).alias("smallest"),
                F.max(F.least(size, max_match_size)).alias("largest_leader"),
                F.min(F.when(max_match_size >= size, size)).alias("lead_size"),
                F.max(F.when(max_match_size >= size, max_match_size)).alias(
                    "lead_reach"
                ),
                F.when(F.min("root") == F.max("root"), F.min("root"))
                .otherwise(-1 - F.col("tile"))
                .alias("family"),
            )
        )

    def meetings(self, prefix_index: DataFrame, first_tiles_only: bool) -> DataFrame:
        """Return the shared prefix shingles of each tile pair that may contain a new link, in both directions."""
        bound_cols = ["lead_size", "lead_reach"]
        leader_cols = F.col("tile").alias("lead_tile"), F.col("family").alias(
            "lead_family"
        )
        leaders = prefix_index.dropna(subset="lead_size").select(
            "shingle", *leader_cols, *bound_cols
        )
        probes = prefix_index.drop(*bound_cols)
        is_candidate = (
            (F.col("family") != F.col("lead_family"))
            & (F.col("lead_size") <= F.col("largest_leader"))
            & (F.col("smallest") <= F.col("lead_reach"))
        )
        if first_tiles_only:
            first_leaders = leaders.groupBy("shingle").agg(
                F.min(F.struct(leaders.columns[1:])).alias("first")
            )
            tile_pairs = probes.join(
                first_leaders.select("shingle", "first.*"), "shingle"
            )
        else:
            # Filter by family first, so tiles in the same component are not paired even in intermediate results.
            family_bounds = leaders.groupBy("shingle", "lead_family").agg(
                F.min("lead_size"), F.max("lead_reach")
            )
            candidates = probes.join(
                family_bounds.toDF("shingle", "lead_family", *bound_cols), "shingle"
            ).where(is_candidate)
            tile_pairs = candidates.drop(*bound_cols).join(
                leaders, ["shingle", "lead_family"]
            )
        symmetric_pairs = F.stack(F.lit(2), "tile", "lead_tile", "lead_tile", "tile")
        return tile_pairs.where(is_candidate).select(
            symmetric_pairs.alias("tile", "other_tile"), "shingle"
        )

    def _links(self, factors: pa.Table) -> pa.Table:
        """Multiply a tile by itself or another tile, and link the pairs that meet the similarity threshold."""
        tiles = [Tile(*unpack(payload)) for payload in factors["rows"].to_pylist()]
        left, right = tiles[0], tiles[-1]
        overlaps = count_shared_shingles(left, right)
        is_similar = 100 * overlaps >= self.min_percent * (
            left.sizes[:, None] + right.sizes - overlaps
        )
        left_rows, right_rows = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        nodes, copies = np.concatenate(
            [(tile.nodes, tile.copies) for tile in tiles], axis=1
        )
        return summarize_links(
            nodes, copies, left_rows, right_rows + len(nodes) - len(right.nodes)
        )

    def _buckets(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles & 0xFFFFFFFF) % self.outward.receivers


def _build_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each tile's factor per block: all rows on the diagonal, otherwise those with a prefix match.

    A tile's own rows must arrive before its candidate pairs. Factors are streamed one at a time,
    regardless of how many tiles it is paired with.
    """
    for (tile_id, other_tile_id), slices in groupby(
        _split_by_tile_pair(batches), itemgetter(0)
    ):
        batch = pa.concat_batches([part for _, part in slices])
        if other_tile_id == OWN_ROWS_MARKER:
            *columns, roots, shingle_lists = batch["member"].flatten()
            nodes, copies, sizes, prefix_lengths = (
                column.to_numpy() for column in columns
            )
            tile = Tile(
                nodes,
                copies,
                sizes,
                shingle_lists.value_lengths().to_numpy(),
                prefix_lengths,
                shingle_lists.flatten().to_numpy(),
            )
            shingles, row_indices = tile.cells(tile.prefixes)
            if len(roots.unique()) > 1:
                yield _serialize_factor(tile_id, tile_id, tile)
        else:
            match_ranges = find_equal_ranges(
                shingles, np.unique(batch["shingle"].to_numpy())
            )
            yield _serialize_factor(
                tile_id,
                other_tile_id,
                tile.select(np.unique(row_indices[concat_ranges(*match_ranges)])),
            )


def _split_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.array([batch["tile"].to_numpy(), batch["other_tile"].to_numpy()])
        starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        for start, end in pairwise([*starts, len(batch)]):
            yield keys[:, start].tolist(), batch.slice(start, end - start)


def _serialize_factor(tile_id: int, other_tile_id: int, factor: Tile) -> pa.RecordBatch:
    return pa.record_batch(
        [
            [min(tile_id, other_tile_id)],
            [max(tile_id, other_tile_id)],
            [pack(*astuple(factor))],
        ],
        FACTOR_FIELDS,
    )
