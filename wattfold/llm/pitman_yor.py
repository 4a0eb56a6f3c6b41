"""Score documents with a hierarchical Pitman-Yor language model trained on the corpus itself.

The model (Teh, ACL 2006) retains every n-gram and is never collected to the driver:

1. Words in each block of documents are counted and assigned ids.
2. Blocks send their distinct n-grams to shards, hash-partitioned on the last two words so that
   neither a frequent context nor a frequent word causes skew.
3. Shards resample their seating arrangements with Gibbs sweeps. After each round, shared counters are
   summed and the root restaurant is resampled. Each shard sees a snapshot of the others from the start
   of the round, as in Newman et al., "Distributed Algorithms for Topic Models" (JMLR 2009).
4. Each sweep of the final round yields one sample. Shards average the predictive probabilities over
   the samples and return them to the blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattfold.llm.arrays import (
    distinct_rows,
    factorize,
    hash_rows,
    pack,
    concat_ranges,
    sum_by_group,
    unpack,
)
from wattfold.llm.blocks import BLOCK_BYTES, Block, Blocks
from wattfold.llm.franchise import (
    Franchise,
    RootState,
    Seating,
    is_root_dish,
    build_restaurant_layout,
)
from wattfold.llm.packets import (
    PACKET_FIELDS,
    PACKET_SCHEMA,
    Route,
    receive,
    receive_responses,
)
from wattfold.llm.scratch import ScratchTables
from wattfold.llm.seating import Prior

# Priors for the root and for one-word contexts. Each additional prior adds one word of context.
BIGRAM_PRIORS = (
    Prior(discount=0.7, strength=10.0),
    Prior(discount=0.85, strength=10.0),
)

SCORE_FIELDS = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
SHARD_FIELDS = pa.schema(
    {"shard": pa.int64(), "ngrams": pa.binary(), "askers": pa.binary()}
)
# Schema for responses whose first packet also carries partial sums to aggregate across buckets.
TALLIED_PACKET_SCHEMA = from_arrow_schema(
    PACKET_FIELDS.append(pa.field("tally", pa.list_(pa.int64())))
)
# Hash of the end-of-text token, and word id of the start-of-text padding.
END_HASH, START_ID = 0, 0
# Sentinel origin for the packet that carries a shard's own seatings to the next round.
OWN_STATE_MARKER = -1


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    priors: Sequence[Prior] = BIGRAM_PRIORS,
    rounds: int = 3,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on documents that are not ``held_out`` (null counts as false), then score all documents.

    Tokens are the words of ``text``, ASCII-lowercased, plus one end token. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (under this model)
    and ``perplexity``. Both models give each unknown word the probability of one extra vocabulary entry.

    Null text is treated as empty and has only the end token. Long texts are not truncated. Duplicate rows
    are each used for training and scored, ids may be null, and extra columns are ignored. Without training
    data every score is 0, and empty input returns no rows. Scores are deterministic for the same documents
    and settings, regardless of partitioning. As long as the held-out data is no larger than the training
    data, changing it does not affect any other document's score.
    """
    if len(priors) < 2 or rounds < 1 or samples < 1:
        raise ValueError(
            "the model needs at least two priors, one round and one sample"
        )
    scratch = ScratchTables(docs.sparkSession)
    input_df = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    blocks = Blocks(input_df, scratch, block_bytes, guests="held_out")
    model = _Model(tuple(priors), seed, blocks.outward, blocks.homeward)

    def apply_by_bucket(packets: DataFrame, func, schema: StructType) -> DataFrame:
        grouped = blocks.outward.deliver(packets).groupBy("address")
        return scratch.store(
            grouped.applyInArrow(lambda key, table: func(key[0].as_py(), table), schema)
        )

    def apply_by_shard(df: DataFrame, packets: DataFrame, func) -> DataFrame:
        cogrouped = df.groupBy("shard").cogroup(packets.groupBy("address"))
        return scratch.store(
            cogrouped.applyInArrow(
                lambda shard, table: func(shard, table), PACKET_SCHEMA
            )
        )

    vocab_df = apply_by_bucket(
        blocks.ask(model.ask_words), model.number_words, TALLIED_PACKET_SCHEMA
    )
    train_tokens, vocab_size = _sum_tallies(vocab_df, 2)
    model = replace(
        model,
        train_tokens=train_tokens,
        known_words=vocab_size,
        roots=((0, vocab_size),),
    )
    word_ids_df = blocks.homeward.deliver(vocab_df.drop("tally"))
    requests_df = blocks.meet(word_ids_df, model.ask_ngrams, PACKET_SCHEMA)
    shards_df = apply_by_bucket(
        requests_df, _aggregate_ngrams, from_arrow_schema(SHARD_FIELDS)
    )

    inbox_df, active_dfs = word_ids_df.limit(0), ()
    for step, sweeps in enumerate([0, *[1] * (rounds - 1), samples]):
        model = replace(model, step=step, sweeps=sweeps)
        state_df = apply_by_shard(
            shards_df.drop("askers"), inbox_df, model.reseat_shard
        )
        scratch.release(*active_dfs)
        totals_df = apply_by_bucket(
            state_df.where(F.col("origin") != OWN_STATE_MARKER),
            model.add_counters,
            TALLIED_PACKET_SCHEMA,
        )
        root_totals = np.reshape(_sum_tallies(totals_df, 2 * max(sweeps, 1)), (-1, 2))
        model = replace(model, roots=tuple(map(tuple, root_totals)))
        inbox_df = state_df.where(F.col("origin") == OWN_STATE_MARKER).union(
            blocks.outward.deliver(totals_df.drop("tally"))
        )
        active_dfs = state_df, totals_df

    probs_df = apply_by_shard(shards_df, inbox_df, model.predict_shard)
    scratch.release(shards_df, *active_dfs)
    responses_df = word_ids_df.withColumn("of_words", F.lit(True)).union(
        blocks.homeward.deliver(probs_df).withColumn("of_words", F.lit(False))
    )
    schema = StructType(
        [*input_df.drop("text").schema, *from_arrow_schema(SCORE_FIELDS)]
    )
    scores_df = scratch.store(blocks.meet(responses_df, model.score_block, schema))
    scratch.release(blocks.table, vocab_df, probs_df)
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


@dataclass(frozen=True)
class _Model:
    """Model settings, corpus-wide totals and the executor-side functions that use them."""

    priors: tuple[Prior, ...]
    seed: int
    outward: Route
    homeward: Route
    train_tokens: int = 0
    known_words: int = 0
    # The root restaurant's (customers, tables) counts for each sample of the latest round.
    roots: tuple[tuple[int, int], ...] = ()
    step: int = 0
    sweeps: int = 0

    def ask_words(self, block: Block) -> pa.Table:
        tokens = _append_end_tokens(block)
        counts = sum_by_group(tokens.stream, _training_mask(tokens))
        return self.outward.send(
            block.number,
            tokens.vocabulary % self.outward.receivers,
            tokens.vocabulary,
            counts,
        )

    def number_words(self, bucket: int, packets: pa.Table) -> pa.Table:
        """Respond with each word's id and count. Frequent words get low ids, which compress well."""
        block_ids, hashes, counts = receive(packets)
        inverse = factorize(hashes)[1]
        counts = sum_by_group(inverse, counts)
        ids = (
            START_ID
            + 1
            + bucket
            + np.argsort(np.argsort(-counts, kind="stable")) * self.outward.receivers
        )
        responses = self.homeward.send(bucket, block_ids, ids[inverse], counts[inverse])
        return _with_tally(responses, [counts.sum(), np.count_nonzero(counts)])

    def ask_ngrams(self, block: Block, packets: pa.Table) -> pa.Table:
        tokens = _append_end_tokens(block)
        ngrams, inverse = self._ngrams(tokens, self._word_answers(tokens, packets)[0])
        return self.outward.send(
            block.number,
            self._shards(ngrams),
            *ngrams,
            sum_by_group(inverse, _training_mask(tokens)),
        )

    def reseat_shard(self, shard: pa.Table, inbox: pa.Table) -> pa.Table:
        """Initialize or Gibbs-resample a shard's seating, and emit the counters for each new seating."""
        shard_id = shard["shard"][0].as_py()
        franchise = self._franchise(shard)
        if self.sweeps:
            rng = np.random.default_rng([self.seed, self.step, 0, shard_id])
            seating, totals, root = self._samples(franchise, inbox)[-1]
            local_counts = franchise.counters(seating)
            remote_counts = totals - local_counts
            seatings = []
            counters = []
            for shared_seed in self._shared_lots(0, self.sweeps):
                seating = franchise.sweep(
                    seating, remote_counts + local_counts, root, rng, shared_seed
                )
                local_counts = franchise.counters(seating)
                seatings += seating
                counters.append(local_counts)
        else:
            seatings = franchise.first_seating()
            counters = [franchise.counters(seatings)]
        outbox = self.outward.send(
            shard_id,
            self._buckets(franchise),
            franchise.keys,
            *_delta_encode(np.array(counters)),
        )
        return pa.concat_tables(
            [
                outbox,
                pa.table(
                    [[shard_id], [OWN_STATE_MARKER], [pack(*seatings)]], PACKET_FIELDS
                ),
            ]
        )

    def add_counters(self, bucket: int, packets: pa.Table) -> pa.Table:
        """Sum each counter per sample, resample the root's table counts and respond with the totals."""
        shard_ids, keys, *deltas = receive(packets)
        first_indices, inverse = factorize(keys)
        totals = _delta_decode(
            np.array([sum_by_group(inverse, column) for column in deltas])
        )
        root = self._root(self.roots[-1])
        root_mask = is_root_dish(keys[first_indices])
        rates = root.prior.draw_pace(
            np.full(len(totals), root.totals[1]), self._shared_lots(1, len(totals))
        )
        rng = np.random.default_rng([self.seed, self.step, 2, bucket])
        for (customers, tables), rate in zip(totals, rates):
            weights = np.full(root_mask.sum(), rate * root.uniform)
            tables[root_mask] = root.prior.draw_tables(
                customers[root_mask], weights, rng
            )
        responses = self.outward.send(
            bucket, shard_ids, *(column[inverse] for column in _delta_encode(totals))
        )
        return _with_tally(responses, totals[:, :, root_mask].sum(axis=2).ravel())

    def predict_shard(self, shard: pa.Table, inbox: pa.Table) -> pa.Table:
        """Respond to each block with the mean probability of each requested n-gram, as float32."""
        franchise = self._franchise(shard)
        probs = np.mean(
            [
                franchise.probabilities(*sample)[0]
                for sample in self._samples(franchise, inbox)
            ],
            axis=0,
        )
        block_ids, requests = unpack(shard["askers"][0].as_py())
        block_indices, ngram_indices = np.divmod(requests, len(probs))
        bits = probs.astype(np.float32).view(np.int32)
        return self.homeward.send(
            shard["shard"][0].as_py(), block_ids[block_indices], bits[ngram_indices]
        )

    def score_block(self, block: Block, packets: pa.Table) -> pa.Table:
        tokens = _append_end_tokens(block)
        ids, counts = self._word_answers(tokens, packets.filter(packets["of_words"]))
        ngrams, inverse = self._ngrams(tokens, ids)
        bits = receive_responses(
            packets.filter(pc.invert(packets["of_words"])), self._shards(ngrams), 1
        )[0]
        log_probs = np.log10(bits.astype(np.int32).view(np.float32), dtype=np.float64)
        base_log_probs = np.log10(
            (counts + 1) / (self.train_tokens + self.known_words + 1)
        )
        per_token = (
            np.sign(counts)[tokens.stream],
            base_log_probs[tokens.stream],
            log_probs[inverse],
        )
        starts = np.cumsum(tokens.lengths) - tokens.lengths
        n_known, base_score, score = (
            np.add.reduceat(values, starts) for values in per_token
        )
        scores = [
            tokens.lengths,
            n_known,
            np.full(len(score), self.train_tokens),
            base_score,
            score,
        ]
        return pa.table(
            [*block.docs.columns, *scores],
            pa.schema([*block.docs.schema, *SCORE_FIELDS]),
        )

    def _shared_lots(self, stream_id: int, count: int) -> np.ndarray:
        """Generate random seeds that are identical across all tasks in a round."""
        return np.random.default_rng([self.seed, self.step, 1, stream_id]).integers(
            2**63, size=count
        )

    def _word_answers(self, tokens: Block, packets: pa.Table) -> np.ndarray:
        return receive_responses(packets, tokens.vocabulary % self.outward.receivers, 2)

    def _ngrams(
        self, tokens: Block, ids: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return a block's distinct n-grams and the index of the n-gram ending at each token."""
        stream = ids[tokens.stream]
        positions = concat_ranges(np.zeros_like(tokens.lengths), tokens.lengths)
        lags = reversed(range(len(self.priors)))
        return distinct_rows(
            [np.where(positions >= lag, np.roll(stream, lag), START_ID) for lag in lags]
        )

    def _shards(self, ngrams: list[np.ndarray]) -> np.ndarray:
        return hash_rows(ngrams[-2:]) % self.outward.receivers

    def _buckets(self, franchise: Franchise) -> np.ndarray:
        return hash_rows([franchise.keys]) % self.outward.receivers

    def _franchise(self, shard: pa.Table) -> Franchise:
        *layout, counts = unpack(shard["ngrams"][0].as_py())
        return Franchise(layout, counts, self.priors)

    def _root(self, totals: tuple[int, int]) -> RootState:
        return RootState(self.priors[0], totals, 1 / (self.known_words + 1))

    def _samples(
        self, franchise: Franchise, inbox: pa.Table
    ) -> list[tuple[Seating, np.ndarray, RootState]]:
        """Return the shard's seating, counter totals and root state for each sample of the latest round."""
        is_own_state = pc.equal(inbox["origin"], OWN_STATE_MARKER)
        n_levels = len(self.priors) - 1
        tables = unpack(inbox.filter(is_own_state)["payload"][0].as_py())
        seatings = [
            tables[start : start + n_levels]
            for start in range(0, len(tables), n_levels)
        ]
        deltas = receive_responses(
            inbox.filter(pc.invert(is_own_state)),
            self._buckets(franchise),
            2 * len(seatings),
        )
        return list(zip(seatings, _delta_decode(deltas), map(self._root, self.roots)))


def _append_end_tokens(block: Block) -> Block:
    """Return the block with an end token appended to each document."""
    stream = np.insert(block.stream, np.cumsum(block.lengths), len(block.vocabulary))
    return block._replace(
        vocabulary=np.append(block.vocabulary, END_HASH),
        stream=stream,
        lengths=block.lengths + 1,
    )


def _training_mask(tokens: Block) -> np.ndarray:
    return np.repeat(~tokens.docs["held_out"].to_numpy(), tokens.lengths)


def _aggregate_ngrams(shard: int, packets: pa.Table) -> pa.Table:
    """Sum a shard's counts by n-gram and record which blocks requested each n-gram."""
    block_ids, *ngrams, counts = receive(packets)
    ngrams, inverse = distinct_rows(ngrams)
    is_block_start = np.diff(block_ids, prepend=-1) > 0
    requests = pack(
        block_ids[is_block_start],
        (np.cumsum(is_block_start) - 1) * len(ngrams[0]) + inverse,
    )
    return pa.table(
        [
            [shard],
            [pack(*build_restaurant_layout(ngrams), sum_by_group(inverse, counts))],
            [requests],
        ],
        SHARD_FIELDS,
    )


def _delta_encode(counters: np.ndarray) -> np.ndarray:
    """Delta-encode counters across samples. The resulting columns are mostly zero and can be summed before decoding."""
    return np.diff(counters, axis=0, prepend=0).reshape(-1, counters.shape[-1])


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    return np.cumsum(deltas.reshape(-1, 2, deltas.shape[-1]), axis=0)


def _with_tally(packets: pa.Table, partial_sums: Sequence[int]) -> pa.Table:
    return packets.append_column(
        "tally",
        pa.array([partial_sums, *[None] * (len(packets) - 1)], pa.list_(pa.int64())),
    )


def _sum_tallies(packets: DataFrame, length: int) -> list[int]:
    return [
        total or 0
        for total in packets.agg(
            *(F.sum(F.get("tally", idx)) for idx in range(length))
        ).first()
    ]
