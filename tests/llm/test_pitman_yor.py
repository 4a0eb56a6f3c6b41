"""Test the Pitman-Yor sampler against exact posteriors, and the model on invariants and held-out text."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise
from math import lgamma, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
)
from wattfold.llm import blocks
from wattfold.llm.arrays import distinct_rows, sum_by_group
from wattfold.llm.franchise import (
    Franchise,
    RootState,
    is_root_dish,
    build_restaurant_layout,
)
from wattfold.llm.packets import Route
from wattfold.llm.pitman_yor import BIGRAM_PRIORS, score_documents
from wattfold.llm.queries import pitman_yor_scores
from wattfold.llm.seating import Prior
from wattfold.llm.stirling import log_scaled_stirling, log_stirling_table

TRIGRAM_PRIORS = (*BIGRAM_PRIORS, Prior(0.8, 1.0))


def enumerate_posterior(prior, customer_counts, parent_probs):
    """Compute the exact posterior over table counts by enumerating all seating arrangements."""
    weights = {(0,) * len(customer_counts): 1.0}
    for dish, count in enumerate(customer_counts):
        for seated in range(count):
            next_weights = defaultdict(float)
            for tables, weight in weights.items():
                next_weights[tables] += weight * (
                    seated - prior.discount * tables[dish]
                )
                with_new_table = (*tables[:dish], tables[dish] + 1, *tables[dish + 1 :])
                next_weights[with_new_table] += (
                    weight
                    * (prior.strength + prior.discount * sum(tables))
                    * parent_probs[dish]
                )
            weights = next_weights
    return {
        tables: weight / sum(weights.values()) for tables, weight in weights.items()
    }


def test_sampler_converges_to_exact_posterior_for_single_restaurant():
    prior = Prior(0.6, 2.0)
    customer_counts = [4, 3, 1]
    parent_probs = [0.5, 0.1, 0.2]
    num_chains = 40_000
    rng = np.random.default_rng(1)
    tables = np.ones((num_chains, 3), np.int64)
    for _ in range(15):
        table_weights = (
            prior.draw_pace(tables.sum(axis=1), rng.integers(2**63, size=num_chains))[
                :, None
            ]
            * parent_probs
        )
        tables = prior.draw_tables(
            np.tile(customer_counts, num_chains), table_weights.ravel(), rng
        ).reshape(num_chains, 3)
    observed = Counter(map(tuple, tables.tolist()))
    for combination, probability in enumerate_posterior(
        prior, customer_counts, parent_probs
    ).items():
        assert observed[combination] / num_chains == approx(probability, abs=0.01)


@pytest.mark.parametrize("discount", [0.01, 0.5, 0.85, 0.99])
def test_stirling_integral_matches_recurrence(discount):
    for customers in (257, 700):
        actual = log_scaled_stirling(
            discount, np.array([customers]), np.arange(1, customers + 1)
        ) + lgamma(customers)
        assert (
            np.abs(
                actual - log_stirling_table(discount, 700)[customers, 1 : customers + 1]
            ).max()
            < 1e-8
        )


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("customers", [256, 300, 3000])
@pytest.mark.parametrize("appeal", [1e-9, 0.5, 30, 300, 3000, 1e7])
def test_table_counts_follow_exact_posterior_for_any_customer_count(
    discount, customers, appeal
):
    num_draws = 5000
    log_weights = log_stirling_table(discount, 3000)[customers, : customers + 1]
    tables = Prior(discount, 1).draw_tables(
        np.full(num_draws, customers),
        np.full(num_draws, appeal),
        np.random.default_rng(1),
    )
    log_weights = np.logaddexp.accumulate(
        log_weights + np.arange(customers + 1) * np.log(discount * appeal)
    )
    empirical_cdf = np.cumsum(np.bincount(tables, minlength=customers + 1)) / num_draws
    # Kolmogorov-Smirnov critical value at a significance level of 0.001.
    assert (
        np.abs(empirical_cdf - np.exp(log_weights - log_weights[-1])).max()
        < 1.95 / num_draws**0.5
    )


def test_draw_tables_scales_to_a_trillion_customers():
    # With far fewer tables than customers, the table count is approximately Poisson with the table weight as its mean.
    tables = Prior(0.85, 1).draw_tables(
        np.full(2000, 10**12), np.full(2000, 1e6), np.random.default_rng(1)
    )
    assert tables.mean() == approx(1e6, abs=100) and tables.std() == approx(
        1000, rel=0.06
    )


def test_sharded_trigram_probabilities_sum_to_one_per_context():
    rng, vocab_size = np.random.default_rng(1), 6
    ngrams = np.indices([vocab_size] * 3).reshape(3, -1)
    counts = (
        rng.geometric(0.1, vocab_size**3)
        * rng.integers(2, size=vocab_size**3)
        * (ngrams[2] > 0)
    )
    shard_ids = (ngrams[1] + ngrams[2]) % 3
    shards = [
        Franchise(
            build_restaurant_layout(ngrams[:, shard_ids == shard_id]),
            counts[shard_ids == shard_id],
            TRIGRAM_PRIORS,
        )
        for shard_id in range(3)
    ]
    keys = np.unique(np.concatenate([shard.keys for shard in shards]))
    key_indices = [np.searchsorted(keys, shard.keys) for shard in shards]
    seatings = [s.first_seating() for s in shards]
    for iteration in range(3):
        totals = np.zeros((2, len(keys)), np.int64)
        root_mask = is_root_dish(keys)
        for shard, indices, seating in zip(shards, key_indices, seatings):
            totals[:, indices] += shard.counters(seating)
        totals[1, root_mask] = np.sign(totals[0, root_mask])
        root = RootState(
            TRIGRAM_PRIORS[0], totals[:, root_mask].sum(axis=1), 1 / vocab_size
        )
        probs = np.empty(vocab_size**3)
        for shard_id, (shard, indices) in enumerate(zip(shards, key_indices)):
            probs[shard_ids == shard_id] = shard.probabilities(
                seatings[shard_id], totals[:, indices], root
            )[0]
            seatings[shard_id] = shard.sweep(
                seatings[shard_id], totals[:, indices], root, rng, iteration
            )
        contexts = distinct_rows(list(ngrams[:2]))[1]
        assert np.bincount(contexts, probs) == approx(1)
        assert sum_by_group(contexts, counts).min() == 0


def test_token_counts_and_base_scores_for_edge_case_rows(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[::-1],
                generate_prose(1, 30_000),
                generate_prose(2),
            ]
        ),
        (None, "A b"),
        *[(40, "a B a")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "held_out", "score", "block"
    )
    scores = score_documents(
        docs, F.col("doc_id") % 3 == 0, rounds=1, block_bytes=50_000
    ).collect()

    tokenized = [
        (
            doc_id,
            doc_id is not None and doc_id % 3 == 0,
            [*split_lowercase_words(text), ""],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in tokenized:
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                approx(base_score),
            )
        )
    assert sorted((tuple(row)[:6] for row in scores), key=str) == sorted(
        expected, key=str
    )
    assert all(
        row.score < 0 and row.perplexity == approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )


def test_corpus_with_unique_seating_matches_hand_computed_scores(spark):
    docs = make_documents(spark, ["a b", "b z"])
    prior = Prior(0.5, 1.0)
    rows = (
        score_documents(docs, F.col("doc_id") == 1, priors=[prior, prior], rounds=1)
        .orderBy("doc_id")
        .collect()
    )
    # The root has three customers at three tables. Its base distribution covers three tokens plus the unknown token.
    unknown_prob = (1 + 0.5 * 3) / 4 / 4
    known_prob = 0.5 / 4 + unknown_prob
    assert [row.score for row in rows] == approx(
        [
            3 * log10(0.25 + 0.75 * known_prob),
            log10(0.75 * known_prob * 0.75 * unknown_prob * known_prob),
        ]
    )


def test_scores_use_trigram_context_and_are_independent_of_partitioning_and_fan_out(
    spark, monkeypatch
):
    texts = ["a x b " * 5, "c x d " * 5] * 20 + ["a x b", "a x d"]

    def compute_scores(docs):
        scored_df = score_documents(
            docs,
            F.col("doc_id") >= 40,
            priors=TRIGRAM_PRIORS,
            rounds=1,
            block_bytes=1000,
        )
        return dict(scored_df.select("doc_id", "score").collect())

    baseline = compute_scores(make_documents(spark, texts, 1))
    assert baseline[40] > baseline[41] + 1
    monkeypatch.setattr(blocks, "Route", partial(Route, fan_out=2))
    assert compute_scores(make_documents(spark, texts).repartition(7)) == baseline


def score_with_sequential_sampler(train_docs, eval_docs, sweeps=30, burn_in=10):
    """Score documents with the textbook bigram Gibbs sampler, which removes and reseats one customer at a time."""
    rng = random.Random(1)
    tables = defaultdict(list)
    totals = defaultdict(lambda: [0, 0])
    customers = [
        bigram
        for text in train_docs
        for bigram in pairwise(["<start>", *split_lowercase_words(text), ""])
    ]
    uniform_prob = 1 / (len({word for _, word in customers}) + 1)

    def seating_weights(context, word):
        prior = BIGRAM_PRIORS[bool(context)]
        parent_prob = probability(None, word) if context else uniform_prob
        new_table_weight = (
            prior.strength + prior.discount * totals[context][1]
        ) * parent_prob
        return [
            *(size - prior.discount for size in tables[context, word]),
            new_table_weight,
        ]

    def probability(context, word):
        return sum(seating_weights(context, word)) / (
            BIGRAM_PRIORS[bool(context)].strength + totals[context][0]
        )

    def update_seating(context, word, delta):
        sizes = [*tables[context, word], 0]
        (table,) = rng.choices(
            range(len(sizes)), seating_weights(context, word) if delta > 0 else sizes
        )
        sizes[table] += delta
        tables[context, word] = list(filter(None, sizes))
        totals[context][0] += delta
        if sizes[table] in (0, delta):
            totals[context][1] += delta
            if context:
                update_seating(None, word, delta)

    eval_docs, mean_probs = [
        list(pairwise(["<start>", *split_lowercase_words(text), ""]))
        for text in eval_docs
    ], Counter()
    for sweep in range(sweeps):
        for customer in customers:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*customer, delta)
        if sweep >= burn_in:
            mean_probs.update(
                {
                    bigram: probability(*bigram) / (sweeps - burn_in)
                    for doc in eval_docs
                    for bigram in doc
                }
            )
    return [sum(log10(mean_probs[bigram]) for bigram in doc) for doc in eval_docs]


def test_scores_match_sequential_sampler_and_ignore_other_held_out_texts(spark):
    def compute_scores():
        scored_df = score_documents(
            make_documents(spark, texts), F.col("doc_id") >= 40, block_bytes=12_000
        )
        return [row.score for row in scored_df.orderBy("doc_id").collect()]

    texts = [generate_prose(n, 100) for n in range(48)]
    actual = compute_scores()
    assert actual[32:] == approx(
        score_with_sequential_sampler(texts[:40], texts[32:]), rel=0.01
    )
    texts[-1] = generate_prose(99, 1500, "xb") + generate_prose(98, 300)
    assert compute_scores()[:-1] == actual[:-1]


def test_handles_empty_training_set_and_empty_input(spark):
    rows = score_documents(
        make_documents(spark, ["a b", None]), F.lit(True), rounds=1
    ).collect()
    assert [(row.train_tokens, row.base_score, row.score) for row in rows] == [
        (0, 0, 0)
    ] * 2
    assert score_documents(make_documents(spark, []), F.lit(False), rounds=1).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    held_out = pitman_yor_scores(spark, sample).where("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 0
