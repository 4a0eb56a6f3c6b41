"""Test boundary sets and the fill-in-the-middle transform against reference implementations and by round trip."""

import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from wattfold.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from wattfold.llm.fill_in_middle import (
    OUTPUT_COLUMNS,
    Sentinels,
    fill_in_middle,
    restore_text,
    find_unit_boundaries,
)
from wattfold.llm.queries import fill_in_middle_round_trip, read_documents

UNIT_PATTERNS = {"word": "[A-Za-z]+|[^A-Za-z]", "character": "(?s).", "line": ".*\n|.+"}


def brute_force_fill_in_middle(doc_id, text):
    text = text or ""
    units = re.findall(UNIT_PATTERNS["word"], text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode())
    split_hash_a, split_hash_b, apply_hash, form_hash = (
        int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or apply_hash % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if form_hash % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def assert_boundaries_match_pattern(text, unit):
    actual = find_unit_boundaries(text, unit)
    expected = accumulate(map(len, re.findall(UNIT_PATTERNS[unit], text)), initial=0)
    assert [actual.select(rank) for rank in range(len(actual))] == list(expected)


def test_boundary_set_uses_smallest_container_per_chunk_and_selects_by_rank():
    rng = np.random.default_rng(1)
    offsets = np.arange(CHUNK_SIZE)
    chunks = [
        offsets % 5000 == 535,
        offsets < 0,
        rng.random(CHUNK_SIZE) < 0.1,
        offsets % 9000 > 8000,
        offsets >= 0,
    ]
    chunks.append(rng.random(70) < 0.5)
    boundaries = BoundarySet(chunks)
    positions = np.flatnonzero(np.concatenate(chunks))
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types and len(
        boundaries
    ) == len(positions)
    ranks = [*range(15_000), *range(len(boundaries) - 100, len(boundaries))]
    assert [boundaries.select(rank) for rank in ranks] == positions[ranks].tolist()
    with pytest.raises(IndexError):
        boundaries.select(len(boundaries))


@settings(deadline=None, derandomize=True)
@given(st.text() | st.text("aZ@[`{ \n\ré🙂\0"), st.sampled_from(list(UNIT_PATTERNS)))
def test_boundaries_match_regex_for_arbitrary_text(text, unit):
    assert_boundaries_match_pattern(text, unit)


@pytest.mark.parametrize("tail", ["", "a", "aa", " ", " a", "a ", "🙂🙂"])
def test_word_boundaries_at_chunk_edges(tail):
    assert_boundaries_match_pattern("a" * (2 * CHUNK_SIZE - 1) + tail, "word")


def test_handles_edge_case_duplicate_and_long_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "a <M> b", "<<P S>> <M P> <", "<", ">"] * 12 + [
        generate_prose(1, 60_000, "xb")
    ]
    rows = [
        *enumerate(texts, -5),
        (None, generate_prose(2)),
        *[(2**63 - 1, generate_prose(3))] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "row", "cuts", "FORM", "output"
    )
    result = fill_in_middle(docs)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "row",
        "cuts",
        "dotted.name",
        *OUTPUT_COLUMNS,
    ]
    actual = result.select(
        "doc_id", *OUTPUT_COLUMNS, restore_text(F.col("output"), F.col("form"))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (n, *brute_force_fill_in_middle(n, text), text or "") for n, text in rows
    )
    assert fill_in_middle(make_documents(spark, [])).isEmpty()


def test_splits_on_lines_with_custom_sentinels(spark):
    sentinels = Sentinels("[α]", "[β]", "[γ]")
    text = generate_prose(1) + " <P>\n"
    result = fill_in_middle(
        make_documents(spark, [text] * 40),
        unit="line",
        percent=100,
        spm_percent=0,
        sentinels=sentinels,
    )
    rows = result.select(
        "output", restore_text(F.col("output"), F.col("form"), sentinels)
    ).collect()
    assert all(
        re.fullmatch(r"\[α](.*\n)*\[β](.*\n)*\[γ](.*\n)*", output) and restored == text
        for output, restored in rows
    )
    assert len(set(rows)) > 20


@pytest.mark.parametrize(
    "marks", [("", "<S>"), ("<P>", "<P>"), ("##", "<S>"), ("<P", "P>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)


def test_query_matches_brute_force_without_shuffling(spark, sample):
    expected = {}
    result = fill_in_middle_round_trip(spark, sample)
    for row in read_documents(spark, sample).collect():
        *split_info, output = brute_force_fill_in_middle(row.doc_id, row.text)
        expected[row.doc_id] = (
            *split_info,
            *(sha256(text.encode()).hexdigest() for text in (output, row.text)),
        )
    assert {row.doc_id: tuple(row)[1:] for row in result.collect()} == expected
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
