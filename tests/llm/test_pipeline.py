"""Test the full pipeline on a corpus with injected defects, and operator recovery from task failures."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tests.comparing import assert_same_rows
from tests.llm.corpora import LANGUAGES, make_documents, generate_prose
from wattfold.llm.jaccard_join import jaccard_join
from wattfold.llm.pitman_yor import score_documents
from wattfold.llm.scratch import ScratchTables, store

CLEAN_DOCS = [
    (n, generate_prose(n, 100 + n, lang), lang)
    for n, lang in enumerate([*LANGUAGES] * 30)
]
EDGE_CASE_DOCS = [
    (None, generate_prose(100), "xa"),
    (101, generate_prose(101), None),
    (102, generate_prose(102, 20_000), "xa"),
    (103, generate_prose(103), "XA"),
]
UNKNOWN_LANGUAGE_DOCS = [
    (200, " ".join(map(str, range(100))), "xa"),
    (201, None, "xa"),
    (202, "выдуманные слова", None),
]
LOW_QUALITY_DOCS = [
    (300, generate_prose(300).upper(), "xa-US"),
    (301, generate_prose(301, 30), "xa"),
    (302, generate_prose(302, 60) * 3, "xa"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (401, *CLEAN_DOCS[1][1:]),
    (402, CLEAN_DOCS[2][1] + " ka lo", "xa"),
]


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: jaccard_join(docs, block_bytes=20_000, tile_rows=2),
        lambda docs: score_documents(
            docs, F.col("doc_id") % 5 == 0, rounds=1, block_bytes=20_000
        ),
    ],
    ids=["jaccard_join", "score_documents"],
)
def test_results_are_unchanged_when_scratch_write_tasks_are_retried(
    spark, monkeypatch, operator
):
    docs = make_documents(spark, CLEAN_DOCS + DUPLICATE_DOCS)
    retries = spark.sparkContext.accumulator(0)
    expected = operator(docs).toArrow()
    original_store = ScratchTables.store

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("died on purpose")
        retries.add(1)

    def store_with_failures(scratch, df):
        return original_store(scratch, df.mapInArrow(fail_on_first_attempt, df.schema))

    monkeypatch.setattr(ScratchTables, "store", store_with_failures)
    assert_same_rows(operator(docs), expected)
    assert retries.value > 0
