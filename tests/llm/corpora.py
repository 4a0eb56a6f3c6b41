"""Small test corpora. All texts and both languages are synthetic."""

import random
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each language's stop words, and the syllables used to generate its other words.
LANGUAGES = {
    "xa": ("ka lo mi nu sa te".split(), "ba do fi gu ka lo mi nu pa ri sa te".split()),
    "xb": (
        "üz öch yst äv wyr ß".split(),
        "üz öch yst äv wyr zwy schä jöx qwü hyß".split(),
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "  two   spaces  ",
    "no break here\x1cor\u0085there",
    "ÀÉ İ ΣΑΣ é ﬁ 漢字 🙂👩‍🚀",
    "nul\0byte ▁mark <s> <0x0A> <|endoftext|> <|ENDOFTEXT|> it's 12,5.",
    "12345 !!!",
]


def generate_prose(seed: int, num_words: int = 120, lang: str = "xa") -> str:
    """Generate random sentences in which about a third of the words are stop words."""
    rng, (stop_words, syllables) = random.Random(seed), LANGUAGES[lang]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(3, 4)))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def make_documents(
    spark: SparkSession, rows: Sequence, num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from texts (assigned ids from 0), (doc_id, text) tuples or (doc_id, text, lang) tuples."""
    rows = [
        (*row, None)[:3] if isinstance(row, tuple) else (index, row, None)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "dotted.name")})


def brute_force_components(
    ids: Sequence[int], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return each row's link count and the minimum id in its connected component, testing every pair of indices."""
    adjacency = [
        [b for b in range(len(ids)) if a != b and is_linked(a, b)]
        for a in range(len(ids))
    ]
    labels = list(ids)
    while (
        updated := [
            min(labels[b] for b in [a, *neighbors])
            for a, neighbors in enumerate(adjacency)
        ]
    ) != labels:
        labels = updated
    return [
        (len(neighbors), component_id)
        for neighbors, component_id in zip(adjacency, labels)
    ]


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs outside the JVM."""
    return bool(
        re.search(
            "Python|Pandas|Arrow|RDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
