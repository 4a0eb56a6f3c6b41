"""Fill-in-the-middle (FIM) transformation: move a span of each text to the end to train infilling.

Implements Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).
Each text is split at two unit boundaries. All random choices are derived from a hash of the
document id, so task retries are deterministic. No shuffle is required.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattfold.llm.boundary_set import CHUNK_SIZE, BoundarySet
from wattfold.llm.text import sanitize_text
from wattfold.llm.workers import prepare_workers

PLAIN_FORM = "plain"
# Segment order for each FIM form.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
SPLIT_POINTS_TYPE = pa.struct(
    {"n_units": pa.int64(), "first": pa.int64(), "second": pa.int64()}
)
OUTPUT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def _is_word_boundary(points: np.ndarray) -> np.ndarray:
    is_non_letter = (points | 0x20) - ord("a") >= 26
    return is_non_letter[:-1] | is_non_letter[1:]


# Maps each unit type to a function that flags boundaries between adjacent code points (must be unsigned).
BOUNDARY_DETECTORS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "word": _is_word_boundary,
    "character": lambda points: np.ones_like(points[1:], bool),
    "line": lambda points: points[:-1] == ord("\n"),
}


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede each segment.

    They must not contain or overlap each other, or splitting a text could create a spurious sentinel.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        has_overlap = any(
            b.startswith(a[start:])
            for a, b in product(tokens, tokens)
            for start in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(tokens, 2)):
            raise ValueError(f"the sentinels {tokens} contain or overlap each other")


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = "word",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to the ``text`` of ``percent`` of the documents, with the suffix first in ``spm_percent`` of those.

    ``unit`` is ``word`` (a run of ASCII letters, or any other single character), ``character`` or ``line``.
    Adds or overwrites these columns: ``n_units``, ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (in code points; null if plain) and ``output``.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Equal split
    points produce an empty middle. Split points are sampled from the entire text, however long it is.
    Rows with the same ``doc_id``, including null, get the same random draws. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    if unit not in BOUNDARY_DETECTORS or not (
        0 <= percent <= 100 and 0 <= spm_percent <= 100
    ):
        raise ValueError(
            f"unit must be one of {list(BOUNDARY_DETECTORS)}, and percentages from 0 to 100"
        )
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(SPLIT_POINTS_TYPE))
    def select_split_points(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), draws_a.to_pylist(), draws_b.to_pylist())
        return pa.array(
            [
                _choose_split_points(find_unit_boundaries(text, unit), draws)
                for text, *draws in rows
            ],
            SPLIT_POINTS_TYPE,
        )

    text = sanitize_text("text")
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        F.conv(F.substring(digest, pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    )
    is_plain = (
        (text == "")
        | F.greatest(*map(text.contains, astuple(sentinels)))
        | (fim_draw % 100 >= percent)
    )
    form = (
        F.when(is_plain, PLAIN_FORM)
        .when(spm_draw % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    split_docs = docs.select(
        F.struct("*"), text, form, select_split_points(text, split_draw_a, split_draw_b)
    ).toDF("row", "text", "form", "cuts")

    first = F.col("cuts.first")
    second = F.col("cuts.second")
    is_transformed = F.col("form") != PLAIN_FORM
    segments = {
        "prefix": F.left("text", first),
        "middle": F.substr("text", first + 1, second - first),
        "suffix": F.substr("text", second + 1),
    }
    tagged_segments = {
        name: F.concat(F.lit(getattr(sentinels, name)), segment)
        for name, segment in segments.items()
    }
    outputs = (
        F.when(F.col("form") == name, F.concat(*map(tagged_segments.get, order)))
        for name, order in FORMS.items()
    )
    return split_docs.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.drop(*OUTPUT_COLUMNS).columns
        ),
        "cuts.n_units",
        "form",
        F.when(is_transformed, first).alias("prefix_chars"),
        F.when(is_transformed, second - first).alias("middle_chars"),
        F.coalesce(*outputs, "text").alias("output"),
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from a :func:`fill_in_middle` output and its form."""

    def reassemble(order: tuple[str, ...]) -> Column:
        segments, remaining = {}, output
        for name in reversed(order):
            remaining, segments[name] = (
                F.substring_index(remaining, getattr(sentinels, name), side)
                for side in (1, -1)
            )
        return F.concat(segments["prefix"], segments["middle"], segments["suffix"])

    return F.coalesce(
        *(F.when(form == name, reassemble(order)) for name, order in FORMS.items()),
        output,
    )


def find_unit_boundaries(text: str, unit: str) -> BoundarySet:
    """Return the code point offsets of the start of each unit and the end of the text."""
    return BoundarySet(_iter_boundary_masks(text, BOUNDARY_DETECTORS[unit]))


def _iter_boundary_masks(
    text: str, detect_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    for start in range(0, len(text) + 1, CHUNK_SIZE):
        mask = np.ones(min(CHUNK_SIZE, len(text) + 1 - start), bool)
        context_start = max(start - 1, 0)
        inner_mask = detect_boundaries(
            np.frombuffer(
                text[context_start : start + CHUNK_SIZE].encode("utf-32-le"), "<u4"
            )
        )
        mask[context_start + 1 - start :][: len(inner_mask)] = inner_mask
        yield mask


def _choose_split_points(
    boundaries: BoundarySet, draws: list[int]
) -> tuple[int, int, int]:
    first, second = sorted(boundaries.select(draw % len(boundaries)) for draw in draws)
    return len(boundaries) - 1, first, second
