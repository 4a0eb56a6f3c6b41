"""License notice detection using only built-in Spark functions.

Each text is split into overlapping windows of word shingles, and each template into chunks short enough
to fit entirely within a window. The windows' MinHash LSH bands look up candidate chunks in a broadcast
index. Each candidate is then verified by the exact containment of the template's shingles in the
surrounding text, and by the required phrases that distinguish its license. Texts are scanned in one pass,
and only verified matches are shuffled.
"""

import json
from collections.abc import Sequence
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattfold.llm.license_templates import SPDX_TAG, TEMPLATES, Template
from wattfold.llm.text import sanitize_text

# Case, punctuation and line breaks vary between copies of a notice, so match only letters and digits.
LICENSE_WORD = r"[\p{L}\p{N}\p{M}]+"
# Identifiers joined by AND, OR and WITH, as in annex D of the SPDX specification.
SPDX_ID = r"[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])\+?"
SPDX_EXPRESSION = (
    rf"\(*{SPDX_ID}(?:[ \t)]+(?:AND|OR|WITH|and|or|with)[ \t(]+{SPDX_ID})*+\)*"
)
# Matches every word, and captures the SPDX expression if a tag starts at that word.
TAG_AT_WORD = rf"(?:(?=(?i:{SPDX_TAG.text}):[ \t]*({SPDX_EXPRESSION}))|){LICENSE_WORD}"
SHINGLE_WORDS = 3
WINDOW, STRIDE = 8, 4
PIECE_SHINGLES = WINDOW - STRIDE + 1
# Maximum number of hash functions worth using for longer bands, which produce fewer false positives.
SIGNATURE_BUDGET = 64
# Bounds the size of the broadcast index: this many template characters produce about two million narrow rows.
MAX_TEMPLATE_CHARS = 1_000_000


class Banding(NamedTuple):
    """LSH banding parameters. A band matches when all of its ``rows`` MinHash values match."""

    bands: int
    rows: int


def choose_banding(
    template_sizes: Sequence[int], min_percent: int, recall: float
) -> Banding:
    """Choose LSH parameters so the least similar qualifying window collides with its chunk at ``recall``.

    If ``min_percent`` of a template's shingles match in position, at least one of its chunks also meets
    that threshold. The rest of the window around that chunk can be arbitrary text.
    """
    chunk_sizes = [min(size, PIECE_SHINGLES) for size in template_sizes]
    min_overlaps = [ceil(size * min_percent / 100) for size in chunk_sizes]
    min_jaccard = min(
        overlap / (WINDOW + size - overlap)
        for size, overlap in zip(chunk_sizes, min_overlaps)
    )
    options = [
        Banding(ceil(log(1 - recall) / log(1 - min_jaccard**rows)), rows)
        for rows in (3, 2, 1)
    ]
    return next(
        (
            option
            for option in options
            if option.bands * option.rows <= SIGNATURE_BUDGET
        ),
        options[-1],
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_percent: int = 80,
    recall: float = 0.999,
) -> DataFrame:
    """Detect license notices in ``text`` and return one row per ``doc_id``, license and notice form.

    A match needs ``min_percent`` of a template in one location, plus all its required phrases. Nested matches
    are dropped, e.g. "CC BY-NC" inside "CC BY-NC-SA 4.0". An SPDX tag yields every license in its
    expression, with the suffixes ``-only``, ``-or-later`` and ``+`` stripped.

    Columns: ``doc_id``, ``license``, ``form``, ``containment`` (0 to 1), the zero-based ``first_word`` and
    ``last_word`` of the best match (ties go to the earliest), and the raw SPDX ``expression`` for tags.

    Null and empty texts match nothing, and long texts are not truncated. Rows with the same id, including
    null, are treated as one document. Extra columns are ignored, and empty input produces no rows.
    """
    if not (0 < min_percent <= 100 and 0 < recall < 1):
        raise ValueError(
            "min_percent must be from 1 to 100, and recall between 0 and 1"
        )
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    templates_df = _with_shingles(_templates_to_df(docs.sparkSession, templates))
    templates_df = templates_df.withColumn(
        "required",
        F.transform("required", lambda phrase: _hash_shingles(_words(phrase))),
    )
    sizes, too_short = zip(
        *templates_df.select(
            F.size("shingles"), F.exists("required", lambda p: F.size(p) == 0)
        ).collect()
    )
    if min(sizes) == 0 or any(too_short):
        raise ValueError(
            f"every template and required phrase needs at least {SHINGLE_WORDS} words"
        )
    banding = choose_banding(sizes, min_percent, recall)

    index = _compute_lsh_bands(
        templates_df, PIECE_SHINGLES, PIECE_SHINGLES, banding
    ).select("key", "template", F.col("start").alias("piece_start"))
    distinct_shingles = F.array_distinct("shingles").alias("wanted")
    num_shingles = F.size("shingles").alias("span")
    template_lookup = templates_df.select(
        "template", "license", "form", "required", distinct_shingles, num_shingles
    )
    text = sanitize_text("text")
    tags = F.when(
        F.lower(text).contains(SPDX_TAG.text.lower()),
        F.regexp_extract_all(text, F.lit(TAG_AT_WORD), 1),
    )
    windows = _compute_lsh_bands(
        _with_shingles(docs.select("doc_id", "text", tags.alias("tags"))),
        WINDOW,
        STRIDE,
        banding,
    )
    candidates = windows.join(F.broadcast(index), "key").join(
        F.broadcast(template_lookup), "template"
    )
    return _select_best_matches(
        _resolve_license_ids(
            _drop_nested_matches(_verify_candidates(candidates, min_percent)), templates
        )
    )


def _templates_to_df(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    templates_json = json.dumps([template._asdict() for template in templates])
    rows = F.from_json(
        F.lit(templates_json),
        "array<struct<license string, form string, text string, required array<string>>>",
    )
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(rows).alias("template", "row")
    )
    return indexed.select("template", "row.*")


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(LICENSE_WORD), 0)


def _hash_shingles(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda _, i: F.xxhash64(
            *(words[i + offset] for offset in range(SHINGLE_WORDS))
        ),
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, the 64-bit hashes of its word shingles in order."""
    tokenized = df.withColumn("words", _words("text"))
    return tokenized.withColumn("shingles", _hash_shingles(F.col("words"))).drop(
        "text", "words"
    )


def _compute_lsh_bands(
    shingled: DataFrame, width: int, stride: int, banding: Banding
) -> DataFrame:
    """Return one row per band and sliding window of ``width`` shingles, with its ``start`` and band ``key``.

    The last window is shifted back to align with the end of the text. Windows are expanded into columns
    to keep the hashing in whole-stage codegen, where the rows all reference the same shingle array.
    """
    last_start = F.greatest(F.size("shingles") - width, F.lit(0))
    windows = shingled.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start + stride - 1, F.lit(stride)))
    )
    windows = windows.withColumn("start", F.least("start", last_start))
    # Texts shorter than the window are padded with their last shingle, which does not affect the MinHash.
    shingle_columns = {
        f"member_{offset}": F.get(
            "shingles", F.least(F.col("start") + offset, F.size("shingles") - 1)
        )
        for offset in range(width)
    }
    seeds = F.array(*(F.xxhash64(F.lit(band)) for band in range(banding.bands)))
    banded = windows.withColumns(shingle_columns).withColumn("seed", F.explode(seeds))

    def min_hash(row: int) -> Column:
        return F.least(
            *(
                F.xxhash64(F.col(name).bitwiseXOR(F.col("seed").bitwiseXOR(row)))
                for name in shingle_columns
            )
        )

    return banded.select(
        *shingled.columns,
        "start",
        F.xxhash64(*map(min_hash, range(banding.rows))).alias("key"),
    )


def _verify_candidates(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Return the matches that meet ``min_percent`` containment and have all required phrases, allowing insertions."""
    slack = F.ceil(F.col("span") * (100 - min_percent) / 100).cast("int")
    aligned = candidates.withColumn(
        "origin", F.greatest(F.col("start") - F.col("piece_start") - slack, F.lit(0))
    )
    context_slice = F.col("origin") + 1, F.col("span") + WINDOW + 2 * slack
    aligned = aligned.withColumns(
        {
            "around": F.slice("shingles", *context_slice),
            "tags": F.slice("tags", *context_slice),
        }
    )
    # Most candidates are for a similar but wrong template. Prefilter cheaply on the first and last required shingles.
    for end_index in (1, -1):
        boundary_shingle = F.try_element_at(
            F.try_element_at("required", F.lit(end_index)), F.lit(end_index)
        )
        aligned = aligned.where(
            F.coalesce(F.array_contains("around", boundary_shingle), F.lit(True))
        )
    aligned = aligned.withColumn("found", F.array_intersect("around", "wanted"))
    matches = aligned.where(100 * F.size("found") >= min_percent * F.size("wanted"))
    matches = matches.drop("shingles", "start", "piece_start", "key").distinct()

    def find_phrase_starts(phrase: Column) -> Column:
        starts = F.transform(
            "around",
            lambda _, i: F.when(F.slice("around", i + 1, F.size(phrase)) == phrase, i),
        )
        return F.array_compact(starts)

    def build_span(first: Column, last: Column) -> Column:
        expression = F.when(F.isnull("license"), F.get("tags", first.cast("int")))
        last_word = (
            last
            + SHINGLE_WORDS
            - 1
            + F.coalesce(F.regexp_count(expression, F.lit(LICENSE_WORD)), F.lit(0))
        )
        bounds = {
            "first_word": F.col("origin") + first,
            "last_word": F.col("origin") + last_word,
        }
        return F.struct(
            *(bound.cast("long").alias(name) for name, bound in bounds.items()),
            expression.alias("expression"),
        )

    first_phrase = F.get("required", 0)
    exact_spans = F.transform(
        find_phrase_starts(first_phrase),
        lambda start: build_span(start, start + F.col("span") - 1),
    )
    fuzzy_span = build_span(
        *(
            F.array_position("around", F.try_element_at("found", F.lit(end_index))) - 1
            for end_index in (1, -1)
        )
    )
    has_required_phrases = F.forall(
        "required", lambda phrase: F.size(find_phrase_starts(phrase)) > 0
    )
    return matches.select(
        "doc_id",
        "license",
        "form",
        (F.size("found") / F.size("wanted")).alias("containment"),
        F.inline(
            F.when(F.size(first_phrase) == F.col("span"), exact_spans).when(
                has_required_phrases, F.array(fuzzy_span)
            )
        ),
        F.size("found").alias("held"),
    )


def _drop_nested_matches(matches: DataFrame) -> DataFrame:
    """Per document, drop matches that are nested in another or share a span with one that matches more shingles."""
    running_window = Window.partitionBy("doc_id").orderBy(
        "first_word", F.desc("last_word"), F.desc("held")
    )
    span_key = F.array("last_word", -F.col("first_word"), "held")
    flagged = matches.distinct().withColumn(
        "outermost", span_key == F.max(span_key).over(running_window)
    )
    return flagged.where("outermost").drop("outermost", "held")


def _resolve_license_ids(
    matches: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Explode each match into one row per license. Unknown lowercase words after an SPDX tag are ignored as prose."""
    ids_json = json.dumps(
        {
            template.license.lower(): template.license
            for template in templates
            if template.license
        }
    )
    canonical_ids = F.from_json(F.lit(ids_json), "map<string, string>")

    def normalize_id(word: Column) -> Column:
        return F.coalesce(
            F.try_element_at(canonical_ids, F.lower(word)),
            F.when(word.rlike("[A-Z0-9]"), word),
        )

    stripped_expression = F.regexp_replace(
        "expression", r"(?i)-only\b|-or-later\b|\+|\sWITH\s+[^\s)]+", ""
    )
    spdx_ids = F.transform(
        F.split(stripped_expression, r"(?i)[\s()]+((AND|OR)[\s(]+)?"), normalize_id
    )
    return matches.withColumn(
        "license", F.explode(F.array_compact(F.coalesce(spdx_ids, F.array("license"))))
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("containment"), "first_word", "last_word", "expression")
    best = F.min_by(
        F.struct("containment", "first_word", "last_word", "expression"), sort_key
    ).alias("best")
    return (
        matches.groupBy("doc_id", "license", "form")
        .agg(best)
        .select("doc_id", "license", "form", "best.*")
    )
