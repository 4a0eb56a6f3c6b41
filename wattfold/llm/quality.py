"""Quality rules that compare a document's histograms with its language's, using only Spark built-in functions.

Prose in a given language has a stable distribution of character classes and common words. Menus, all-caps
text, symbol noise and keyword lists deviate from it, as measured by Jensen-Shannon distance. Reference
distributions come from the whole corpus, counting each group of exact or near duplicates roughly once.
Language labels are used only to find common words: a document's reference is selected from its text alone.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattfold.llm.scratch import ScratchTables
from wattfold.llm.text import WORD, sanitize_text, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]"
# Lowercase and caseless letters with combining marks, and whitespace: the first two classes, covering most text.
ORDINARY_CHARS_PATTERN = r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Fast path: listing the most common of those characters explicitly removes them much faster.
ASCII_LOWERCASE_PATTERN = f"[{ascii_lowercase} ]+"
# Uppercase letters, digits, sentence punctuation, and "!" or "?". All other characters fall into a final class.
CHAR_CLASS_PATTERNS = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[\p{P}&&[^!?#*%&@/\\_]]", "[!?]")
NUM_CHAR_CLASSES = 2 + len(CHAR_CLASS_PATTERNS) + 1
UNLABELLED = "und"
# Size of the single-hash Bloom filter that passes all common words with few false positives.
PREFILTER_SLOTS = 1 << 14
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "reference_lang",
    "char_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are square roots of the Jensen-Shannon divergence in bits, from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    # Minimum number of characters or words required to compare a histogram.
    min_histogram_chars: int = 200
    min_histogram_words: int = 50
    # Short texts have more sampling noise. Thresholds are relaxed by this multiple of the expected noise divergence.
    chance_allowance: float = 2.0
    common_words: int = 20
    # Minimum number of documents required for a common word or a language's reference distribution.
    min_reference_docs: int = 8
    # A common word must also occur in this fraction of all documents. Its inverse bounds the broadcast language count.
    min_reference_share: float = 1e-4
    # A language matches a text if its common words cover at least this percentage of the text's words.
    min_cover_percent: int = 20
    # A reference whose character distance from the pooled reference exceeds this is discarded as noise.
    max_language_distance: float = 0.3


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate document quality from the ``text`` and ``lang`` columns.

    Returns the columns in ``carry`` (all by default) plus the following, which replace any of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an
      earlier line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``reference_lang``: the language whose common words best cover the text; ties go to the more frequent
      language, then to the last alphabetically. Null if none matches, in which case the text is compared with
      the pooled reference of all languages, matching its own most frequent words by frequency rank.
    - ``char_distance`` and ``word_distance``: distances from that reference. Null only if the text is too
      short or no document passes the base rules.
    - ``kept``: the document passed every rule.

    Null text is treated as empty and fails. Long texts are not truncated. Labels may be null, incorrect or
    high-cardinality. Duplicate rows are preserved, and empty input returns no rows.
    """
    carry = ["*"] if carry is None else carry
    texts_df = docs.select(
        F.struct(*carry).alias("row"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNLABELLED)).alias("label"),
        sanitize_text("text").alias("text"),
    ).withColumn("words", extract_words("text"))
    scratch = ScratchTables(docs.sparkSession)
    common_words_df = scratch.store(_find_common_words(texts_df, rules))
    metrics_df = scratch.store(_compute_metrics(texts_df, common_words_df, rules))
    scratch.release(common_words_df)

    scored_df = _with_reference(
        metrics_df,
        scratch.store(_build_reference_distributions(metrics_df, rules)),
        rules,
    )
    passes_rules = ~F.col("base_failed")
    for name, counts_col, reference_col, min_length, threshold in (
        (
            "char_distance",
            "char_counts",
            "reference.chars",
            rules.min_histogram_chars,
            rules.max_char_distance,
        ),
        (
            "word_distance",
            "word_counts",
            "reference.words",
            rules.min_histogram_words,
            rules.max_word_distance,
        ),
    ):
        length = _array_sum(F.col(counts_col))
        distance = jensen_shannon_distance(
            _normalize_counts(F.col(counts_col)), F.col(reference_col)
        )
        scored_df = scored_df.withColumn(
            name, F.when(length >= max(min_length, 1), distance)
        )
        sampling_noise = (F.size(counts_col) - 1) / (
            8 * log(2) * F.greatest(length, F.lit(1))
        )
        passes_rules &= F.coalesce(
            F.col(name) ** 2 <= threshold**2 + rules.chance_allowance * sampling_noise,
            F.lit(True),
        )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.select(*carry).drop(*OUTPUT_COLUMNS).columns
    ]
    return scored_df.withColumn("kept", passes_rules).select(
        *passthrough_cols, *OUTPUT_COLUMNS
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance between two arrays that each sum to 1, or null if either is null."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2
        )
    )


def _find_common_words(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each label's top alphabetic ``words`` by document frequency, with the highest frequency as ``use``."""
    min_docs = max(
        rules.min_reference_docs, rules.min_reference_share * texts_df.count()
    )
    words_df = texts_df.select(
        "label", F.explode(F.array_distinct("words")).alias("word")
    )
    # A cheap filter drops most non-alphabetic words before the shuffle; the full regex runs only on frequent words.
    words_df = (
        words_df.where(~F.col("word").endswith(".") & ~F.col("word").endswith(","))
        .groupBy("label", "word")
        .count()
    )
    words_df = words_df.where(
        F.when(
            F.col("count") >= min_docs, F.col("word").rlike(r"^[\p{L}\p{M}]{1,32}\z")
        )
    )
    # Spark applies the rank limit within each partition before shuffling by label.
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("count"), "word")
    )
    top_df = words_df.withColumn("rank", rank).where(
        F.col("rank") <= rules.common_words
    )
    return top_df.groupBy("label").agg(
        F.max("count").alias("use"), F.sort_array(F.collect_list("word")).alias("words")
    )


def _compute_metrics(
    texts_df: DataFrame, common_words_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute all metrics that need the text. Reused arrays are stored as columns so they are evaluated once."""
    words, trigrams = F.col("words"), F.col("windows")
    n_words = F.size(words)
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    features_df = _with_word_counts(texts_df, common_words_df, rules).withColumns(
        {
            "windows": F.sort_array(
                F.slice(F.transform(words, _encode_trigram), 1, n_trigrams)
            ),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
            "marked": F.regexp_replace(
                F.regexp_replace("text", ASCII_LOWERCASE_PATTERN, ""),
                ORDINARY_CHARS_PATTERN,
                "",
            ),
            "joined": F.concat_ws("", words),
        }
    )
    features_df = features_df.withColumns(
        {
            "suspects": F.sort_array(
                F.transform(
                    _collect_adjacent_matches(trigrams, _match_by_hash), _decode_trigram
                )
            ),
            "marked_counts": F.array(
                *(
                    F.regexp_count("marked", F.lit(pattern))
                    for pattern in CHAR_CLASS_PATTERNS
                )
            ),
        }
    )
    features_df = features_df.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.length("joined"),
            "spaces": F.octet_length("text") - F.octet_length("joined"),
            "n_symbols": F.regexp_count("marked", F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": _count_covered_words(
                _collect_adjacent_matches(F.col("suspects"), _match_by_words)
            ),
        }
    )
    ordinary_counts = F.array(F.col("word_chars") - F.length("marked"), "spaces")
    metrics_df = features_df.select(
        "row",
        "reference_lang",
        *(F.col(name).cast("long") for name in METRIC_COLUMNS),
        _append_remainder(
            F.concat(ordinary_counts, "marked_counts"),
            F.col("word_chars") + F.col("spaces"),
        ).alias("char_counts"),
        "word_counts",
        # MinHash: near duplicates usually share the same minimum trigram hash.
        F.shiftright(F.get(trigrams, 0), 32).alias("family"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _next_two_words(at: Column) -> list[Column]:
    return [F.get("words", at + 1), F.get("words", at + 2)]


def _encode_trigram(word: Column, at: Column) -> Column:
    """Pack a trigram into a long, with its hash in the high 32 bits and its position in the low 32 bits.

    Integers sort much faster than strings. Only trigrams with matching hashes are then compared in full.
    """
    return F.shiftleft(F.xxhash64(word, *_next_two_words(at)), 32).bitwiseOR(at)


def _decode_trigram(tagged: Column) -> Column:
    position = tagged.bitwiseAND(0xFFFFFFFF).cast("int")
    return F.struct(
        F.concat_ws(" ", F.get("words", position), *_next_two_words(position)).alias(
            "words"
        ),
        position.alias("at"),
    )


def _collect_adjacent_matches(
    sorted_array: Column, match_func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``match_func`` to adjacent elements of a sorted array and collect the distinct values it returns."""
    pairs = F.zip_with(
        sorted_array, F.slice(sorted_array, 2, F.size(sorted_array)), match_func
    )
    return F.array_distinct(F.flatten(F.array_compact(pairs)))


def _match_by_hash(first: Column, second: Column) -> Column:
    return F.when(
        F.shiftright(first.bitwiseXOR(second), 32) == 0, F.array(first, second)
    )


def _match_by_words(first: Column, second: Column) -> Column:
    return F.when(first["words"] == second["words"], F.array(first["at"], second["at"]))


def _count_covered_words(starts: Column) -> Column:
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
        )
    )


def _with_word_counts(
    texts_df: DataFrame, common_words_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add the best-matching language as ``reference_lang``, and the ``word_counts`` histogram.

    The histogram counts that language's common words, or the text's own most frequent words if no
    language matches. Its last bin counts all remaining words.
    """

    def hash_to_slot(word: Column) -> Column:
        return F.hash(word).bitwiseAND(PREFILTER_SLOTS - 1)

    def build_candidate(language: Column) -> Column:
        counts = F.transform(
            language["words"],
            lambda word: F.coalesce(F.try_element_at("tally", word), F.lit(0)),
        )
        return F.struct(
            language["use"].alias("use"),
            language["label"].alias("lang"),
            counts.alias("counts"),
        )

    def with_coverage(candidate: Column) -> Column:
        return F.struct(
            _array_sum(candidate["counts"]).alias("cover"), candidate.alias("claim")
        )

    used_slots_df = common_words_df.select(
        F.explode(F.transform("words", hash_to_slot)).alias("id"),
        F.lit(True).alias("on"),
    ).distinct()
    flags_df = (
        texts_df.sparkSession.range(PREFILTER_SLOTS, numPartitions=1)
        .join(F.broadcast(used_slots_df), "id", "left")
        .fillna(False)
    )
    bloom_filter = flags_df.agg(
        F.sort_array(F.collect_list(F.struct("id", "on")))["on"]
    ).scalar()
    languages = common_words_df.agg(F.collect_list(F.struct("*"))).scalar()
    distinct_words = F.transform("ends", lambda end: F.get("common", end))
    best_candidate = F.array_max(
        F.transform(F.transform("languages", build_candidate), with_coverage)
    )
    meets_coverage = 100 * F.col("best.cover") >= rules.min_cover_percent * F.size(
        "words"
    )
    has_language = F.col("reference_lang").isNotNull()
    counts = F.when(has_language, F.col("best.claim.counts")).otherwise(
        F.sort_array(_run_lengths("own_ends"), asc=False)
    )
    padded = F.slice(
        F.concat(counts, F.array_repeat(F.lit(0), rules.common_words)),
        1,
        rules.common_words,
    )
    return (
        texts_df.withColumns({"sieve": bloom_filter, "languages": languages})
        .withColumn(
            "common",
            F.sort_array(
                F.filter("words", lambda word: F.get("sieve", hash_to_slot(word)))
            ),
        )
        .withColumn("ends", _run_ends("common"))
        .withColumn("tally", F.map_from_arrays(distinct_words, _run_lengths("ends")))
        .withColumn("best", F.when(F.size("tally") > 0, best_candidate))
        .withColumn("reference_lang", F.when(meets_coverage, F.col("best.claim.lang")))
        .withColumn("own", F.when(~has_language, F.sort_array("words")))
        .withColumn("own_ends", _run_ends("own"))
        .select(
            *texts_df.columns,
            "reference_lang",
            _append_remainder(padded, F.size("words")).alias("word_counts"),
        )
    )


def _run_ends(sorted_col: str) -> Column:
    """Return the last index of each distinct value in a sorted array."""
    ends = F.transform(
        sorted_col,
        lambda value, at: F.when(~value.eqNullSafe(F.get(sorted_col, at + 1)), at),
    )
    return F.array_compact(ends)


def _run_lengths(ends_col: str) -> Column:
    return F.transform(
        ends_col, lambda end, idx: end - F.coalesce(F.get(ends_col, idx - 1), F.lit(-1))
    )


def _comparable_word_counts(rules: QualityRules) -> Column:
    """Sort word counts in descending order for the pooled reference, as words are not comparable across languages."""
    counts = F.col("word_counts")
    by_rank = F.array_append(
        F.sort_array(F.slice(counts, 1, rules.common_words), False),
        counts[rules.common_words],
    )
    return F.when(F.isnull("reference_lang"), by_rank).otherwise(counts)


def _build_reference_distributions(
    metrics_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Build a reference per language, plus pooled references (null language) for ``fitted`` texts and for the rest."""
    histograms = F.min(F.struct("char_counts", "word_counts")).alias("first")
    deduped_df = (
        metrics_df.where(~F.col("base_failed"))
        .groupBy("reference_lang", "family")
        .agg(histograms)
    )
    group_keys = F.explode(
        F.array_distinct(F.array("reference_lang", F.lit(None)))
    ).alias("reference_lang")
    distributions_df = deduped_df.select(
        F.col("reference_lang").isNotNull().alias("fitted"), "first.*", "reference_lang"
    )
    distributions_df = distributions_df.select(
        "fitted", "char_counts", "word_counts", group_keys
    ).withColumns(
        {
            "chars": _normalize_counts(F.col("char_counts")),
            "words": _normalize_counts(_comparable_word_counts(rules)),
        }
    )
    # The median is robust to outliers, and rounding bounds the number of distinct values it tracks.
    # Words use the mean because their median would often be 0.
    chars = F.array(
        *(F.median(F.round(F.col("chars")[idx], 4)) for idx in range(NUM_CHAR_CLASSES))
    )
    words = F.array(
        *(F.avg(F.col("words")[idx]) for idx in range(rules.common_words + 1))
    )
    aggregated_df = distributions_df.groupBy("fitted", "reference_lang").agg(
        F.count("*").alias("families"), chars.alias("chars"), words.alias("words")
    )
    reference = F.struct(
        _normalize_counts(F.col("chars")).alias("chars"), "words"
    ).alias("reference")
    return aggregated_df.select("fitted", "reference_lang", "families", reference)


def _with_reference(
    metrics_df: DataFrame, references_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Join each text to its language's ``reference``, falling back to the pooled one if it is missing or unreliable."""
    is_reliable = F.col("fitted") & (F.col("families") >= rules.min_reference_docs)
    is_pooled = F.isnull("reference_lang")
    pooled = (
        references_df.where(is_pooled)
        .agg(F.max_by("reference", F.struct(is_reliable, "families", "fitted")))
        .scalar()
    )
    is_prose = (
        jensen_shannon_distance(F.col("reference.chars"), F.col("pooled.chars"))
        <= rules.max_language_distance
    )
    languages_df = (
        references_df.withColumn("pooled", pooled)
        .where(is_reliable & is_prose)
        .select("reference_lang", "reference")
    )
    return (
        metrics_df.join(F.broadcast(languages_df), "reference_lang", "left")
        .withColumn(
            "reference_lang",
            F.when(F.col("reference").isNotNull(), F.col("reference_lang")),
        )
        .withColumns(
            {
                "reference": F.coalesce("reference", pooled),
                "word_counts": _comparable_word_counts(rules),
            }
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return F.zip_with(
        counts, F.array_repeat(_array_sum(counts), F.size(counts)), F.try_divide
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return F.array_append(counts, (total - _array_sum(counts)).cast("int"))
