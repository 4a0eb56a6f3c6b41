"""Compression-based language identification.

Each language has a zstandard dictionary made of a raw sample of its text. A text is assigned to
the language whose dictionary compresses it best. Texts are compressed in short chunks, because a
long input would soon match against its own earlier content instead of the dictionary.
"""

from collections.abc import Iterable, Mapping
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattfold.llm.text import sanitize_text
from wattfold.llm.workers import prepare_workers

UNDETERMINED = "und"
PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "margin": pa.float64(), "accepted": pa.bool_()}
)
PASSAGE_CHARS = 256
CHUNK_BYTES = 2048
COMPRESSION_LEVEL = 5
MIN_MARGIN = 0.01
# Cross-validation folds per sample: each fold is compressed with the remaining folds as the dictionary.
NUM_FOLDS = 8


def learn_dictionaries(
    docs: DataFrame, *, passages: int = 512, total_passages: int = 131_072
) -> dict[str, bytes]:
    """Build a compression dictionary from the ``text`` of each ``lang`` label, most frequent label first.

    Sampling is capped at ``passages`` passages of 256 characters per label and ``total_passages`` overall,
    with priority given to the labels with the most text. Passages are sampled by hash across all texts,
    so duplicates are sampled once and the result is independent of row order and partitioning.

    Any number of labels is supported. A label is dropped if an earlier dictionary compresses its texts as
    well as its own would (e.g. an alternate spelling or a noisy label), since it would only reduce that
    language's margins. Null labels, texts without letters and extra columns are ignored. Empty input
    produces no dictionaries.
    """
    passage_array = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    candidates = docs.where(F.col("lang").isNotNull()).select(
        "lang", F.explode(passage_array).alias("passage")
    )
    candidates = candidates.where(F.col("passage").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("passage")
    )
    sampled = candidates.groupBy("lang", F.pmod("draw", F.lit(passages))).agg(
        F.min(F.struct("draw", "passage")).alias("chosen"), F.count("*").alias("seen")
    )
    capped = sampled.orderBy(F.desc("seen"), "lang", "chosen.draw").limit(
        total_passages
    )
    samples = capped.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("chosen"))["passage"], " ").alias(
            "sample"
        ),
        F.sum("seen").alias("seen"),
    )
    sample_rows = sorted(samples.collect(), key=lambda row: (-row.seen, row.lang))
    return _deduplicate_languages(
        {row.lang: _to_lowercase_bytes(row.sample) for row in sample_rows}
    )


def _deduplicate_languages(samples: Mapping[str, bytes]) -> dict[str, bytes]:
    """Drop each sample that does not clearly outperform the earlier retained dictionaries on its held-out folds."""
    max_dict_size = max(map(len, samples.values()), default=0)
    retained = {}
    baseline_compressor = _build_compressor(b"", max_dict_size)
    for lang, sample in samples.items():
        fold_size = len(sample) // NUM_FOLDS + 1
        starts = range(0, len(sample), fold_size)
        folds = [sample[start : start + fold_size] for start in starts]
        fold_compressors = (
            _build_compressor(
                sample[:start] + sample[start + fold_size :], max_dict_size
            )
            for start in starts
        )
        baseline_size = _compressed_size(baseline_compressor, folds)
        best_size = min(
            (_compressed_size(compressor, folds) for compressor in retained.values()),
            default=baseline_size,
        )
        if (
            best_size >= baseline_size
            or sum(
                _compressed_size(compressor, [fold])
                for compressor, fold in zip(fold_compressors, folds)
            )
            < (1 - MIN_MARGIN) * best_size
        ):
            retained[lang] = _build_compressor(sample, max_dict_size)
    return {lang: samples[lang] for lang in retained}


def identify_language(
    spark: SparkSession,
    dictionaries: Mapping[str, bytes],
    text: Column | str,
    *,
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Predict the language of a text as a struct of ``lang``, ``margin`` and ``accepted``.

    ``margin`` (0 to 1) is the fraction of bytes the best dictionary saves over the runner-up, which may
    be compression without a dictionary. Below ``min_margin`` the prediction is returned but not accepted:
    the text is too short, mixes languages or is in an unknown language. Ties go to the earlier dictionary.
    The result is ``und`` and not accepted if the text is null or has no letters, or if there are no
    dictionaries. Long texts are not truncated, and identical texts get identical results.
    """
    prepare_workers(spark)
    classifier = spark.sparkContext.broadcast(
        _Classifier(dict(dictionaries), min_margin)
    )

    @F.arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def classify_by_compression(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(classifier.value.classify, texts.to_pylist()), PREDICTION_TYPE
        )

    return classify_by_compression(sanitize_text(text))


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._dictionaries = dictionaries
        self._min_margin = min_margin

    def classify(self, text: str) -> tuple[str, float, bool]:
        if not self._dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        data = [_to_lowercase_bytes(text)]
        sizes = {
            lang: _compressed_size(compressor, data)
            for lang, compressor in self._compressors.items()
        }
        lang = min(self._dictionaries, key=sizes.get)
        margin = max(0.0, 1 - sizes.pop(lang) / min(sizes.values()))
        return lang, margin, margin >= self._min_margin

    @cached_property
    def _compressors(self) -> dict[str | None, zstandard.ZstdCompressor]:
        max_dict_size = max(map(len, self._dictionaries.values()))
        return {
            lang: _build_compressor(sample, max_dict_size)
            for lang, sample in {None: b"", **self._dictionaries}.items()
        }


def _build_compressor(sample: bytes, max_dict_size: int) -> zstandard.ZstdCompressor:
    # Use the same parameters for every language, and omit frame metadata since only the compressed size matters.
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=max_dict_size,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not sample:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(
    compressor: zstandard.ZstdCompressor, texts: Iterable[bytes]
) -> int:
    chunks = [
        data[start : start + CHUNK_BYTES]
        for data in texts
        for start in range(0, len(data), CHUNK_BYTES)
    ]
    return sum(map(len, map(compressor.compress, chunks)))


def _to_lowercase_bytes(text: str) -> bytes:
    return text.lower().encode()
