"""Queries that run each corpus operator with production settings on a full table in a dataset directory.

The operators return token ids, chunks and texts. These queries reduce them to counts and checksums that
are easy to compare between runs.
"""

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattfold.llm.embedding_dedup import embedding_near_duplicates
from wattfold.llm.fill_in_middle import fill_in_middle, restore_text
from wattfold.llm.jaccard_join import jaccard_join
from wattfold.llm.language_id import identify_language, learn_dictionaries
from wattfold.llm.licenses import find_licenses
from wattfold.llm.packing import ID_TYPE, pack_documents
from wattfold.llm.piece_codec import PieceCodec
from wattfold.llm.pitman_yor import score_documents
from wattfold.llm.quality import assess_quality
from wattfold.llm.sharding import assign_shards
from wattfold.llm.text import text_digest, sanitize_text
from wattfold.llm.token_counts import count_tokens
from wattfold.llm.whitening import fit_whitening

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096
# Scale and zero point used to quantize embeddings to fixed point before whitening.
CODE_STEPS, CODE_ORIGIN = 64, 1_000_000
SHARDS = 24
# Per-record overhead in a shard file, excluding the text.
RECORD_BYTES = 8
DIGEST_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(num_folds: int, fold: int = 2) -> Column:
    """Return whether ``doc_id`` hashes to the fold excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sentencepiece_round_trip(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of the ids and decoded text."""
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))

    @F.arrow_udf(from_arrow_type(DIGEST_TYPE))
    def compute_digests(round_trips: pa.Array) -> pa.Array:
        rows = zip(
            round_trips.field("ids").to_numpy(zero_copy_only=False),
            round_trips.field("decoded"),
        )
        hashes = (
            (len(ids), sha256(ids.astype(ID_TYPE)), sha256(text.as_buffer()))
            for ids, text in rows
        )
        return pa.array(
            [(count, ids.hexdigest(), text.hexdigest()) for count, ids, text in hashes],
            DIGEST_TYPE,
        )

    digests_df = read_documents(spark, sf_dir).select(
        "doc_id", compute_digests(codec.round_trip("text")).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")


def pitman_yor_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on six of seven folds."""
    return score_documents(read_documents(spark, sf_dir), is_held_out(7))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_documents(spark, sf_dir), count_links=False)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the license notices in every document."""
    return find_licenses(read_documents(spark, sf_dir))


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and flag each cluster's lowest id as ``kept``."""
    clusters_df = embedding_near_duplicates(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    )
    return clusters_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping duplicate texts in the same shard."""
    text = F.coalesce("text", F.lit(""))
    records_df = read_documents(spark, sf_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_digest(text).alias("digest"),
    )
    sharded_df = assign_shards(
        records_df, SHARDS, group=F.col("digest"), size=F.col("size")
    )
    return sharded_df.drop("digest").withColumn("grown_shard", F.lit(None).cast("int"))


def divergence_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it resembles prose in its language."""
    return assess_quality(read_documents(spark, sf_dir), carry=["doc_id"])


def packed_sequences(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each chunk's position and the CRC-32 of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = pack_documents(
        read_documents(spark, sf_dir), tokenizer_path, end_id=END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def compression_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using compression dictionaries trained on three of four folds."""
    docs_df = read_documents(spark, sf_dir)
    held_out = is_held_out(4)
    prediction = identify_language(
        spark, learn_dictionaries(docs_df.where(~held_out)), "text"
    )
    return docs_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        F.col("verdict.margin").alias("score"),
        "verdict.accepted",
    )


def token_counts(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the 4096-token context length."""
    counts_df = count_tokens(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    n_bytes = F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize and whiten all embeddings, returning one row per valid vector for each of 32 components.

    ``deviation`` is the vector's squared distance from the mean times ``n**2``, where ``n`` is the vector count.
    It is exact, or null if it overflows a long. Values too large to quantize are treated as non-finite.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * CODE_STEPS
        return F.when(
            F.abs(scaled) < 2.0**63 - 2 * CODE_ORIGIN, F.floor(scaled) + CODE_ORIGIN
        )

    embeddings_df = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    quantized_df = embeddings_df.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    model = fit_whitening(quantized_df)
    n = F.lit(model.count).cast("long")
    sums = F.lit(model.sums).cast("array<long>")
    offsets = F.zip_with(
        "embedding",
        sums,
        lambda value, total: F.try_subtract(F.try_multiply(n, value), total),
    )
    deviation = F.aggregate(
        offsets,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    deviations_df = quantized_df.withColumn("deviation", deviation)
    return deviations_df.select(
        "*", F.posexplode(model.whiten(spark)).alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(
            F.lit(model.explained.tolist()).cast("array<double>"), F.col("place")
        ).alias("explained"),
        F.lit(model.identity_error(quantized_df)).alias("identity_error"),
    )


def fill_in_middle_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of documents; return split points and SHA-256 of the output and restored text."""
    return fill_in_middle(
        read_documents(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
