"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import pickle
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from wattfold.llm.piece_codec import PieceCodec
from wattfold.llm.piece_model import PieceModel
from wattfold.llm.queries import (
    PIECE_MODEL,
    read_documents,
    sentencepiece_round_trip,
    resolve_tokenizer_path,
)
from wattfold.llm.word_cache import WordCache


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁\nabehnrt=-.é", max_size=80), max_size=8))
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encodes_single_and_concatenated_pieces(model, library):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    rng = random.Random(1)
    texts = pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(5000)]
    assert model.encode(
        pa.array(texts), begin_and_end=False
    ).to_pylist() == library.encode(texts)


def test_encodes_tied_merges_and_long_words(model, library):
    texts = [
        f"{char * length}{suffix}"
        for char in " a="
        for length in range(70)
        for suffix in ("", "the")
    ]
    texts += [" " * 20_000, "ab" * 50_000, generate_prose(1, 20_000).replace(" ", "")]
    assert model.encode(
        pa.array(texts), begin_and_end=False
    ).to_pylist() == library.encode(texts)


def test_split_backtracks_when_longest_prefix_conflicts_with_bpe_merges(model, library):
    words = ["▁" + word for word in generate_prose(2, 500).split()]
    first_tokens = [model.split(word)[0] for word in words]
    assert [model.split(word) for word in words] == [
        model.merge(word) for word in words
    ]
    longer_prefixes = [
        word[: len(token) + 1]
        for word, token in zip(words, first_tokens)
        if word != token
    ]
    assert any(
        library.piece_to_id(prefix) != library.unk_id() for prefix in longer_prefixes
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 259, 261, 28705])
        | st.integers(131, 250)
        | st.integers(0, 31999)
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


@pytest.mark.parametrize(
    "changes",
    [
        "nfkc",
        "trim",
        "no_prefix",
        "no_prefix trim",
        "no_prefix nfkc",
        "no_bytes",
        "nfkc trim no_bytes",
    ],
)
def test_supports_normalization_and_byte_fallback_options(tmp_path, changes):
    proto = ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    proto.normalizer_spec.remove_extra_whitespaces = "trim" in changes
    proto.normalizer_spec.add_dummy_prefix = "no_prefix" not in changes
    if "nfkc" in changes:
        nfkc_proto = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
        proto.normalizer_spec.precompiled_charsmap = (
            nfkc_proto.normalizer_spec.precompiled_charsmap
        )
    if "no_bytes" in changes:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    model = pickle.loads(pickle.dumps(PieceModel(tmp_path / "other.model")))
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(2)

    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices("  ▁\t\nabethﬁＡ①é𓀀𓀁", k=n % 20)) for n in range(2000)),
    ]
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert model.encode(pa.array(texts)).to_pylist() == expected
    common_ids = [0, 1, 2, *library.piece_to_id(["▁", "▁▁", "▁the", "a"])]
    sequences = expected + [rng.choices(common_ids, k=1 + n % 6) for n in range(2000)]
    assert model.decode(
        pa.array(sequences, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(sequences)


def test_model_without_bos_id_adds_only_eos(tmp_path, library):
    proto = ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    proto.trainer_spec.bos_id = -1
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    texts = ["one", "", "two three"]
    actual = PieceModel(tmp_path / "other.model").encode(pa.array(texts))
    assert actual.to_pylist() == library.encode(texts, add_eos=True)


def test_rejects_non_bpe_models(tmp_path):
    proto = ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(tmp_path / "other.model")


def test_cache_eviction_does_not_change_ids():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words], capacity=100
    )
    for seed in range(10):
        words = list(set(generate_prose(seed).split()))
        assert cache.look_up(pa.array(words)).to_pylist() == [
            list(word.encode()) for word in words
        ]


def test_codec_round_trips_edge_case_and_duplicate_rows(spark, library):
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, (None, "twice"), (None, "twice")]),
        "ids",
        "decoded",
    )
    rows = (
        docs.withColumn("ids", codec.encode("text"))
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert make_documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_handles_malformed_utf8_and_invalid_ids(spark):
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))
    # These bytes are intentionally invalid UTF-8.
    malformed = codec.round_trip(F.lit(b"a\xffb").cast("string"))["decoded"]
    invalid_ids = F.array(F.lit(-1), F.lit(None), F.lit(32000))
    null_ids = F.lit(None).cast("array<int>")
    row = (
        spark.range(1)
        .select(malformed, codec.decode(invalid_ids), codec.decode(null_ids))
        .first()
    )
    assert tuple(row) == ("a�b", " ⁇ " * 3, "")


def test_query_digests_match_sentencepiece(spark, sample, library):
    expected = []
    for doc_id, text in (
        read_documents(spark, sample).select("doc_id", "text").collect()
    ):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = sha256(np.array(ids, "<u4")), sha256(library.decode(ids).encode())
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert sorted(
        map(tuple, sentencepiece_round_trip(spark, sample).collect())
    ) == sorted(expected)
