"""SentencePiece encoding and decoding as column expressions."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattfold.llm.piece_model import PieceModel
from wattfold.llm.text import sanitize_text
from wattfold.llm.workers import prepare_workers


class PieceCodec:
    """Encodes a text column to token ids and decodes it back, row by row and without a shuffle.

    The model file is read on the driver and its vocabulary is broadcast, so executors do not need
    the file. Long texts are encoded in linear time without truncation. Duplicate rows are preserved,
    other columns are unchanged, and empty input produces no rows.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        prepare_workers(spark)
        self._model = spark.sparkContext.broadcast(PieceModel(model_path))

    def encode(self, text: Column | str, *, begin_and_end: bool = True) -> Column:
        """Encode text as ``array<int>`` token ids. A null text is treated as empty and yields only BOS and EOS ids."""
        model = self._model

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return model.value.encode(texts, begin_and_end)

        return encode_pieces(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array gives an empty string; out-of-vocabulary ids decode as unknown."""
        model = self._model

        @F.arrow_udf("string")
        def decode_pieces(id_arrays: pa.Array) -> pa.Array:
            return model.value.decode(id_arrays)

        return decode_pieces(ids)

    def round_trip(self, text: Column | str, *, begin_and_end: bool = True) -> Column:
        """Encode and decode text into a struct of ``ids`` and ``decoded``, using one Python worker instead of two."""
        model = self._model

        @F.arrow_udf("ids array<int>, decoded string")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts, begin_and_end)
            return pa.StructArray.from_arrays(
                [ids, model.value.decode(ids)], ["ids", "decoded"]
            )

        return encode_and_decode(sanitize_text(text))
