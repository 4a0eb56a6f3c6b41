"""Split texts into pre-tokens, the spans that a tokenizer encodes independently."""

import json
import re
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

# Space markers used by SentencePiece models and byte-level tokenizers, respectively.
PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
BYTE_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"
# Byte-level representations of tab, line feed, carriage return and no-break space.
BYTE_WHITE_SPACE = re.compile("ĉ|Ċ|č|Âł")
# In UTF-8, non-ASCII whitespace and the SentencePiece space marker start with this byte or one of these byte pairs.
SPACE_LEAD = 0xC2
SPACE_LEAD_PAIRS = (0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE296, 0xE380)
# Synthetic texts used to check that splitting into pre-tokens preserves the token count.
PROBE_TEXTS = [
    "It's a  test , 'tis 1 234 5 of\tspaces \n and\n\n lines . ! ",
    " leading\xa0 \xa0odd 　 ́spaces ▁ ▁marks 漢字 かな 🙂 ΟΔΟΣ end  ",
]
KEY_WORDS = 3
# A key holds a pre-token's bytes, with the length stored in the last byte.
MAX_KEY_BYTES = 8 * KEY_WORDS - 1
# For each pre-token length, the 64-bit masks that zero out the key's remaining bytes.
KEY_MASKS = (np.tri(MAX_KEY_BYTES + 1, k=-1, dtype=np.uint8) * 255).view("<u8")


class PreTokens(NamedTuple):
    """Spans of a byte buffer. Every span after the first in a text excludes its preceding space."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indexer: np.ndarray) -> "PreTokens":
        """Select spans by index or boolean mask."""
        return PreTokens(self.data, self.starts[indexer], self.ends[indexer])

    def spellings(self) -> list[bytes]:
        """Return the bytes of each pre-token."""
        return [
            self.data[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]

    def have_keys(self) -> np.ndarray:
        """Return a mask of the pre-tokens short enough to fit in a key."""
        return self.ends - self.starts <= MAX_KEY_BYTES

    def keys(self) -> np.ndarray:
        """Pack each pre-token into a collision-free key of 64-bit words. All must fit in ``MAX_KEY_BYTES``."""
        sizes = self.ends - self.starts
        sliding_windows = np.ndarray(
            (len(self.data) - MAX_KEY_BYTES,),
            f"V{MAX_KEY_BYTES + 1}",
            self.data,
            strides=(1,),
        )
        keys = sliding_windows[self.starts].view("<u8").reshape(-1, KEY_WORDS)
        keys &= KEY_MASKS.take(sizes, axis=0)
        keys.view(np.uint8)[:, -1] = sizes
        return keys


class Vocabulary:
    """A tokenizer loaded from a sentencepiece ``.model`` file or a tokenizers ``.json`` file.

    Texts are split on spaces only if no token spans a space and the probe texts confirm it is safe.
    Otherwise each text is a single pre-token, which is slower but still exact.
    """

    def __init__(self, path: str):
        self._stored = Path(path).read_bytes()
        self._is_json = str(path).endswith(".json")
        self.cuts_at_spaces = self._tokens_end_at_spaces()
        leading, remaining, _ = self.cut(pa.array(PROBE_TEXTS))
        n_tokens = (
            self.lengths(leading.spellings()).sum()
            + self.lengths(remaining.spellings(), after_space=True).sum()
        )
        self.cuts_at_spaces &= bool(
            n_tokens == self.lengths([text.encode() for text in PROBE_TEXTS]).sum()
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_encoder"}

    def cut(self, texts: pa.Array) -> tuple[PreTokens, PreTokens, np.ndarray]:
        """Return each text's first pre-token, the remaining pre-tokens, and each text's end offset into the latter."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = bytes(
            memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
        ) + bytes(MAX_KEY_BYTES + 1)
        offsets = offsets - offsets[0]
        splits = (
            _find_safe_split_points(np.frombuffer(data, np.uint8), offsets)
            if self.cuts_at_spaces
            else np.zeros(0, np.int64)
        )
        split_offsets = np.searchsorted(splits, offsets)
        stops = np.append(splits, offsets[-1])
        ends = stops[1:].copy()
        has_splits = split_offsets[1:] > split_offsets[:-1]
        ends[split_offsets[1:][has_splits] - 1] = offsets[1:][has_splits]
        leading = PreTokens(
            data, offsets[:-1], np.minimum(stops[split_offsets[:-1]], offsets[1:])
        )
        return leading, PreTokens(data, splits + 1, ends), split_offsets[1:]

    def lengths(self, pretokens: list[bytes], after_space: bool = False) -> np.ndarray:
        """Return the library's token count for each pre-token, at the start of a text or after a space."""
        if self._is_json:
            texts = (" " * after_space + pretoken.decode() for pretoken in pretokens)
            encoded = (
                self._encoder.encode(text, add_special_tokens=False) for text in texts
            )
        else:
            # The SentencePiece model adds the leading space itself.
            encoded = (
                self._encoder.encode(pretokens, num_threads=1) if pretokens else ()
            )
        return np.fromiter(map(len, encoded), np.int64, len(pretokens))

    @cached_property
    def _encoder(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._stored)
        tokenizer = Tokenizer.from_buffer(self._stored)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokens_end_at_spaces(self) -> bool:
        if self._is_json:
            config, space_markers = (
                json.loads(self._stored),
                f" {PIECE_SPACE}{BYTE_SPACE}",
            )
            tokens = [
                BYTE_WHITE_SPACE.sub(" ", token) for token in self._encoder.get_vocab()
            ]
            strips_spaces = any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
            is_splittable = bool(config["pre_tokenizer"]) and not strips_spaces
        else:
            model, space_markers = (
                ModelProto.FromString(self._stored),
                f" {PIECE_SPACE}",
            )
            trainer, normalizer, tokens = (
                model.trainer_spec,
                model.normalizer_spec,
                [piece.piece for piece in model.pieces],
            )
            is_splittable = (
                trainer.model_type == TrainerSpec.BPE
                and normalizer.add_dummy_prefix
                and not trainer.treat_whitespace_as_suffix
                and (
                    normalizer.remove_extra_whitespaces
                    or not normalizer.precompiled_charsmap
                )
            )
        return is_splittable and set(space_markers).isdisjoint(
            "".join(token.lstrip(space_markers) for token in tokens)
        )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces, excluding any that start or end a text or might follow whitespace."""
    is_candidate = data == ord(" ")
    is_candidate[1:] &= data[:-1] > ord(" ")
    is_candidate[offsets] = is_candidate[offsets - 1] = False
    spaces = np.flatnonzero(is_candidate)
    after_multibyte = np.flatnonzero(data[spaces - 1] >= 0x80)
    third_last, second_last = (
        data[spaces[after_multibyte] - lag].astype(np.int64) for lag in (3, 2)
    )
    maybe_whitespace = (second_last == SPACE_LEAD) | np.isin(
        third_last << 8 | second_last, SPACE_LEAD_PAIRS
    )
    return np.delete(spaces, after_multibyte[maybe_whitespace])
