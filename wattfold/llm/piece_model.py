"""An exact SentencePiece BPE tokenizer that encodes by backtracking.

A token sequence matches the standard BPE output if and only if every adjacent pair, re-encoded
from its characters, yields the same two tokens. The encoder therefore picks the longest token
compatible with the previous one and backtracks when there is none. Only one valid sequence can
end at a given position, so failed positions are never retried and encoding takes linear time.
"""

import re
from functools import cached_property, lru_cache
from itertools import dropwhile, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wattfold.llm.word_cache import WordCache, encode_by_word

Piece = ModelProto.SentencePiece

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
PAIR_CACHE_SIZE = 200_000

# During decoding, lone surrogates are placeholders for control pieces and the bytes of multi-byte characters.
CONTROL_MARK = "\ud800"
RAW_BYTES = re.compile("[\udc80-\udcff]+")


class PieceModel:
    """Batch encoder and decoder that matches the sentencepiece library with sampling disabled.

    Out-of-vocabulary characters use byte fallback or, if the model has no byte pieces, one unknown
    piece per consecutive run. Only text normalization is delegated to the library.
    """

    def __init__(self, path: str):
        model = ModelProto.FromString(Path(path).read_bytes())
        _validate_model(model)
        indexed_pieces = list(enumerate(model.pieces))
        # BOS and EOS ids; -1 if the model does not define the token.
        self._marks = np.array([model.trainer_spec.bos_id, model.trainer_spec.eos_id])
        self._unknown_id = model.trainer_spec.unk_id
        self._ids = {
            piece.piece: idx
            for idx, piece in indexed_pieces
            if piece.type == Piece.NORMAL
        }
        self._scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == Piece.NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): idx
            for idx, piece in indexed_pieces
            if piece.type == Piece.BYTE
        }
        self._surfaces = np.array(
            [_get_surface_form(piece, model.trainer_spec) for piece in model.pieces],
            dtype=object,
        )
        normalizer_spec = model.normalizer_spec
        self._rules = ModelProto(normalizer_spec=normalizer_spec).SerializeToString()
        self._prefixes = normalizer_spec.add_dummy_prefix
        self._trims = normalizer_spec.remove_extra_whitespaces
        self._normalizes = self._trims or bool(normalizer_spec.precompiled_charsmap)

    def encode(self, texts: pa.Array, begin_and_end: bool = True) -> pa.ListArray:
        """Encode each text as token ids, optionally adding the BOS and EOS ids that the model defines."""
        texts = self._normalized(texts.cast(pa.string()))
        # Escape spaces as the model's marker, then insert a literal space before each run of markers to delimit words.
        for old, new in ((" ", SPACE), (SPACE, " " + SPACE), (SPACE + " ", SPACE)):
            texts = pc.replace_substring(texts, old, new)
        ids = encode_by_word(pc.split_pattern(texts, " "), self._words.look_up)
        if not begin_and_end:
            return ids
        offsets = ids.offsets.to_numpy()
        positions = np.repeat(offsets, 2)[1:-1]
        special_ids = np.tile(self._marks, len(ids))
        flat_ids = np.insert(
            ids.values.to_numpy(),
            positions[special_ids >= 0],
            special_ids[special_ids >= 0],
        )
        return pa.ListArray.from_arrays(
            offsets + np.sum(self._marks >= 0) * np.arange(len(offsets)), flat_ids
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids. Null lists count as empty; null and out-of-range ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pa.array(
            (self._decode(flat_ids[start:end]) for start, end in pairwise([0, *ends])),
            pa.string(),
        )

    def split(self, word: str) -> list[str]:
        """Split a word into tokens. Each out-of-vocabulary character becomes its own token."""
        longest_matches = list(word)
        # Matches are ordered by end position, so the last match for each start position is the longest.
        for end, piece in self._automaton.iter(word):
            longest_matches[end + 1 - len(piece)] = piece
        is_compatible = self._compatible
        longest_prefixes = self._shorter
        failed_bitset = bytearray(len(word) // 8 + 1)
        tokens, position, token = [""], 0, None
        while position < len(word):
            token = longest_matches[position] if token is None else token
            end = position + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position, token = end, None
            elif len(token) > 1:
                token = longest_prefixes[token]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
        return tokens[1:]

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties. Takes quadratic time."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == -inf:
                break
            idx = scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
        return parts

    def _normalized(self, texts: pa.StringArray) -> pa.StringArray:
        if self._normalizes:
            return pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        if self._prefixes:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        return texts

    @cached_property
    def _normalizer(self) -> SentencePieceNormalizer:
        return SentencePieceNormalizer(
            model_proto=self._rules,
            add_dummy_prefix=self._prefixes,
            remove_extra_whitespaces=self._trims,
            escape_whitespaces=True,
        )

    @cached_property
    def _compatible(self):
        """Cached predicate for whether ``right`` can follow ``left``, or start a word if ``left`` is empty."""

        @lru_cache(PAIR_CACHE_SIZE)
        def is_compatible(left: str, right: str) -> bool:
            return self.merge(left + right) == ([left, right] if left else [right])

        return is_compatible

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each piece to its longest proper prefix in the vocabulary, falling back to its first character."""
        return {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in self._ids
                ),
                piece[0],
            )
            for piece in self._ids
        }

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(lambda words: map(self._encode_word, words))

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for token in self.split(word):
            if token in self._ids:
                ids.append(self._ids[token])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids

    def _decode(self, ids: np.ndarray) -> str:
        skipped_prefixes = (CONTROL_MARK, SPACE) if self._trims else (CONTROL_MARK,)
        text = "".join(
            dropwhile(
                lambda surface: surface in skipped_prefixes,
                self._surfaces[ids].tolist(),
            )
        )
        if self._prefixes or self._trims:
            text = text.removeprefix(SPACE)
        return RAW_BYTES.sub(_decode_byte_run, text.replace(SPACE, " ")).replace(
            CONTROL_MARK, ""
        )


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "be of the BPE type": trainer.model_type == TrainerSpec.BPE,
        "leave decoded text as it is": not model.denormalizer_spec.precompiled_charsmap,
        "have a piece for spaces": normalizer.escape_whitespaces
        and SPACE in (piece.piece for piece in model.pieces),
        "put spaces before words": not trainer.treat_whitespace_as_suffix,
        "have no piece that spans two words": all(
            SPACE not in piece.piece.lstrip(SPACE) for piece in model.pieces
        ),
        "have no user-defined or unused piece": all(
            piece.type not in (Piece.USER_DEFINED, Piece.UNUSED)
            for piece in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError("the SentencePiece model must " + " and ".join(unmet))


def _parse_byte_piece(piece: Piece) -> int:
    return int(piece.piece.strip("<>"), 16)


def _get_surface_form(piece: Piece, trainer: TrainerSpec) -> str:
    if piece.type == Piece.BYTE:
        return bytes([_parse_byte_piece(piece)]).decode(errors="surrogateescape")
    return {Piece.CONTROL: CONTROL_MARK, Piece.UNKNOWN: trainer.unk_surface}.get(
        piece.type, piece.piece
    )


def _decode_byte_run(run: re.Match) -> str:
    """Decode a run of bytes as UTF-8, emitting one replacement character per invalid byte."""
    text = run[0].encode(errors="surrogateescape").decode(errors="surrogateescape")
    return RAW_BYTES.sub(
        lambda invalid_run: "\N{REPLACEMENT CHARACTER}" * len(invalid_run[0]), text
    )
