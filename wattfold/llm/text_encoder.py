"""A tokenizer of the tokenizers library, applied once to each distinct word where that gives the same ids."""

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattfold.llm.word_cache import TOKEN_IDS_TYPE, WordCache, encode_by_word

# Latin letters, perhaps followed by a full stop or a comma.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ž]+[.,]?$"
# A word of these letters alone needs no normalizing or splitting, which take most of the library's time.
LOWERCASE_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Shows whether a tokenizer drops white space, ignores case, splits off punctuation and leaves such words whole.
PROBE_TEXT = (
    f" One  TWO,\tthree's\n\n4 5\r\n(six)\x0b7\x0cEight. Neuvième, {LOWERCASE_LETTERS} "
)


class TextEncoder:
    """Encodes batches of texts. A tokenizer for which words are not independent gets every text whole."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without special tokens around it."""
        if self.is_wordwise:
            return self._encode_wordwise(texts)
        return pa.array(self._encode_each(texts.to_pylist()), TOKEN_IDS_TYPE)

    def _encode_wordwise(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return encode_by_word(
            words,
            lambda distinct: encode_by_word(
                _normalize_words(distinct), self._cache.look_up
            ),
        )

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if word.strip(LOWERCASE_LETTERS):
                yield from self._encode_each([word])
            else:
                yield [
                    token.id
                    for token in tokenize(
                        word if word.isascii() else word.translate(self._spellings)
                    )
                ]

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """How each small letter reaches the tokenizer's model, for instance as symbols for its bytes."""
        if (splitter := self._tokenizer.pre_tokenizer) is None:
            return {}
        return {
            ord(small): "".join(part for part, _ in splitter.pre_tokenize_str(small))
            for small in LOWERCASE_LETTERS
        }

    @cached_property
    def is_wordwise(self) -> bool:
        """Whether encoding word by word gives this tokenizer's own ids."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            PROBE_TEXT,
            *(f"{token} {token.swapcase()} {token}." for token in added),
        ]
        return self._encode_wordwise(pa.array(probes)).to_pylist() == list(
            self._encode_each(probes)
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, which the library's own threads would only compete for.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _normalize_words(words: pa.StringArray) -> pa.ListArray:
    """Each word as parts that more words share: "Word," becomes "word" and ","."""
    parts = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.split_pattern(
        pc.if_else(pc.match_substring_regex(words, PLAIN_WORD), parts, words), " "
    )
