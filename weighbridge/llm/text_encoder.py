"""Batch encoding with a `tokenizers` tokenizer, much faster than encoding one text at a time."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from weighbridge.llm.id_table import (
    TokenIdCache,
    as_bytes,
    join_by_position,
    unpack_ids,
)

# Words that start and end with each character class, separated by each kind of ASCII whitespace.
_PROBE_TEXT = " It's  1 2\t'll ... a\n\nÉ ́e\r\nΟΣ Σ\v中 文\f-x- <|a b|> of the "
# The Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PUNCTUATION = string.punctuation.replace("'", "")


@dataclass(frozen=True)
class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer splits on whitespace and discards it, token ids are cached per word. Otherwise,
    texts are encoded whole. A null text yields no ids. No truncation or padding is applied.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> TextEncoder:
        """Load a `tokenizer.json` on the driver. Tasks receive its content and need no file access."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def start(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build the per-worker function that encodes texts into lists of token ids."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _supports_per_word_encoding(tokenizer):
            return partial(_encode_full_texts, tokenizer)
        fast_path = _FastPathEncoder.of(tokenizer)
        vocab_size = tokenizer.get_vocab_size()
        cache = TokenIdCache(fast_path.segment, vocab_size)

        def look_up_ids(pieces: pa.Array) -> pa.ListArray:
            return unpack_ids(cache.look_up(as_bytes(pieces)), vocab_size)

        return partial(
            _encode_by_word,
            lambda words: _encode_by_word(look_up_ids, fast_path.simplified(words)),
        )


@dataclass(frozen=True)
class _FastPathEncoder:
    """Calls the tokenizer's model directly for typical words: letters plus any trailing punctuation.

    Normalisation and pre-tokenization cost three times as much as the model. Their output for each
    letter is probed and stored in `spelling`, which is empty if they do not map letters independently.
    """

    tokenizer: Tokenizer
    spelling: dict[int, str]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _FastPathEncoder:
        pieces_by_letter = {
            letter: _pre_tokenize(tokenizer, letter) for letter in _LETTERS
        }
        char_map = {
            ord(letter): pieces[0]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        letters = "".join(map(chr, char_map))
        supports_fast_path = (
            _pre_tokenize(tokenizer, letters + _PUNCTUATION)
            == [letters.translate(char_map), _PUNCTUATION]
            and string.ascii_letters.translate(char_map) == string.ascii_letters.lower()
            and all(
                token.lstrip(letters).lstrip(_PUNCTUATION)
                for token in _get_added_tokens(tokenizer)
            )
        )
        return cls(tokenizer, char_map if supports_fast_path else {})

    def simplified(self, words: pa.Array) -> pa.Array:
        """Normalise words to reduce cardinality without changing ids: `Word,` becomes `word ,`."""
        if not self.spelling:
            return words
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, self._letters)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        normalised = pc.binary_join_element_wise(pc.ascii_lower(letters), suffixes, " ")
        return pc.if_else(is_simple, normalised, words)

    def segment(self, words: list[bytes]) -> list[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        texts = pa.array(words, pa.string())
        suffix_lengths = (
            pc.binary_length(pc.utf8_ltrim(texts, self._letters)).to_numpy().tolist()
        )
        return [
            (
                _encode(self.tokenizer, word.decode())
                if has_non_letters
                else [
                    token.id
                    for token in tokenize(word.decode().translate(self.spelling))
                ]
            )
            for word, has_non_letters in zip(words, suffix_lengths)
        ]

    @cached_property
    def _letters(self) -> str:
        return "".join(map(chr, self.spelling))


def _encode_by_word(
    ids_of_distinct: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    words, words_per_text = _dictionary_encode_words(texts)
    return join_by_position(
        ids_of_distinct(words.dictionary), words.indices, words_per_text
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array]:
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    return words.flatten().dictionary_encode(), words.value_lengths()


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = (_encode(tokenizer, text or "") for text in texts.to_pylist())
    return pa.array(ids, pa.list_(pa.int32()), size=len(texts))


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize `text` into the pieces passed to the tokenizer's model."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    if not tokenizer.pre_tokenizer:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    per_word_pieces = [
        piece
        for word in _PROBE_TEXT.split()
        for piece in _pre_tokenize(tokenizer, word)
    ]
    has_whitespace_token = any(
        token.split() != [token] for token in _get_added_tokens(tokenizer)
    )
    return (
        _pre_tokenize(tokenizer, _PROBE_TEXT) == per_word_pieces
        and not has_whitespace_token
    )
