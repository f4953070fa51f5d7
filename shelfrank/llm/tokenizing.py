"""Corpus-scale text tokenization with a pretrained tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from shelfrank.functions.arrow import list_offsets
from shelfrank.llm.batches import (
    BATCH_BYTES,
    CachedBroadcast,
    iter_text_slices,
    limit_arrow_batch_size,
)
from shelfrank.llm.columns import valid_utf8_text

ENCODE_BATCH_BYTES = 2 * BATCH_BYTES

_CACHE_BYTES = 96 * 2**20
_CHUNK_BYTES = 2**18
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "One  two,\tthree's\n\n4 56 !? \r\né\x0b\x0cend. "
# A "plain" word consists of Latin-1 letters and at most one trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class TokenEncoder:
    """Encode text to exactly the ids a ``tokenizers`` JSON file yields, adding no special tokens.

    If the tokenizer splits on all whitespace and discards it, a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded once and kept in a bounded cache, which is
    several times faster. If it also normalises Latin letters independently, plain words are passed
    directly to its model. Both properties are detected with probe inputs; a tokenizer that
    supports neither fast path encodes whole texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._tokenize(pa.array(x)) for x in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._splits_at_spaces = text_ids.flatten().equals(word_ids.flatten())
        self._spelling = str.maketrans(
            {letter: self._spelled(letter) for letter in _LETTERS}
        )
        suffixes = ["", *_PUNCTUATION]
        self._mark_ids = dict(
            zip(suffixes, self._tokenize(pa.array(suffixes)).to_pylist(), strict=True)
        )
        probe_words = pa.array(
            [
                word + suffix
                for word in (_LETTERS, *_LETTERS, "The")
                for suffix in suffixes
            ]
        )
        self._spells_by_letter = self._tokenize_plain(probe_words).equals(
            self._tokenize(probe_words)
        )
        self._cached_words = pa.array([], pa.string())
        self._cached_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._splits_at_spaces:
            return self._tokenize(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(list_offsets(words)), ids.values
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._cached_words) + np.arange(
            len(new_words)
        )
        all_ids = pa.concat_arrays([self._cached_ids, self._tokenize_words(new_words)])
        if (
            all_ids.nbytes + self._cached_words.nbytes + new_words.nbytes
            <= _CACHE_BYTES
        ):
            self._cached_words = pa.concat_arrays([self._cached_words, new_words])
            self._cached_ids = all_ids
        return all_ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        if not self._spells_by_letter:
            return self._tokenize(words)
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$")
        non_plain_ids = self._tokenize(words.filter(pc.invert(is_plain)))
        ids = pa.concat_arrays(
            [non_plain_ids, self._tokenize_plain(words.filter(is_plain))]
        )
        return ids.take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

        def encode_batch(batch: list[str]) -> list[list[int]]:
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        return _encode_in_chunks(texts, encode_batch)

    def _tokenize_plain(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            stem = word.rstrip(_PUNCTUATION)
            tokens = tokenize(stem.translate(self._spelling))
            return [token.id for token in tokens] + self._mark_ids[word[len(stem) :]]

        return _encode_in_chunks(words, lambda batch: list(map(encode_word, batch)))

    def _spelled(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            text
            if pre_tokenizer is None
            else "".join(x for x, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _encode_in_chunks(
    texts: pa.Array, encode_fn: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    """Encode texts chunk by chunk to limit the memory used by Python lists of ids."""
    chunks = iter_text_slices(texts, _CHUNK_BYTES)
    batches = (chunk.to_numpy(zero_copy_only=False).tolist() for chunk in chunks)
    return pa.chunked_array(
        [pa.array(encode_fn(x), _TOKEN_IDS_TYPE) for x in batches], _TOKEN_IDS_TYPE
    ).combine_chunks()


def token_count(spark: SparkSession, tokenizer_path: str, text: str = "text") -> Column:
    """Return the token count of a text column, or 0 for null."""
    limit_arrow_batch_size(spark)
    encoder = CachedBroadcast(spark, TokenEncoder(tokenizer_path))

    @arrow_udf("bigint")
    def encoded_length(texts: pa.Array) -> pa.Array:
        encoded = map(encoder.value.encode, iter_text_slices(texts, ENCODE_BATCH_BYTES))
        return pa.concat_arrays([pc.list_value_length(ids) for ids in encoded]).cast(
            pa.int64()
        )

    return encoded_length(valid_utf8_text(text))
