"""Tokenize full texts into token ids using a ``tokenizers`` vocabulary file."""

import hashlib
import os
from codecs import charmap_decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, count, islice
from operator import or_
from pathlib import Path
from struct import pack
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from carelake.llm.workers import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    ship_library,
    iter_text_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits for each worker's word-to-token-ids cache, which keep it to about 80 MB at most.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 32

WORD_END_PUNCTUATION = ",.;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file broadcast to the executors. ``version`` changes whenever the file does."""

    version: str
    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, folder: str | None = None
    ) -> Self:
        """Load the file on the driver from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        content = path.read_bytes()
        ship_library(spark)
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, spark.sparkContext.broadcast(content.decode()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as flat token ids and per-text offsets, without special tokens."""
        return _get_encoder(self.definition.value).encode(texts)

    def count(self, text: Column) -> Column:
        """Return the token count of a non-null text column."""

        @arrow_udf("bigint")
        def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_text_slices(texts):
                    yield pa.array(np.diff(self.encode(texts[row_slice])[1]))

        return n_tokens(text)


class _TextEncoder:
    """Encoder that passes full texts directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), TOKEN_ID_DTYPE
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))


class _CachingWordEncoder:
    """Encoder that caches ids per word. Matches ``_TextEncoder`` but is several times faster."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._remembered: dict[bytes, bytes] = {}
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added_initials = {token.content.encode()[0] for token in added_tokens}
        # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
        alphabet = set(pre_tokenizers.ByteLevel.alphabet())
        substitutes = map(chr, count(256))
        self._spelling = "".join(
            c if c in alphabet else next(substitutes) for c in map(chr, range(256))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        is_split = _find_safe_split_offsets(data, self._added_initials)
        # Never split before a text's last byte: its lookahead byte belongs to the next text.
        is_split[text_offsets - 1] = False
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)

        if len(self._remembered) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._remembered = dict(
                islice(self._remembered.items(), MAX_CACHED_WORDS // 2)
            )
        words = from_byte_buffer(data, split_offsets).dictionary_encode()
        get_cached = self._remembered.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        word_ids = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.large_binary(),
        )
        ids, word_offsets = to_byte_buffer(word_ids.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[split_offsets.searchsorted(text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            # Skip the pre-tokenizer: it would not split this word and costs more than the merges.
            byte_level_text, _ = charmap_decode(word, "strict", self._spelling)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = pack(f"<{len(ids)}I", *ids)
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self._remembered[word] = packed_ids
        return packed_ids


def _find_safe_split_offsets(
    data: np.ndarray, added_token_first_bytes: set[int]
) -> np.ndarray:
    """Return a mask of the offsets where UTF-8 bytes can be split without changing token ids.

    A split is safe before a space or line feed adjacent to a visible character, after a line feed
    followed by a visible character, and before ``WORD_END_PUNCTUATION`` following an ASCII letter.
    """
    # Two-byte characters from U+00C0 up are never whitespace.
    is_lead_byte = data - 0xC3 < 0x1D
    is_visible = (data - 0x21 < 0x5E) | is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    for code in added_token_first_bytes:
        # The text before an added token is tokenized as if it ended there.
        is_visible &= data != code
    is_line_feed = data == 0x0A
    is_separator = (data == 0x20) | is_line_feed
    is_letter = (data | 0x20) - ord("a") < 26
    is_word_end = reduce(or_, (data == code for code in WORD_END_PUNCTUATION.encode()))

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = is_separator[1:-1] & (is_visible[:-2] | is_visible[2:])
    is_split[1:-1] |= (
        is_line_feed[:-1] & is_visible[1:] | is_letter[:-1] & is_word_end[1:]
    )
    return is_split


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _TextEncoder | _CachingWordEncoder:
    # Disable tokenizer parallelism because Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingWordEncoder if _respects_word_boundaries(tokenizer) else _TextEncoder
    )(tokenizer)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens never span a word boundary, as in plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            set(token.content).isdisjoint(f" \n{WORD_END_PUNCTUATION}")
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.content.isalpha()
            for token in added_tokens
        )
    )
