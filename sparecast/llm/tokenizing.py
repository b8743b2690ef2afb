"""Encode text with a ``tokenizers`` definition, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sparecast.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
    to_strings,
)

# Memory limit of each worker's word cache. There is no eviction, since the words seen first tend to be the common ones.
MAX_CACHE_BYTES = 48 << 20
CACHE_ENTRY_BYTES = 120
ENCODE_BATCH_SIZE = 512

# UTF-8 lead bytes that cannot start a whitespace character: printable ASCII, and all others except C2 and E1 to E3.
IS_NON_SPACE_BYTE = np.zeros(256, bool)
IS_NON_SPACE_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
IS_LETTER_BYTE = np.array([bytes([value]).isalpha() for value in range(256)])


class Encoder:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A byte-level tokenizer never merges across the space before a word or the period or comma after it, so texts are
    split there and the ids of each piece are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = _splits_at_spaces(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Whitespace before an added token is tokenized as the end of a separate segment, so it is unsafe to split there.
        self.begins_word = IS_NON_SPACE_BYTE.copy()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.begins_word[token.content.encode()[0]] = False
        self.known: dict[bytes, bytes] = {}
        self.room = MAX_CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Texts must be valid UTF-8; nulls count as empty."""
        if not self.by_word:
            encoded = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in to_strings(texts)
            ]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), sizes_to_offsets(list(map(len, encoded)))
        data, text_offsets = from_binary(texts)
        split_offsets = self._safe_cuts(data, text_offsets)
        words = to_binary(data, split_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            pa.array(self._look_up(words.dictionary), pa.large_binary()), np.uint32
        )
        codes = words.indices.to_numpy()
        starts = id_offsets[codes]
        sizes = np.diff(id_offsets)[codes]
        return (
            ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(split_offsets, text_offsets)],
        )

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the pre-tokenizer regex is guaranteed to split, regardless of context."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[self.begins_word[data[spaces + 1]] & ~is_split[spaces + 1]]
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        is_split[spaces] = is_split[spaces[data[spaces] == ord("\n")] + 1] = is_split[
            before_punct[IS_LETTER_BYTE[data[before_punct]]] + 1
        ] = True
        return np.flatnonzero(is_split)

    def _look_up(self, distinct_words: pa.Array) -> list[bytes]:
        """Return the token ids of each word from the cache, calling the tokenizer on cache misses."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self.known.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(cache_misses), ENCODE_BATCH_SIZE):
            batch_indices = cache_misses[start : start + ENCODE_BATCH_SIZE]
            for index, ids in zip(
                batch_indices,
                self._encode_words([words[index] for index in batch_indices]),
            ):
                token_ids[index] = ids
                if self.room > 0:
                    self.known[words[index]] = ids
                    self.room -= len(words[index]) + len(ids) + CACHE_ENTRY_BYTES
        return token_ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode a batch of words in one call, then split the ids by word using each token's byte length."""
        strings = list(map(bytes.decode, words))
        (encoded,) = self.tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.uint32)
        offsets = (
            np.searchsorted(
                sizes_to_offsets(self.token_bytes[ids]),
                sizes_to_offsets(list(map(len, words))),
            )
            * ids.itemsize
        )
        id_bytes = ids.tobytes()
        return [id_bytes[start:end] for start, end in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check that each token character represents one byte and that no token merges across the space before a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(char) is not None for char in ByteLevel.alphabet()
        )
        and not any(getattr(model, name, None) for name in unsupported_options)
        and all(
            t.content.isascii()
            and not (set(t.content) & set(" \n.,") or t.lstrip or t.rstrip)
            for t in added_tokens
        )
    )
