"""Batch encoding of texts to token IDs using a `tokenizers` file."""

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pacelake.llm.arrays import lengths_to_offsets, to_byte_buffer, to_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits of the per-worker token ID cache: number of words and bytes per word. A full cache uses about 20 MB.
REMEMBERED_WORDS = 400_000
MAX_CACHED_LENGTH = 32

_WORDS_PER_CALL = 64


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Tokenizes texts and appends `end_id` to each.

    As in the underlying tokenizer, a special token's literal string in a text is encoded as that token. With
    `spell_special` it is encoded as ordinary text, which prevents documents from injecting control tokens.

    Executors do not need access to the tokenizer file. Plain byte-level BPE never merges across the space before a
    word, so each distinct word is encoded only once, which is several times faster. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int, spell_special: bool = False):
        self.end_id = end_id
        self._spell_special = spell_special
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        min_vocab_sizes = [token["id"] + 1 for token in config["added_tokens"]]
        self.vocabulary_size = max(
            len(config["model"]["vocab"]), end_id + 1, *min_vocab_sizes
        )
        self._special = (
            []
            if spell_special
            else [token["content"] for token in config["added_tokens"]]
        )
        self._by_word = _splits_at_word_boundaries(config)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `texts` and the offsets that delimit each text."""
        ids, offsets = (
            self._encode_quickly(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._spell_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), lengths_to_offsets(np.array(list(map(len, encoded))))

    def _encode_quickly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, falling back to full texts where a special token affects the surrounding splits."""
        has_special = self._special and pc.match_substring_regex(
            texts, "|".join(map(re.escape, self._special))
        )
        if not has_special or not has_special.true_count:
            return self._encode_by_word(texts)
        full_text_ids = to_binary_array(
            *self._encode_whole(pc.if_else(has_special, texts, ""))
        )
        per_word_ids = to_binary_array(
            *self._encode_by_word(pc.if_else(has_special, "", texts))
        )
        ids, offsets = to_byte_buffer(
            pc.if_else(has_special, full_text_ids, per_word_ids)
        )
        return ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        splits = _find_safe_split_points(data, text_offsets)
        words = to_binary_array(data, splits).view(pa.string()).dictionary_encode()
        ids, word_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(splits, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as binary, encoding any cache misses. `words` must be distinct."""
        indices = pc.index_in(self._known_words, words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self._encode_words(words.take(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode and cache words, concatenating them into short texts where the tokenizer would split them anyway.

        Word boundaries are then recovered from the byte lengths of the tokens.
        """
        data, offsets = to_byte_buffer(words)
        is_break = ~np.isin(offsets, _find_safe_split_points(data, offsets[:0])) | (
            np.diff(offsets, append=offsets[-1]) < 2
        )
        is_break[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_break]).view(pa.string())
        )
        encoded = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        if remaining_capacity := REMEMBERED_WORDS - len(self._known_words):
            cacheable = np.flatnonzero(np.diff(offsets) <= MAX_CACHED_LENGTH)[
                :remaining_capacity
            ]
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encoded.take(cacheable)]
            )
        return encoded


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of the wider context.

    These occur before a space followed by non-whitespace, and between an ASCII letter and a comma or full stop.
    In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    is_non_space = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_split[1:-1] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
