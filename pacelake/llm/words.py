"""Dictionary-encode the words in a block of texts, so that per-word work runs once per distinct word."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacelake.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

# Intermediate arrays use about 20x the memory of the input text, so batches are split into blocks of about this size.
BLOCK_BYTES = 2 << 20

# Scripts written without spaces between words. Each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive blocks of whole strings or binary values, about `block_bytes` each. Nulls become empty."""
    is_binary = texts.type in (pa.binary(), pa.large_binary())
    texts = pc.fill_null(texts, "").cast(pa.binary() if is_binary else pa.string())
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(byte_offsets // block_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts[start:end]
    # Otherwise Arrow's pool retains the blocks' memory, on top of NumPy's, for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, offsets
    return words.filter(is_nonempty), offsets - np.searchsorted(
        np.flatnonzero(~is_nonempty), offsets
    )


@dataclass
class Words:
    """Dictionary-encoded words. Text `i` consists of the `distinct` words at `codes[bounds[i] : bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalization."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Split texts into case-folded, Unicode-normalized alphanumeric terms, dropping punctuation."""
        words = cls.of(pc.utf8_lower(texts))
        normalized = pc.utf8_lower(
            pc.utf8_normalize(pc.replace_substring(words.distinct, "ß", "ss"), "NFKD")
        )
        return words._respelled(
            pc.replace_substring_regex(
                normalized, rf"({_UNSPACED_SCRIPT_PATTERN})|[^\pL\pN\pM]+", r" \1 "
            )
        )

    @classmethod
    def tokens(cls, texts: pa.Array) -> "Words":
        """Split texts into unnormalized alphanumeric tokens, with every other visible character as its own token."""
        words = cls.of(texts)
        return words._respelled(
            pc.replace_substring_regex(
                words.distinct, rf"{_UNSPACED_SCRIPT_PATTERN}|[^\pL\pN\pM]", r" \0 "
            )
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which holds one value per distinct word, over the words of each text."""
        return row_sums(word_values[self.codes], self.bounds)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct word's index in `vocabulary`, or `len(vocabulary)` for out-of-vocabulary words."""
        return (
            pc.index_in(self.distinct, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
            .astype(np.int64)
        )

    def _respelled(self, replacements: pa.Array) -> "Words":
        """Replace each distinct word with the zero or more words in its entry of `replacements`."""
        parts = Words.of(replacements)
        part_counts = parts.counts[self.codes]
        codes = parts.codes[concat_ranges(parts.bounds[self.codes], part_counts)]
        return Words(
            parts.distinct, codes, lengths_to_offsets(part_counts)[self.bounds]
        )
