"""Two feature views for document quality classification: text content and page metadata.

Each feature is in [0, 1] and quantised to one byte, so a document of any length takes `FEATURE_WIDTH` bytes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.llm.arrays import (
    to_byte_buffer,
    to_binary_array,
    splitmix64,
    row_sums,
    hash_strings,
)
from pacelake.llm.tasks import clean_text
from pacelake.llm.words import Words, iter_blocks

WORD_BUCKETS = 256
SHAPE_BUCKETS = 128
SEQUENCE_BUCKETS = 128
FIELD_BUCKETS = 64

# Each page statistic is encoded as this many piecewise-linear bins, so that a linear model can fit nonlinear effects.
BINS_PER_STATISTIC = 12
PAGE_STATISTIC_RANGES = {
    "log_bytes": (3.0, 12.0),
    "log_lines": (0.0, 7.0),
    "log_line_bytes": (2.0, 8.0),
    "distinct_line_share": (0.1, 1.0),
    "compressed_share": (0.0, 0.9),
    "space_share": (0.04, 0.28),
    "markup_share": (0.0, 0.36),
    "capital_share": (0.0, 0.6),
}

_CONTENT_WIDTH = WORD_BUCKETS + SHAPE_BUCKETS + SEQUENCE_BUCKETS
FEATURE_WIDTH = (
    _CONTENT_WIDTH + BINS_PER_STATISTIC * len(PAGE_STATISTIC_RANGES) + FIELD_BUCKETS
)
CONTENT = slice(0, _CONTENT_WIDTH)
METADATA = slice(_CONTENT_WIDTH, FEATURE_WIDTH)


def features(docs: DataFrame, metadata_columns: Sequence[str]) -> Column:
    """Return a binary column with both feature views for each row of `docs`.

    `CONTENT` holds the hashed frequencies of words, word shapes and shape bigrams. `METADATA` holds the statistics in
    `PAGE_STATISTIC_RANGES` and the hashed values of `metadata_columns`, with null treated as a separate category.
    """
    fields = F.lit(bytes(FIELD_BUCKETS))
    for name in metadata_columns:
        value = F.col(name) if name in docs.columns else F.lit(None)
        bucket = F.pmod(F.xxhash64(F.lit(name), value), F.lit(FIELD_BUCKETS)).cast(
            "int"
        )
        fields = F.overlay(fields, F.lit(b"\xff"), bucket + 1)
    # Using a single UDF for all features lets Spark chain a downstream UDF in the same Python worker.
    return F.arrow_udf(_extract_features, "binary")(clean_text(), fields)


def to_feature_matrix(packed: pa.Array) -> np.ndarray:
    """Unpack the output of `features` into a byte matrix with one row per document."""
    return to_byte_buffer(packed.cast(pa.binary()))[0].reshape(-1, FEATURE_WIDTH)


def _extract_features(texts: pa.Array, fields: pa.Array) -> pa.Array:
    block_features = (
        np.hstack([*_content_features(Words.of(block)), *_page_features(block)])
        for block in iter_blocks(texts)
    )
    quantised = np.vstack(
        [np.rint(255 * values).astype(np.uint8) for values in block_features]
    )
    matrix = np.hstack(
        [
            quantised,
            to_byte_buffer(fields.cast(pa.binary()))[0].reshape(-1, FIELD_BUCKETS),
        ]
    )
    return to_binary_array(matrix.ravel(), np.arange(len(texts) + 1) * FEATURE_WIDTH)


def _content_features(words: Words) -> list[np.ndarray]:
    def sqrt_frequencies(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = words.owners * num_buckets + (
            hashes % np.uint64(num_buckets)
        ).view(np.int64)
        counts = np.bincount(
            flat_indices, minlength=len(words.counts) * num_buckets
        ).reshape(-1, num_buckets)
        return np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)

    shapes = _word_shapes(words.distinct)[words.codes]
    has_prev_word = np.diff(words.owners, prepend=-1) == 0
    shape_bigrams = np.where(has_prev_word, np.roll(shapes, 1), 0) << 32 | shapes
    shape_bigrams[has_prev_word & (np.roll(words.codes, 1) == words.codes)] = -1
    return [
        sqrt_frequencies(
            hash_strings(pc.utf8_lower(words.distinct))[words.codes], WORD_BUCKETS
        ),
        sqrt_frequencies(splitmix64(shapes), SHAPE_BUCKETS),
        sqrt_frequencies(splitmix64(shape_bigrams), SEQUENCE_BUCKETS),
    ]


def _is_markup(data: np.ndarray) -> np.ndarray:
    return np.array(
        [32 < byte < 127 and not chr(byte).isalnum() for byte in range(256)]
    ).take(data)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case, character class, and leading and trailing punctuation as an integer."""
    data, offsets = to_byte_buffer(words)
    first_byte = data[offsets[:-1]]
    last_byte = data[offsets[1:] - 1]
    shapes = (first_byte * _is_markup(first_byte)).astype(
        np.int64
    ) << 8 | last_byte * _is_markup(last_byte)
    for predicate in (
        pc.utf8_is_upper,
        pc.utf8_is_lower,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = shapes << 1 | predicate(words).to_numpy(zero_copy_only=False)
    return shapes


def _page_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    sizes = np.maximum(np.diff(offsets), 1)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask.astype(np.int32), offsets) / sizes

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_docs = pc.list_parent_indices(lines).to_numpy()[is_nonblank]
    distinct_line_docs = (
        np.unique(
            line_docs << 32
            | lines.flatten().dictionary_encode().indices.to_numpy()[is_nonblank]
        )
        >> 32
    )
    line_counts = np.maximum(np.bincount(line_docs, minlength=len(texts)), 1)
    codec = pa.Codec("zstd", 1)
    stats = {
        "log_bytes": np.log(sizes),
        "log_lines": np.log(line_counts),
        "log_line_bytes": np.log(sizes / line_counts),
        "distinct_line_share": np.bincount(distinct_line_docs, minlength=len(texts))
        / line_counts,
        "compressed_share": np.array(
            [codec.compress(text.as_buffer()).size for text in texts]
        )
        / sizes,
        "space_share": byte_fraction(data <= 32),
        "markup_share": byte_fraction(_is_markup(data)),
        "capital_share": byte_fraction(data - np.uint8(ord("A")) < 26),
    }
    return [
        np.clip(
            (BINS_PER_STATISTIC * (stats[name] - low) / (high - low))[:, None]
            - np.arange(BINS_PER_STATISTIC),
            0,
            1,
        ).astype(np.float32)
        for name, (low, high) in PAGE_STATISTIC_RANGES.items()
    ]
