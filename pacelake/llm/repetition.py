"""Repetition-based quality filters that measure how much of each document is duplicated lines and n-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from pacelake.llm.arrays import to_byte_buffer, splitmix64, row_sums
from pacelake.llm.tasks import Columns, select_document_fields, apply_text_udf
from pacelake.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_ROLLING_HASH_BASE = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class RepetitionThresholds:
    """The minimum word count and maximum repetition allowed for a document to pass the filter.

    Short phrases repeat by chance and long ones do not, so the `ngram_shares` thresholds decrease as n grows.
    """

    min_words: int = 50
    repeat_word_percent: int = 50
    line_share: float = 0.25
    ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.35, 5: 0.28, 7: 0.24, 10: 0.2}
    )


def measure_repetition(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics and a `kept` flag for each document, without a shuffle.

    Words are split on ASCII whitespace. `n_repeat_words` counts words in any 3-word window that occurs more than once,
    and `n_dup_lines` counts non-blank lines that duplicate an earlier line. `dup_line_share` is the fraction of line
    characters in those duplicates, and `dup_<n>gram_share` is the fraction of word characters in n-grams that occurred
    earlier. `base_failed` flags too few words or too many repeated words; `kept` also requires every fraction to be
    within its threshold. Thresholds are inclusive. Null or empty text has all-zero metrics and is not kept.

    Texts are never truncated. Every input row produces an output row, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input returns an empty result.
    """
    return select_document_fields(docs, _metrics_column(thresholds))


def drop_repetitive(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows that `measure_repetition` flags as `kept`, preserving all columns."""
    return docs.where(_metrics_column(thresholds)["kept"])


def _metrics_column(thresholds: RepetitionThresholds) -> Column:
    counts = [
        f"{name} long"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    shares = [
        "dup_line_share double",
        *(f"dup_{n}gram_share double" for n in sorted(thresholds.ngram_shares)),
    ]
    schema_ddl = ", ".join([*counts, "base_failed boolean", "kept boolean", *shares])
    return apply_text_udf(lambda texts: _measure(texts, thresholds), schema_ddl)


def _measure(texts: pa.Array, thresholds: RepetitionThresholds) -> Columns:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    data, offsets = to_byte_buffer(words.distinct)
    metrics = {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths, words.bounds),
        "n_symbols": words.total(
            row_sums(np.isin(data, list(SYMBOLS)).astype(np.int64), offsets)
        ),
    }
    metrics["n_dup_lines"], metrics["dup_line_share"] = _count_duplicate_lines(texts)
    within_thresholds = metrics["dup_line_share"] <= thresholds.line_share

    for n, starts, hashes in _find_repeated_ngrams(
        words, max([REPEAT_WINDOW, *thresholds.ngram_shares])
    ):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = row_sums(
                _coverage_mask(starts, n, len(word_lengths)), words.bounds
            )
        if n in thresholds.ngram_shares:
            dup_starts = np.delete(starts, np.unique(hashes, return_index=True)[1])
            dup_chars = row_sums(
                _coverage_mask(dup_starts, n, len(word_lengths)) * word_lengths,
                words.bounds,
            )
            metrics[f"dup_{n}gram_share"] = share = dup_chars / np.maximum(
                metrics["word_chars"], 1
            )
            within_thresholds &= share <= thresholds.ngram_shares[n]

    is_repetitive = (
        100 * metrics["n_repeat_words"] > thresholds.repeat_word_percent * words.counts
    )
    base_failed = (words.counts < thresholds.min_words) | is_repetitive
    return metrics | {
        "base_failed": base_failed,
        "kept": within_thresholds & ~base_failed,
    }


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n up to `max_n`, yield n and the start indices and hashes of the n-grams repeated within a text.

    An n-gram can only repeat if its prefix does, so the rolling hash is extended only for repeated prefixes. Word
    hashes include the text index, which prevents matches between texts and makes n-grams that span two texts unique.
    """
    word_hashes = splitmix64(
        np.append(words.owners * len(words.distinct) + words.codes, -1)
    )
    starts = np.arange(len(words.codes))
    hashes = np.zeros(len(words.codes), np.uint64)
    for n in range(1, max_n + 1):
        hashes = hashes * _ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        sort_order = np.argsort(hashes)
        dup_indices = np.flatnonzero(np.diff(hashes[sort_order]) == 0)
        is_repeated = np.zeros(len(hashes), bool)
        is_repeated[sort_order[dup_indices]] = is_repeated[
            sort_order[dup_indices + 1]
        ] = True
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, hashes


def _coverage_mask(starts: np.ndarray, ngram_size: int, num_words: int) -> np.ndarray:
    mask = np.zeros(num_words, np.int64)
    for offset in range(ngram_size):
        mask[starts + offset] = 1
    return mask


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of duplicate lines in each text and the fraction of characters they account for."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    lengths = pc.utf8_length(lines).to_numpy() * has_word
    keys = (
        pc.list_parent_indices(line_lists).to_numpy() * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_dup = has_word.astype(np.int64)
    is_dup[np.unique(keys, return_index=True)[1]] = 0
    return row_sums(is_dup, offsets), row_sums(is_dup * lengths, offsets) / np.maximum(
        row_sums(lengths, offsets), 1
    )
