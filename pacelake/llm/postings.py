"""Postings construction and top-k retrieval for one segment of a length-stratified inverted index.

BM25 depends on document length only through the integer length normaliser `m`. Documents with the same `m` form a
stratum. A term's postings are ordered by stratum, then grouped into runs of equal term frequency. All postings in a
run have the same impact, and the last run in a stratum gives an upper bound on the term's score contribution there.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pacelake.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    concat_ranges,
    row_sums,
)
from pacelake.llm.words import Words

# A posting is a document's index within its segment.
POSTING_DTYPE = np.dtype("<u2")
MAX_DOCUMENTS = np.iinfo(POSTING_DTYPE).max
RUN_DTYPE = np.dtype([("stratum", "<u2"), ("tf", "<u4"), ("size", "<u2")])

# Byte lookup table: lowercases A-Z, maps non-alphanumeric ASCII to a space, and leaves all other bytes unchanged.
_CASE_FOLD_TABLE = np.frombuffer(
    bytes(n if n > 127 or chr(n).isalnum() else 32 for n in range(256)).lower(),
    np.uint8,
)

# Strata are scored in batches, each this many times as large as the previous one.
_BATCH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order. Defaults to k1 = 1.2, b = 0.25."""

    documents: int
    terms: int
    k1_tenths: int = 12
    b_percent: int = 25

    def normalisers(self, lengths: np.ndarray) -> np.ndarray:
        """Return the normaliser `m` for each document length (in terms). It is 100 at the mean length."""
        scaled_lengths = (
            lengths.astype(object)
            * (self.b_percent * self.documents)
            // max(self.terms, 1)
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, tf: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Return the impact of `tf` occurrences, in millionths of the term's weight."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * normalisers)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the number of terms in each text."""
    data, offsets = to_byte_buffer(texts)
    in_term = _CASE_FOLD_TABLE[data] != ord(" ")
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(in_term & ~prev_in_term[:-1]), offsets)
    )


def build_postings(
    texts: pa.Array, scoring: Bm25
) -> tuple[np.ndarray, dict[str, pa.Array | np.ndarray]]:
    """Index `texts`, returning each stratum's normaliser and the columns `term`, `df`, `runs` and `places` (postings)."""
    data, offsets = to_byte_buffer(texts)
    words = Words.of(to_binary_array(_CASE_FOLD_TABLE[data], offsets).view(pa.string()))
    normalisers, strata = np.unique(
        scoring.normalisers(words.counts), return_inverse=True
    )

    term_doc_pairs, tf = np.unique(
        words.codes.astype(np.int64) * len(texts) + words.owners, return_counts=True
    )
    term_ids, doc_indices = np.divmod(term_doc_pairs, len(texts))
    list_ids = term_ids * len(normalisers) + strata[doc_indices]
    sort_keys = list_ids * (tf.max(initial=0) + 1) + tf
    order = np.argsort(sort_keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))

    run_heads = order[run_starts]
    runs = np.empty(len(run_starts), RUN_DTYPE)
    runs["stratum"], runs["tf"], runs["size"] = (
        strata[doc_indices[run_heads]],
        tf[run_heads],
        np.diff(run_starts, append=len(order)),
    )
    run_offsets = np.searchsorted(
        term_ids[run_heads], np.arange(len(words.distinct) + 1)
    )
    doc_freqs = row_sums(runs["size"].astype(np.int64), run_offsets)
    postings = to_binary_array(
        doc_indices[order].astype(POSTING_DTYPE), lengths_to_offsets(doc_freqs)
    )
    return normalisers, {
        "term": words.distinct,
        "df": doc_freqs,
        "runs": to_binary_array(runs, run_offsets),
        "places": postings,
    }


class Segment:
    """The `build_postings` output for a set of terms in one segment. `visited` counts the strata scored so far."""

    def __init__(
        self,
        runs: pa.Array,
        places: pa.Array,
        normalisers: np.ndarray,
        size: int,
        scoring: Bm25,
    ):
        data, run_offsets = to_byte_buffer(runs)
        run_table = data.view(RUN_DTYPE)
        run_offsets = run_offsets // RUN_DTYPE.itemsize
        strata = run_table["stratum"].astype(np.int64)
        run_sizes = run_table["size"].astype(np.int64)
        stratum_tf_pairs, run_to_pair = np.unique(
            strata << 32 | run_table["tf"], return_inverse=True
        )
        impacts = scoring.impacts(
            stratum_tf_pairs & 0xFFFFFFFF, normalisers[stratum_tf_pairs >> 32]
        )[run_to_pair]

        # A list holds the postings of one term in one stratum. Its last run has the highest term frequency.
        is_last_run = np.diff(strata, append=-1) != 0
        is_last_run[run_offsets[1:] - 1] = True
        last_runs = np.flatnonzero(is_last_run)
        self._term_lists = np.searchsorted(last_runs, run_offsets)
        self._list_strata = strata[last_runs]
        self._list_peaks = impacts[last_runs]
        self._list_postings = np.append(0, np.cumsum(run_sizes)[last_runs])
        self._places = to_byte_buffer(places)[0].view(POSTING_DTYPE)
        self._impacts = np.repeat(impacts, run_sizes)
        self._strata, self._size = len(normalisers), size
        self.visited = 0

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` documents scoring at least `min_score`, breaking ties by index.

        Strata are scored in descending order of upper bound, stopping once none can reach the current k-th score.
        """
        list_counts = self._term_lists[terms + 1] - self._term_lists[terms]
        list_ids = concat_ranges(self._term_lists[terms], list_counts)
        weights = np.repeat(weights, list_counts)
        strata = self._list_strata[list_ids]
        upper_bounds = np.zeros(self._strata, np.int64)
        scores = np.zeros(self._size, np.int64)
        np.add.at(upper_bounds, strata, weights * self._list_peaks[list_ids])

        pending = np.argsort(-upper_bounds)
        batch_size = _BATCH_GROWTH_FACTOR
        while len(pending := pending[upper_bounds[pending] >= min_score]):
            in_batch = np.zeros(self._strata, bool)
            in_batch[pending[:batch_size]] = True
            self._add(scores, list_ids[in_batch[strata]], weights[in_batch[strata]])
            self.visited += len(pending[:batch_size])
            if len(candidate_scores := scores[scores >= min_score]) >= k:
                min_score = np.partition(candidate_scores, -k)[-k]
            pending = pending[batch_size:]
            batch_size = batch_size * _BATCH_GROWTH_FACTOR
        hits = np.flatnonzero(scores >= min_score)
        hits = hits[np.argsort(-scores[hits], kind="stable")[:k]]
        return hits, scores[hits]

    def _add(
        self, scores: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> None:
        sizes = self._list_postings[list_ids + 1] - self._list_postings[list_ids]
        postings = concat_ranges(self._list_postings[list_ids], sizes)
        np.add.at(
            scores,
            self._places[postings].astype(np.intp),
            np.repeat(weights, sizes) * self._impacts[postings],
        )
