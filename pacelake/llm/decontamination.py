"""Detect benchmark items in documents, including copies with substituted, inserted or deleted words.

Texts are compared word by word, ignoring case and punctuation. Item-sized sliding windows over a document are looked
up by their CGK hash keys, and each candidate is verified by its exact edit distance to the full item. There are no
false positives, verbatim copies are always found, and edited copies are found at the configured recall.
"""

import math
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.llm.arrays import (
    lengths_to_offsets,
    find,
    splitmix64,
    concat_ranges,
    row_sums,
)
from pacelake.llm.cgk import Walks
from pacelake.llm.tasks import BroadcastModel, clean_text, apply_text_udf, stored
from pacelake.llm.words import Words
from pacelake.session import new_work_dir
from pacelake.sources.folders import Folder

# CGK random walks diverge on long strings, so longer items are looked up by segment. At least one segment of a match
# has few enough edits to be found.
MAX_WINDOW_SIZE = 64

_KEY_BATCH_SIZE = 1 << 16
_CANDIDATES_AT_ONCE = 1 << 18
_PAIRS_AT_ONCE = 1 << 20
# Hash partitioning fills pools unevenly. With this headroom, few overflow into a second block, which costs another pass.
_POOL_FILL_RATIO = 0.9


@dataclass(frozen=True)
class ContaminationConfig:
    """Match threshold and search settings for contamination detection.

    A passage matches if its edit distance is at most `edit_share` of the item's word count, rounded down. `recall`
    applies to passages exactly at that threshold; closer matches have higher recall. The benchmark is indexed in
    blocks of up to roughly `block_bytes`, and each block requires one pass over the documents.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    block_bytes: int = 8 << 20
    seed: int = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return a `contaminated` flag for each document and its `matches` against `benchmark` (item_id, text).

    Each match contains the `item_id`, the minimum `edits` over all passages, and the word offset at which the first
    such passage ends. Document text is never shuffled. Items and documents that are null or have no words match
    nothing. Each benchmark row is matched independently, even if its id is null or duplicated.

    Texts are never truncated. Every input row produces an output row, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark, config).select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_matches"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    return (
        _with_matches(docs, benchmark, config)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def closest_passage(item: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance between `item` and any span of `text`, and the end of the first such span.

    Uses Myers' bit-parallel algorithm. Each column of the distance matrix is stored as bit vectors of its positive and
    negative vertical deltas (`vp`, `vn`); `hp` and `hn` are the horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(item):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    column_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vp, vn, distance = column_mask, 0, len(item)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & column_mask
        vn = d0 & hp << 1 & column_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemIndex:
    """Search index over one block of benchmark items. Items with identical text are indexed once."""

    def __init__(self, item_ids: list, texts: list[str], config: ContaminationConfig):
        ids_by_text: dict[str, list] = {}
        for item_id, text in zip(item_ids, texts):
            ids_by_text.setdefault(text, []).append(item_id)
        words = Words.terms(pa.array(list(ids_by_text), pa.string()))
        self._item_ids = list(ids_by_text.values())
        self._vocabulary = words.distinct
        self._symbols = words.codes.astype(np.int64)
        self._bounds = words.bounds
        self._lengths = words.counts
        self._allowed = np.floor(config.edit_share * self._lengths + 1e-9).astype(
            np.int64
        )

        num_segments = np.maximum(1, -(-self._lengths // MAX_WINDOW_SIZE))
        window_sizes = np.array(
            [
                _window_size(length)
                for length in (self._lengths // num_segments).tolist()
            ]
        )
        self._tables = []
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            items = np.flatnonzero(window_sizes == size)
            # Windows are contiguous from the start of the item; the last one is shifted back to align with its end.
            window_counts = -(-self._lengths[items] // size)
            window_items = np.repeat(items, window_counts)
            offsets = np.minimum(
                concat_ranges(0, window_counts) * size,
                self._lengths[window_items] - size,
            )
            windows = self._symbols[
                (self._bounds[window_items] + offsets)[:, None] + np.arange(size)
            ]
            max_edits = int((self._allowed[items] // num_segments[items]).max())
            self._tables.append(
                _WindowHashTable(windows, window_items, offsets, max_edits, config)
            )

        # Bitmask per hashed word bigram: one bit per table, set if any window in that table contains the bigram.
        self._pair_tables = np.zeros(
            1 << (16 * len(self._symbols)).bit_length(), np.uint32
        )
        for table_index, table in enumerate(self._tables):
            self._pair_tables[self._pair_slots(table.windows)] |= np.uint32(
                1 << table_index
            )
        # The same hash slots, offset by item index, record whether that item contains the bigram.
        self._item_pairs = np.zeros(len(self._pair_tables) + len(self._lengths), bool)
        self._item_pairs[self._pair_slots(self._symbols) + words.owners[:-1]] = True

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return (item id, edit distance, end offset) for every item found in each text."""
        words = Words.terms(texts)
        # Out-of-vocabulary words match nothing. Pad each text with them so windows can extend past its boundaries.
        starts = words.bounds[:-1] + 2 * MAX_WINDOW_SIZE * np.arange(1, len(texts) + 1)
        stream = np.full(
            words.bounds[-1] + 2 * MAX_WINDOW_SIZE * (len(texts) + 1),
            len(self._vocabulary),
        )
        stream[concat_ranges(starts, words.counts)] = words.places_in(self._vocabulary)[
            words.codes
        ]

        best: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
        for text_index, item, start, end in self._stretches(
            stream, starts, starts + words.counts
        ):
            symbols = self._symbols[self._bounds[item] : self._bounds[item + 1]]
            edits, end_offset = closest_passage(
                symbols.tolist(), stream[start:end].tolist()
            )
            if edits <= self._allowed[item]:
                match = (edits, start + end_offset - int(starts[text_index]))
                best[text_index][item] = min(match, best[text_index].get(item, match))
        return [
            [
                (item_id, *match)
                for item, match in hits.items()
                for item_id in self._item_ids[item]
            ]
            for hits in best
        ]

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        bigram_hashes = splitmix64(symbols[..., :-1] << 32 | symbols[..., 1:])
        return (bigram_hashes & np.uint64(len(self._pair_tables) - 1)).view(np.int64)

    def _stretches(
        self, stream: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (text index, item index, start, end) for each candidate span to verify, merging overlapping spans."""
        in_vocab = stream < len(self._vocabulary)
        slots = self._pair_slots(stream)
        table_masks = self._pair_tables[slots] * (in_vocab[:-1] & in_vocab[1:])
        bigram_hits = np.flatnonzero(table_masks)
        for table_index, table in enumerate(self._tables):
            window_starts = table.possible_starts(
                bigram_hits[table_masks[bigram_hits] >> table_index & 1 == 1], in_vocab
            )
            for positions, items, offsets in table.candidates(stream, window_starts):
                text_indices = np.searchsorted(ends, positions, "right")
                margin = self._allowed[items] + table.size
                start = np.maximum(positions - offsets - margin, starts[text_indices])
                end = np.minimum(
                    positions - offsets + self._lengths[items] + margin,
                    ends[text_indices],
                )
                items, start, end = _merge_intervals(items, start, end, len(stream))
                spans = np.stack(
                    [np.searchsorted(ends, start, "right"), items, start, end], axis=1
                )
                for batch in _batch_by_size(end - start, _PAIRS_AT_ONCE):
                    yield from spans[batch][
                        self._may_hold(slots, items[batch], start[batch], end[batch])
                    ].tolist()

    def _may_hold(
        self, slots: np.ndarray, items: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the spans that share enough bigrams with their item to be within the allowed edits.

        Chance key collisions grow with the number of items. This filter rejects nearly all of them before the exact
        edit distance is computed.
        """
        bigram_counts = end - first - 1
        shared = self._item_pairs[
            slots[concat_ranges(first, bigram_counts)] + np.repeat(items, bigram_counts)
        ].astype(np.int32)
        return (
            row_sums(shared, lengths_to_offsets(bigram_counts))
            >= self._lengths[items] - 1 - 2 * self._allowed[items]
        )


class _WindowHashTable:
    """CGK hash table over item windows of a single size, for matches with at most `max_edits` edits."""

    def __init__(
        self,
        windows: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
        max_edits: int,
        config: ContaminationConfig,
    ):
        self.windows = windows
        self.size = windows.shape[1]
        self._items = items
        self._offsets = offsets
        self._edits = max_edits
        self._walks = Walks.reaching(
            config.recall,
            self.size,
            max_edits,
            np.random.default_rng([config.seed, self.size]),
        )
        self._at_once = _KEY_BATCH_SIZE // len(self._walks)
        batch_starts = range(0, len(windows), self._at_once)
        keys = np.concatenate(
            [
                self._walks.keys(windows[start : start + self._at_once])
                for start in batch_starts
            ]
        ).ravel()
        order = np.argsort(keys)
        self._keys, self._key_windows = keys[order], (order // len(self._walks)).astype(
            np.int32
        )

    def possible_starts(
        self, bigram_hits: np.ndarray, in_vocab: np.ndarray
    ) -> np.ndarray:
        """Return the start positions of windows that contain enough `bigram_hits` to be worth embedding.

        An edit breaks at most two bigrams, so this filter has no false negatives. If the allowed edits could break
        every bigram, in-vocabulary words are counted instead.
        """
        hits = bigram_hits
        min_hits = self.size - 1 - 2 * self._edits
        if min_hits < 1:
            hits = np.flatnonzero(in_vocab)
            min_hits = max(1, self.size - self._edits)
        earliest = hits[min_hits - 1 :] - (self.size + self._edits - 1)
        latest = hits[: len(earliest)]
        earliest = np.maximum(earliest, latest - self.size + 1)
        non_empty = np.flatnonzero(earliest <= latest)
        earliest = earliest[non_empty]
        latest = latest[non_empty]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return concat_ranges(earliest, latest - earliest + 1)

    def candidates(
        self, stream: np.ndarray, places: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (positions, items, window offsets) for the windows at `places` that share a key with an item window."""
        for batch in np.split(places, range(self._at_once, len(places), self._at_once)):
            keys = self._walks.keys(
                stream[batch[:, None] + np.arange(self.size)]
            ).ravel()
            hits, key_starts = find(self._keys, keys)
            counts = np.searchsorted(self._keys, keys[hits], "right") - key_starts
            for chunk in _batch_by_size(counts, _CANDIDATES_AT_ONCE):
                positions = np.repeat(
                    batch[hits[chunk] // len(self._walks)], counts[chunk]
                )
                window_indices = self._key_windows[
                    concat_ranges(key_starts[chunk], counts[chunk])
                ]
                yield positions, self._items[window_indices], self._offsets[
                    window_indices
                ]


@dataclass
class _StoredIndex:
    """An `ItemIndex` serialized to storage that is accessible to all executors."""

    uri: str

    def write(self, index: ItemIndex) -> None:
        fs, path = FileSystem.from_uri(self.uri)
        with fs.open_output_stream(path) as file:
            file.write(cloudpickle.dumps(index))

    @cached_property
    def index(self) -> ItemIndex:
        fs, path = FileSystem.from_uri(self.uri)
        with fs.open_input_file(path) as file:
            return pickle.loads(file.read())


def _batch_by_size(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split the indices of `sizes` into consecutive batches whose sum, excluding the last entry, is below `limit`."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return np.split(np.arange(len(sizes)), split_points) if len(sizes) else []


def _merge_intervals(
    items: np.ndarray, first: np.ndarray, end: np.ndarray, stride: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping intervals that belong to the same item. All positions must be less than `stride`."""
    first, end = (np.sort(items * stride + positions) for positions in (first, end))
    is_start = np.append(True, first[1:] > end[:-1])
    return *np.divmod(first[is_start], stride), end[np.roll(is_start, -1)] % stride


def _window_size(num_words: int) -> int:
    """Round a length down to its three most significant bits, so items of similar length share CGK walks."""
    shift = max(0, num_words.bit_length() - 3)
    return num_words >> shift << shift


def _match_schema(benchmark: DataFrame) -> str:
    return f"struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, edits: long, end_word: long>"


def _build_index_blocks(
    benchmark: DataFrame, config: ContaminationConfig
) -> list[_StoredIndex]:
    """Hash-partition items into pools, which executors split into blocks and index. Only file names are collected."""
    spark = benchmark.sparkSession
    size_col = (F.octet_length("text").cast("long") + 8).alias("size")
    items = stored(
        benchmark.select("item_id", clean_text())
        .groupBy("item_id", "text")
        .count()
        .select("*", size_col)
    )
    total_bytes = items.agg(F.sum("size")).first()[0]
    if not total_bytes:
        return []
    num_pools = (
        1
        if total_bytes <= config.block_bytes
        else math.ceil(total_bytes / (_POOL_FILL_RATIO * config.block_bytes))
    )
    folder = Folder(spark, new_work_dir(spark))
    folder.create()
    base_uri = folder.uri()

    def index_pool(pool: pa.Table) -> pa.Table:
        # Sort for determinism: the keys depend on the order of the texts, which a shuffle does not preserve.
        pool, file_names = pool.sort_by("text"), []
        for block_indices in _batch_by_size(
            pool["size"].to_numpy(), config.block_bytes
        ):
            rows = pool.take(block_indices).to_pylist()
            item_ids, texts = (
                [row[name] for row in rows for _ in range(row["count"])]
                for name in ("item_id", "text")
            )
            # Each task attempt uses unique file names, so the result never references a partially written file.
            file_names.append(uuid.uuid4().hex)
            _StoredIndex(f"{base_uri}/{file_names[-1]}").write(
                ItemIndex(item_ids, texts, config)
            )
        return pa.table({"name": file_names})

    grouped = items.withColumn(
        "pool", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_pools))
    ).groupBy("pool")
    return [
        _StoredIndex(f"{base_uri}/{row.name}")
        for row in grouped.applyInArrow(index_pool, "name string").collect()
    ]


def _iter_match_columns(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[Column]:
    """Yield one column expression per index block, containing that block's matches in `text`."""
    if not (0 <= config.edit_share < 0.5 and 0 < config.recall < 1):
        raise ValueError(
            "edit_share must be at least 0 and below 0.5, and recall between 0 and 1."
        )

    def build_match_column(block: BroadcastModel[_StoredIndex]) -> Column:
        schema = f"matches array<{_match_schema(benchmark)}>"
        return apply_text_udf(
            lambda texts: {"matches": block.get().index.matches(texts)}, schema
        )["matches"]

    for block in _build_index_blocks(benchmark, config):
        yield build_match_column(BroadcastModel(benchmark.sparkSession, block))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each input row as a `row` struct with its `matches`.

    Matches are materialized for every index block except the last, so a worker holds only one block at a time.
    """
    empty_array = F.array().cast(f"array<{_match_schema(benchmark)}>")
    digest = F.sha2(clean_text(), 256).alias("digest")
    match_columns = _iter_match_columns(benchmark, config)
    block_dfs = []
    matches = next(match_columns, empty_array)
    for next_matches in match_columns:
        block_dfs.append(
            stored(
                docs.select(digest, matches.alias("earlier"))
                .where("size(earlier) > 0")
                .distinct()
            )
        )
        matches = next_matches
    rows = docs.select(F.struct("*").alias("row"), digest, matches.alias("matches"))
    if not block_dfs:
        return rows
    merged_matches = F.flatten(F.collect_list("earlier")).alias("earlier")
    earlier_df = stored(
        reduce(DataFrame.union, block_dfs).groupBy("digest").agg(merged_matches)
    )
    return rows.join(earlier_df, "digest", "left").withColumn(
        "matches", F.concat(F.coalesce("earlier", empty_array), "matches")
    )
