"""Score documents by masked pseudo-likelihood: how well each token is predicted from its left and right context.

A token is a run of letters and digits, or any other single character. The vocabulary is built from the whole
corpus. Documents are hash-partitioned into shards, whose number scales with the corpus size. In each epoch, every
shard trains the network on a new subset of its documents, and the resulting weights are averaged.

The network predicts frequent tokens directly. For a rare token it predicts the suffix class and then the prefix
class; within that pair, the token's probability is proportional to its count. Counts for all tokens are kept in a
materialised table, which grows with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.llm.arrays import (
    to_byte_buffer,
    to_binary_array,
    concat_ranges,
    row_sums,
    hash_strings,
)
from pacelake.llm.tasks import (
    Batches,
    Columns,
    BroadcastModel,
    clean_text,
    apply_text_udf,
    reduce_partitions,
    stored,
    iter_text_blocks,
)
from pacelake.llm.window_network import (
    NUM_PREFIX_CLASSES,
    MEMBER_BITS,
    ForwardPass,
    Trainer,
    Weights,
    init_weights,
    encode_rare_symbols,
)
from pacelake.llm.words import BLOCK_BYTES, Words, iter_blocks
from pacelake.operators.joins import join_dimension

# The activations for this many tokens fit in the CPU cache.
_SCORING_BATCH_SIZE = 2048
_SYMBOL_DTYPE = np.dtype("<u4")
_NUM_BYTE_BIGRAMS = 256 * 256
_BATCHES_PER_SORT = 32
# Number of top token counts to broadcast, which keeps most tokens out of the join. Does not affect scores.
_COUNTS_AT_HAND = 1 << 18
# Logarithms and weights are summed as fixed-point integers, so results do not depend on shuffle order.
_LOG_PROB_SCALE = 1 << 24
_WEIGHT_SCALE = 1 << 24

_ENCODED_SCHEMA = "symbols binary, n_rare_tokens long, log_shares double, to_look_up array<struct<token: string, uses: long>>"
_SCORE_SCHEMA = "n_tokens long, n_rare_tokens long, log_likelihood double"
_TOKEN_COUNT_SCHEMA = pa.schema({"token": pa.string(), "count": pa.int64()})


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    The network sees `reach` context tokens on each side and distinguishes `groups` squared symbols. Of those,
    `endings` are suffix classes that rare tokens share based on their last two characters, and each of the others is
    one frequent token. Every token in the corpus is masked and predicted once: the `epochs` train on disjoint subsets
    of the documents. Tokens are shuffled within pools of about `pool_tokens`.
    """

    reach: int = 2
    groups: int = 64
    endings: int = 512
    width: int = 16
    hidden: int = 32
    epochs: int = 4
    pool_tokens: int = 1 << 17
    batch: int = 1024
    rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.endings <= self.groups**2 < 1 << MEMBER_BITS:
            raise ValueError(
                f"The square of groups must be at least endings, and below {1 << MEMBER_BITS}."
            )


@dataclass
class Vocabulary:
    """Lookup tables for encoding texts. `at_hand` holds the top token counts, starting with the `frequent` tokens.

    The other fields describe rare tokens, whose class is a (suffix, prefix) pair: the observed count per class, the
    count reserved for unseen tokens per class, and the log-probabilities of each class and each byte bigram.
    """

    frequent: pa.Array
    at_hand: pa.Table
    class_counts: np.ndarray
    unseen_counts: np.ndarray
    class_log_chances: np.ndarray
    pair_log_chances: np.ndarray

    @property
    def endings(self) -> int:
        """The number of suffix classes shared by rare tokens."""
        return len(self.class_counts)

    def encode(self, texts: pa.Array) -> Columns:
        """Encode each text as binary `symbols`, `n_rare_tokens` and `log_shares` (summed in-class log-probabilities).

        Suffix classes take the lowest symbol ids. A token missing from `at_hand` gets a placeholder count of 1 and is
        listed in `to_look_up`: the log of its actual count must be added later for each occurrence.
        """
        tokens = Words.tokens(texts)
        ranks = self._places(tokens.distinct)
        classes = _affix_classes(tokens.distinct, self.endings)
        is_rare = (ranks >= len(self.frequent)).astype(np.int64)
        symbols = np.where(
            is_rare,
            encode_rare_symbols(*classes, hash_strings(tokens.distinct)),
            self.endings + ranks,
        )
        counts = np.append(self.at_hand["count"].to_numpy(), 1)[ranks]
        return {
            "symbols": to_binary_array(
                symbols.astype(_SYMBOL_DTYPE)[tokens.codes], tokens.bounds
            ),
            "n_rare_tokens": tokens.total(is_rare),
            "log_shares": tokens.total(
                is_rare
                * np.log(counts / (self.class_counts + self.unseen_counts)[classes])
            ),
            "to_look_up": _count_token_occurrences(tokens, ranks == len(self.at_hand)),
        }

    def _places(self, distinct_tokens: pa.Array) -> np.ndarray:
        """Return each token's row index in `at_hand`, or the row count if it is missing.

        The hash table is built on the block's tokens, since they are the smaller side.
        """
        matches = (
            pc.index_in(self.at_hand["token"], distinct_tokens)
            .fill_null(len(distinct_tokens))
            .to_numpy()
        )
        ranks = np.full(len(distinct_tokens) + 1, len(matches))
        ranks[matches] = np.arange(len(matches))
        return ranks[:-1]

    def unseen_log_counts(self, tokens: pa.Array) -> np.ndarray:
        """Return the log of each token's share of the count reserved for unseen tokens in its class.

        The share comes from a byte bigram model over the token and a trailing space. It is conditioned on the class,
        which the network already predicts.
        """
        (bigrams, offsets), classes = _byte_bigrams(tokens), _affix_classes(
            tokens, self.endings
        )
        log_probs = np.minimum(
            row_sums(self.pair_log_chances.take(bigrams), offsets)
            - self.class_log_chances[classes],
            0,
        )
        return np.log(self.unseen_counts[classes]) + log_probs


@dataclass
class Network:
    """The network weights, which are bounded in size and broadcast to every task, and the context size per side."""

    weights: Weights
    reach: int

    def windows(
        self, symbols: np.ndarray, offsets: np.ndarray, indices: np.ndarray, batch: int
    ) -> Iterator[tuple]:
        """Yield batches of (context, target) symbols for the tokens at `indices`. Windows never cross texts."""
        positions = concat_ranges(
            offsets[:-1] + self.reach * np.arange(1, len(offsets)), np.diff(offsets)
        )
        padded = np.full(
            len(positions) + self.reach * len(offsets),
            len(self.weights["embeddings"]) - 1,
        )
        padded[positions] = symbols
        context_offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)
        for start in range(0, len(indices), batch):
            masked = positions[indices[start : start + batch]]
            yield padded.take(np.add.outer(context_offsets, masked)).T, padded[masked]

    def score(self, encoded: Columns) -> Columns:
        """Return each encoded text's token count, rare token count and log-likelihood before count lookups."""
        token_counts, log_likelihoods = [], []
        for symbols, offsets in map(_unpack_symbols, iter_blocks(encoded["symbols"])):
            windows = self.windows(
                symbols, offsets, np.arange(len(symbols)), _SCORING_BATCH_SIZE
            )
            log_probs = np.concatenate(
                [
                    [],
                    *(
                        ForwardPass(self.weights, *window).log_chances
                        for window in windows
                    ),
                ]
            )
            token_counts.append(np.diff(offsets))
            log_likelihoods.append(row_sums(log_probs, offsets))
        return {
            "n_tokens": np.concatenate(token_counts),
            "n_rare_tokens": encoded["n_rare_tokens"],
            "log_likelihood": np.concatenate(log_likelihoods)
            + np.asarray(encoded["log_shares"]),
        }


@dataclass
class MaskedModel(Network):
    """A trained network with its vocabulary and the materialised `counts` (token, count) for the training corpus."""

    vocabulary: Vocabulary
    counts: DataFrame


def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train a masked model on all documents. Shuffles token counts, encoded texts and weights.

    The model does not depend on the input partitioning. Duplicate rows (same id and text) all contribute to token
    counts but are deduplicated for training. If the corpus has no tokens, the model predicts a uniform distribution.
    """
    return _encode_and_train(docs, training)[1]


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each document's `log_likelihood`, summed over its tokens in nats, and per-token `pseudo_perplexity`.

    A rare token is scored by its class probability and its share of that class's count. Only unseen tokens are also
    scored by the byte bigram model, so that gibberish gets a low likelihood. Null or blank text has a log-likelihood
    of 0 and a null perplexity. Only each document's rarest tokens and the scores are shuffled, not the text.

    Text is never truncated. Every row gets a result, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives an empty result.
    """
    vocabulary_bc = BroadcastModel(docs.sparkSession, model.vocabulary)

    def estimate_log_counts(tokens: pa.Array) -> pa.Array:
        return pa.array(vocabulary_bc.get().unseen_log_counts(tokens.cast(pa.string())))

    log_count = F.coalesce(
        F.log("count"), F.arrow_udf(estimate_log_counts, "double")("token")
    )
    return _score_encoded(_encode_documents(docs, model.vocabulary), model, log_count)


def train_and_score(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `docs` and score them as `score_documents` does. They are encoded once and have no unseen tokens."""
    return _score_encoded(*_encode_and_train(docs, training), F.log("count"))


def _score_encoded(
    encoded: DataFrame, model: MaskedModel, log_count: Column
) -> DataFrame:
    """Score encoded documents. `log_count` is evaluated on each looked-up `token` and its `count` (null if unseen)."""
    network_bc = BroadcastModel(
        encoded.sparkSession, Network(model.weights, model.reach)
    )

    def score_batch(rows: pa.Array) -> pa.Array:
        return pa.record_batch(
            network_bc.get().score(pa.RecordBatch.from_struct_array(rows))
        ).to_struct_array()

    score_col = F.arrow_udf(score_batch, _SCORE_SCHEMA).asNondeterministic()(
        F.struct("symbols", "n_rare_tokens", "log_shares")
    )
    predictions_df = encoded.select("row", "doc_id", score_col.alias("scored")).select(
        "row", "doc_id", "scored.*"
    )
    # Force a sort-merge join: the compressed counts table can look small enough to broadcast when it is far too large.
    occurrences_df = encoded.select("row", F.inline("to_look_up")).join(
        model.counts.hint("merge"), "token", "left"
    )
    scaled_log_count = F.col("uses") * F.rint(log_count * _LOG_PROB_SCALE).cast("long")
    log_counts_df = occurrences_df.groupBy("row").agg(
        (F.sum(scaled_log_count) / _LOG_PROB_SCALE).alias("log_counts")
    )
    log_likelihood = (
        F.col("log_likelihood") + F.coalesce("log_counts", F.lit(0.0))
    ).alias("log_likelihood")
    scores_df = predictions_df.join(log_counts_df.hint("merge"), "row", "left").select(
        "doc_id", "n_tokens", "n_rare_tokens", log_likelihood
    )
    return scores_df.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and materialise the documents. Ids may be null or duplicated, so `row` is added as a surrogate key."""
    vocabulary_bc = BroadcastModel(docs.sparkSession, vocabulary)
    fields = apply_text_udf(
        lambda texts: vocabulary_bc.get().encode(texts), _ENCODED_SCHEMA
    ).alias("fields")
    encoded = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), fields)
    return stored(
        encoded.select(
            "doc_id", "key", "fields.*", F.monotonically_increasing_id().alias("row")
        )
    )


def _encode_and_train(
    docs: DataFrame, training: TrainingConfig
) -> tuple[DataFrame, MaskedModel]:
    block_counts_df = docs.select(clean_text()).mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts_df = stored(
        block_counts_df.groupBy("token").sum().toDF(*_TOKEN_COUNT_SCHEMA.names)
    )
    vocabulary, frequencies = _vocabulary(counts_df, training)
    encoded = _encode_documents(docs, vocabulary)
    shape = 2 * training.reach, training.width, training.hidden
    weights = init_weights(
        frequencies,
        vocabulary.class_counts + vocabulary.unseen_counts,
        *shape,
        training.seed,
    )
    network = Network(weights, training.reach)
    for epoch, (epoch_df, num_shards) in enumerate(
        _iter_epochs(encoded, frequencies.sum(), training)
    ):
        network = _train_epoch(epoch_df, num_shards, network, training, epoch)
    return encoded, MaskedModel(network.weights, training.reach, vocabulary, counts_df)


def _unpack_symbols(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of the encoded texts and the offsets of each text."""
    data, offsets = to_byte_buffer(encoded)
    return data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize


def _count_token_occurrences(tokens: Words, mask: np.ndarray) -> pa.Array:
    """Return a list of (token, occurrence count) per text, limited to the distinct tokens selected by `mask`."""
    positions = np.flatnonzero(mask[tokens.codes])
    doc_indices = np.searchsorted(tokens.bounds, positions, "right") - 1
    doc_token_pairs, counts = np.unique(
        doc_indices << 32 | tokens.codes[positions], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [tokens.distinct.take(doc_token_pairs & 0xFFFFFFFF), counts], ["token", "uses"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_token_pairs >> 32, np.arange(len(tokens.bounds))), entries
    )


def _affix_classes(tokens: pa.Array, endings: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's suffix class (last two characters, hashed) and prefix class (first character's hash and case)."""
    first_chars = pc.utf8_slice_codeunits(tokens, 0, 1)
    classes_per_case = NUM_PREFIX_CLASSES // 2
    suffix = (
        hash_strings(pc.utf8_slice_codeunits(tokens, -2)) % np.uint64(endings)
    ).astype(np.int64)
    prefix = (hash_strings(first_chars) % np.uint64(classes_per_case)).astype(np.int64)
    return suffix, prefix + classes_per_case * pc.utf8_is_upper(first_chars).to_numpy(
        zero_copy_only=False
    )


def _byte_bigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each token, padded with a space on both sides, and the offsets of each token."""
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(tokens, " ", ""))
    return np.roll(data, 1).astype(np.uint16) << 8 | data, offsets


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=-1, keepdims=True))


def _count_tokens(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        tokens = Words.tokens(block)
        yield pa.record_batch(
            [tokens.distinct, np.bincount(tokens.codes)], schema=_TOKEN_COUNT_SCHEMA
        )


def _count_spelling_features(token_counts: pa.Table, endings: int) -> np.ndarray:
    """Return the concatenation of byte bigram counts, singleton token counts per suffix, and counts per class."""
    tokens = token_counts["token"].combine_chunks()
    counts = token_counts["count"].to_numpy()
    (bigrams, offsets), (suffix, prefix) = _byte_bigrams(tokens), _affix_classes(
        tokens, endings
    )
    bigram_counts = np.bincount(
        bigrams, np.repeat(counts, np.diff(offsets)), _NUM_BYTE_BIGRAMS
    )
    class_counts = np.bincount(
        suffix * NUM_PREFIX_CLASSES + prefix, counts, endings * NUM_PREFIX_CLASSES
    )
    return np.concatenate(
        [bigram_counts, np.bincount(suffix, counts == 1, endings), class_counts]
    )


def _vocabulary(
    counts_df: DataFrame, training: TrainingConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and the smoothed count of each network symbol, indexed by group and member.

    Uses the Good-Turing estimate: unseen tokens are expected about as often as tokens seen exactly once.
    """
    endings = training.endings
    max_frequent = training.groups**2 - training.endings
    top_k = max(max_frequent, _COUNTS_AT_HAND)

    def merge(*summaries: tuple[pa.Table, np.ndarray]) -> tuple[pa.Table, np.ndarray]:
        tables, feature_counts = zip(*summaries)
        combined = pa.concat_tables(tables).combine_chunks()
        order = pc.sort_indices(
            combined, [("count", "descending"), ("token", "ascending")]
        )
        return combined.take(order[:top_k]), sum(feature_counts)

    def summarise_partition(batches: Batches) -> tuple[pa.Table, np.ndarray]:
        summary = (
            _TOKEN_COUNT_SCHEMA.empty_table(),
            np.zeros(_NUM_BYTE_BIGRAMS + (1 + NUM_PREFIX_CLASSES) * endings),
        )
        tables = (
            pa.Table.from_batches([batch]).cast(_TOKEN_COUNT_SCHEMA)
            for batch in batches
        )
        for chunk in batched(tables, _BATCHES_PER_SORT):
            summary = merge(
                summary,
                *((table, _count_spelling_features(table, endings)) for table in chunk),
            )
        return summary

    top_counts, all_features = reduce_partitions(counts_df, summarise_partition, merge)
    frequent = top_counts[:max_frequent]
    rare_features = all_features - _count_spelling_features(frequent, endings)
    bigram_counts, singleton_counts, class_counts = np.split(
        rare_features, [_NUM_BYTE_BIGRAMS, _NUM_BYTE_BIGRAMS + endings]
    )
    class_counts = class_counts.reshape(endings, NUM_PREFIX_CLASSES)
    suffix_counts = class_counts.sum(axis=1)
    prefix_log_probs = _smoothed_log_probs(class_counts)
    frequencies = (
        np.concatenate(
            [
                suffix_counts,
                frequent["count"].to_numpy(),
                np.zeros(max_frequent - len(frequent)),
            ]
        )
        + 0.5
    )
    unseen_counts = (singleton_counts[:, None] + 0.5) * np.exp(prefix_log_probs)
    log_probs = (
        _smoothed_log_probs(suffix_counts)[:, None] + prefix_log_probs,
        _smoothed_log_probs(bigram_counts.reshape(256, 256)).ravel(),
    )
    vocabulary = Vocabulary(
        frequent["token"].combine_chunks(),
        top_counts,
        class_counts,
        unseen_counts,
        *log_probs,
    )
    return vocabulary, frequencies.reshape(training.groups, -1)


def _iter_epochs(
    encoded: DataFrame, num_tokens: float, training: TrainingConfig
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each epoch's documents (`pool`, `symbols`), in one sorted partition per shard, and the number of shards.

    The number of shards and the number of pools per shard both grow with the square root of the corpus size.
    """
    if not training.epochs:
        return
    num_shards = math.ceil(
        math.sqrt(num_tokens / (training.pool_tokens * training.epochs))
    )
    key_counts_df = encoded.groupBy("key").agg(
        F.min("row").alias("first"), F.count("*").alias("copies")
    )
    deduped_df = join_dimension(
        encoded, stored(key_counts_df.where("copies > 1")), ["key"]
    ).where("row = nvl(first, row)")
    pooled_df = deduped_df.select(
        F.pmod("key", F.lit(training.epochs * num_shards**2)).alias("pool"),
        "key",
        "symbols",
    )
    for epoch in range(training.epochs):
        epoch_df = pooled_df.where(F.expr(f"pool DIV {num_shards**2}") == epoch)
        shard_id = (F.col("pool") % num_shards).cast("int")
        yield epoch_df.repartitionById(num_shards, shard_id).sortWithinPartitions(
            "pool", "key"
        ), num_shards


def _iter_pools(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    """Yield the id and encoded texts of each pool in a sorted partition, regardless of batch boundaries."""
    parts = (
        batch.filter(pc.equal(batch["pool"], pool_id))
        for batch in batches
        for pool_id in batch["pool"].unique()
    )
    for pool_id, pool_parts in groupby(parts, lambda part: part["pool"][0].as_py()):
        yield pool_id, pa.concat_arrays(
            [part["symbols"].cast(pa.binary()) for part in pool_parts]
        )


def _train_epoch(
    rows: DataFrame,
    num_shards: int,
    model: Network,
    training: TrainingConfig,
    epoch: int,
) -> Network:
    """Train each shard independently and average the weights, skipping shards with no tokens."""
    network_bc = BroadcastModel(rows.sparkSession, model)

    def train_shard(batches: Batches) -> tuple[int, Weights]:
        network = network_bc.get()
        trainer = Trainer(network.weights, training.rate / (1 + epoch))
        has_trained = False
        for pool_id, texts in _iter_pools(batches):
            symbols, offsets = _unpack_symbols(texts)
            shuffled_indices = np.random.default_rng(
                [training.seed, pool_id]
            ).permutation(len(symbols))
            for window in network.windows(
                symbols, offsets, shuffled_indices, training.batch
            ):
                trainer.step(*window)
                has_trained = True
        weights = trainer.weights if has_trained else {}
        return has_trained, {
            name: np.rint(values * _WEIGHT_SCALE).astype(np.int64)
            for name, values in weights.items()
        }

    def sum_weights(
        left: tuple[int, Weights], right: tuple[int, Weights]
    ) -> tuple[int, Weights]:
        return left[0] + right[0], {
            name: left[1].get(name, 0) + right[1].get(name, 0)
            for name in left[1] | right[1]
        }

    num_trained, sums = reduce_partitions(rows, train_shard, sum_weights, num_shards)
    means = {
        name: (values / (num_trained * _WEIGHT_SCALE)).astype(np.float32)
        for name, values in sums.items()
    }
    return replace(model, weights=means or model.weights)
