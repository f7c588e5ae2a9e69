"""Parse free-form chat transcripts into role-labelled turns and render them in a canonical format.

A hidden Markov model (HMM) has two states per role: a line either opens a turn or continues one. An additional state
covers a preamble, such as a title. Viterbi decoding labels all lines jointly, so a quoted marker can be overruled, and
speakers with unknown names or no markers get their roles from the order and shape of the turns. When a transcript has
two personal names, both assignments are decoded and the more likely one is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacelake.llm.arrays import lengths_to_offsets, row_sums
from pacelake.llm.tasks import (
    Batches,
    Columns,
    clean_text,
    apply_text_udf,
    reduce_partitions,
    iter_text_blocks,
)
from pacelake.llm.transcript_lines import (
    FEATURE_SIZES,
    MarkerMatch,
    Line,
    Speaker,
    observe,
)

ROLES = ("system", "user", "assistant")
PREAMBLE_STATE = 2 * len(ROLES)
NUM_STATES = PREAMBLE_STATE + 1
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Prior probabilities of a preamble, of the first speaker's role, and of each role-to-role transition.
PREAMBLE_PROB = 0.03
INITIAL_ROLE_PROBS = (0.15, 0.8, 0.05)
ROLE_TRANSITION_PROBS = ((0.02, 0.9, 0.08), (0.01, 0.04, 0.95), (0.01, 0.95, 0.04))

# Per-role emission probabilities of the speaker label on a turn's opening line, indexed by `Speaker`.
SPEAKER_EMISSION_PROBS = (
    (0.9, 1e-6, 1e-6, 0.005, 0.005, 0.01, 0.02),
    (1e-6, 0.6, 1e-6, 0.2, 0.01, 0.01, 0.15),
    (1e-6, 1e-6, 0.6, 0.01, 0.2, 0.01, 0.15),
)
# Emission probabilities by `MarkerMatch`, for opening lines and for continuation lines with and without a marker.
OPENING_MATCH_PROBS = (0.98, 0.015, 1e-4, 1e-9)
QUOTED_MATCH_PROBS = (1e-5, 0.004, 0.01, 1e-9)
PLAIN_MATCH_PROBS = (0.01, 0.2, 0.7, 0.05)
# Per-role turn length weights, binned by `SPAN_LENGTH_BINS`. Assistant turns tend to be longer.
TURN_LENGTH_WEIGHTS = (
    (1, 1, 1, 1, 1, 1, 1),
    (1, 1, 1, 1, 0.7, 0.4, 0.3),
    (0.6, 0.8, 1, 1, 1, 1, 1),
)

_CHAT_SCHEMA = (
    "n_turns long, turns array<struct<role: string, content: string>>, "
    "text string, assistant_spans array<struct<start: long, end: long>>, preamble string"
)


@dataclass
class RoleModel:
    """HMM parameters, stored as initial-state counts, transition counts and one emission count table per feature.

    State r opens a turn of role r, and state `len(ROLES)` + r continues it.
    """

    counts: list[np.ndarray]

    @classmethod
    def assumed(cls, prior_weight: float = 1000.0) -> "RoleModel":
        """Return the untrained prior model, with pseudocounts equivalent to `prior_weight` lines per state."""
        initial = np.concatenate(
            [INITIAL_ROLE_PROBS, np.zeros(len(ROLES)), [PREAMBLE_PROB]]
        )
        next_role = np.array(
            [*ROLE_TRANSITION_PROBS, *ROLE_TRANSITION_PROBS, INITIAL_ROLE_PROBS]
        )
        transitions = np.hstack(
            [0.3 * next_role, 0.7 * np.eye(len(ROLES) + 1)[[0, 1, 2, 0, 1, 2, 3]]]
        )
        continuation_probs = np.tile(QUOTED_MATCH_PROBS, (len(Speaker), 1))
        continuation_probs[Speaker.NOBODY] = PLAIN_MATCH_PROBS
        opening_probs = np.multiply.outer(SPEAKER_EMISSION_PROBS, OPENING_MATCH_PROBS)
        marker_probs = np.vstack(
            [opening_probs, [continuation_probs] * (NUM_STATES - len(ROLES))]
        ).reshape(NUM_STATES, len(Speaker) * len(MarkerMatch))
        tables = [
            initial,
            transitions,
            marker_probs,
            *(np.ones((NUM_STATES, size)) for size in FEATURE_SIZES[1:]),
        ]
        tables[-1][: len(ROLES)] = TURN_LENGTH_WEIGHTS
        return cls(
            [
                prior_weight * table / table.sum(axis=-1, keepdims=True)
                for table in tables
            ]
        )

    def likeliest_states(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run batched Viterbi decoding and return each line's state and its transcript's best-path log-probability.

        Ties resolve to the lowest state index.
        """
        with np.errstate(divide="ignore"):
            initial, transitions, *emissions = (
                np.log(table / table.sum(axis=-1, keepdims=True))
                for table in self.counts
            )
        scores = sum(table.T[values] for table, values in zip(emissions, features.T))
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        starts = offsets[order]
        num_active = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )

        scores[offsets[:-1][lengths > 0]] += initial
        backpointers = np.zeros(scores.shape, np.int8)
        for step in range(1, len(num_active)):
            lines = starts[: num_active[step]] + step
            path_scores = scores[lines - 1, :, None] + transitions
            backpointers[lines] = path_scores.argmax(axis=1)
            scores[lines] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for step in range(len(num_active) - 1, 0, -1):
            lines = starts[: num_active[step]] + step
            states[lines - 1] = backpointers[lines, states[lines]]
        return states, scores.max(axis=1)[np.repeat(offsets[1:] - 1, lengths)]

    def decode(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Viterbi states and the features, swapping a transcript's two names if that scores higher."""
        speakers = features[:, 0] // len(MarkerMatch)
        is_first, is_second = (
            (speakers == name).astype(int)
            for name in (Speaker.FIRST_NAME, Speaker.SECOND_NAME)
        )
        has_both = np.repeat(
            row_sums(is_first, offsets) * row_sums(is_second, offsets) > 0,
            np.diff(offsets),
        )
        swapped = features.copy()
        swapped[:, 0] += has_both * (is_first - is_second) * len(MarkerMatch)
        (states, score), (swapped_states, swapped_score) = (
            self.likeliest_states(variant, offsets) for variant in (features, swapped)
        )
        use_swapped = swapped_score > score
        return np.where(use_swapped, swapped_states, states), np.where(
            use_swapped[:, None], swapped, features
        )

    def count(self, transcripts: pa.Array) -> list[np.ndarray]:
        """Count the initial states, transitions and emissions along the transcripts' Viterbi paths."""
        _, features, offsets = _observed(transcripts)
        states, features = self.decode(features, offsets)
        first_lines = offsets[:-1][np.diff(offsets) > 0]
        later_lines = np.delete(np.arange(len(states)), first_lines)
        events = [
            (states[first_lines],),
            (states[later_lines - 1], states[later_lines]),
            *((states, values) for values in features.T),
        ]
        counts = [np.zeros_like(table) for table in self.counts]
        for table, indices in zip(counts, events):
            np.add.at(table, indices, 1)
        return counts

    def parse(self, transcripts: pa.Array) -> list[tuple[str, list[tuple[str, str]]]]:
        """Parse each transcript into its preamble and a list of (role, content) turns."""
        lines, features, offsets = _observed(transcripts)
        states = self.decode(features, offsets)[0].tolist()
        parsed = []
        for start, end in pairwise(offsets):
            preamble = "\n".join(
                line.text
                for line in lines[
                    start : start + states[start:end].count(PREAMBLE_STATE)
                ]
            )
            parsed.append(
                (
                    preamble.strip(),
                    list(_extract_turns(lines[start:end], states[start:end])),
                )
            )
        return parsed


def train_role_model(transcripts_df: DataFrame, rounds: int = 2) -> RoleModel:
    """Fit the model to the `transcript` column by unsupervised Viterbi training, starting from the prior."""
    texts_df = transcripts_df.select(clean_text("transcript"))
    model = RoleModel.assumed()
    for _ in range(rounds):
        model = RoleModel(
            _add_counts(RoleModel.assumed().counts, _aggregate_counts(texts_df, model))
        )
    return model


def format_transcripts(
    transcripts_df: DataFrame, model: RoleModel, keys: tuple[str, ...] = ("conv_id",)
) -> DataFrame:
    """Parse each `transcript` and return its `keys`, `turns`, canonical `text` and `assistant_spans`.

    Speaker markers and whitespace around each turn are stripped. A span holds the zero-based start and end character
    offsets in `text` of an assistant turn's content and closing tag, for use as a loss mask. A null or blank
    transcript yields no turns and an empty text. Text before the first turn is returned as `preamble`. Does not shuffle.

    Texts are never truncated. Every input row produces an output row, including duplicates and rows with a null key.
    Other columns are ignored, and empty input produces an empty result.
    """

    def format_block(texts: pa.Array) -> Columns:
        parsed = model.parse(texts)
        turns = [transcript_turns for _, transcript_turns in parsed]
        rendered = list(map(render, turns))
        return {
            "n_turns": list(map(len, turns)),
            "turns": turns,
            "text": [text for text, _ in rendered],
            "assistant_spans": [spans for _, spans in rendered],
            "preamble": [preamble for preamble, _ in parsed],
        }

    return transcripts_df.select(
        *keys, apply_text_udf(format_block, _CHAT_SCHEMA, "transcript").alias("chat")
    ).select(*keys, "chat.*")


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the turns as ChatML text, and the assistant spans. Tags in content are escaped to prevent turn injection."""
    parts, spans, offset = [], [], 0
    for role, content in turns:
        header = f"{TURN_START}{role}\n"
        body = content.replace("<|im_", "< |im_") + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def _observed(transcripts: pa.Array) -> tuple[list[Line], np.ndarray, np.ndarray]:
    lines_by_transcript = list(map(observe, transcripts.to_pylist()))
    lines = [
        line for transcript_lines in lines_by_transcript for line in transcript_lines
    ]
    features = np.array([line.features for line in lines], np.int64).reshape(
        -1, len(FEATURE_SIZES)
    )
    return (
        lines,
        features,
        lengths_to_offsets(np.array(list(map(len, lines_by_transcript)))),
    )


def _extract_turns(lines: list[Line], states: list[int]) -> Iterator[tuple[str, str]]:
    turn_starts = [index for index, state in enumerate(states) if state < len(ROLES)]
    for start, end in pairwise([*turn_starts, len(lines)]):
        turn_text = "\n".join(line.text for line in lines[start:end])
        yield ROLES[states[start]], turn_text[lines[start].marker_length :].strip()


def _add_counts(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.add, one, other))


def _aggregate_counts(texts_df: DataFrame, model: RoleModel) -> list[np.ndarray]:
    def count_partition(batches: Batches) -> list[np.ndarray]:
        counts = [np.zeros_like(table) for table in model.counts]
        for block in iter_text_blocks(batches):
            counts = _add_counts(counts, model.count(block))
        return counts

    return reduce_partitions(texts_df, count_partition, _add_counts)
