"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier reads a document's content and one its page metadata. In each round, both look through all documents,
and each hands those that it is surest of to the other as labelled examples. At the end both are calibrated on
labelled rows that they were not fitted to, and a third model weighs them against each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.llm.quality_views import (
    CONTENT,
    METADATA,
    FEATURE_WIDTH,
    to_feature_matrix,
    features,
)
from pacelake.llm.regression import Logistic, sigmoid
from pacelake.llm.tasks import (
    Batches,
    select_document_fields,
    reduce_partitions,
    stored,
)
from pacelake.operators.joins import bloom_filtered

VIEWS = (CONTENT, METADATA)
NUM_FOLDS = 3

_SCORE_COLUMNS = ("content_score", "metadata_score", "quality_score")

# Rows of features: those of poor documents, then those of good ones.
Examples = Sequence[np.ndarray]


@dataclass(frozen=True)
class CoTrainingConfig:
    """How the classifier is trained, and the least `quality_score` of a kept document.

    At most `max_labelled` labelled documents, chosen by hash, are collected for fitting. In round r, each view passes
    on up to r times `labels_per_round` distinct documents, in the labelled classes' proportions, of which it is at
    least as sure as `confidence`.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    max_labelled: int = 10_000
    rounds: int = 3
    labels_per_round: int = 400
    confidence: float = 0.9
    penalty: float = 0.1
    threshold: float = 0.5


@dataclass
class QualityModel:
    """The classifier and the calibration of each view, their combination, and how many pseudo-labels each was given."""

    classifiers: list[Logistic]
    calibrations: list[Logistic]
    combination: Logistic
    pseudo_labels: list[int]

    def scores(self, rows: np.ndarray) -> list[np.ndarray]:
        """The probability that each row is good: by its content, by its metadata and by both."""
        raw = [
            model.log_odds(_view_features(rows, view))
            for model, view in zip(self.classifiers, VIEWS)
        ]
        calibrated = _apply_calibration(self.calibrations, raw)
        return [
            sigmoid(odds).round(9)
            for odds in (*calibrated.T, self.combination.log_odds(calibrated))
        ]


def classify_quality(
    docs: DataFrame, labels: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Each document's `content_score`, `metadata_score` and `quality_score`, and whether it is `kept`.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for poor. Other values, null ids and ids with both labels
    are ignored. Without an example of each class, nothing can be learned: all scores are 0.5, which keeps every
    document by default. A null text is scored as an empty one, and an absent metadata column as a null one. Texts are
    read once and never shuffled.

    A text of any length is read whole. Every row gets a result, also a repeated one or one with a null id. Other
    columns are ignored, and an empty table gives an empty result. A score right at the threshold is kept.
    """
    described = extract_document_features(docs, training)
    return select_document_fields(
        described,
        _score_column(
            co_train(described, labels, training), F.col("features"), training
        ),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """The rows that `classify_quality` keeps, with all their columns.

    No text is joined. Those that pass a Bloom filter of the rejected ids are judged again, and all others stay.
    """
    described = extract_document_features(docs, training)
    model = co_train(described, labels, training)
    rejected = stored(
        described.where(
            ~_score_column(model, F.col("features"), training)["kept"]
        ).select("doc_id")
    )
    doubtful, settled = (
        bloom_filtered(docs, rejected, how) for how in ("left_semi", "left_anti")
    )
    return doubtful.where(
        _score_column(model, features(docs, training.metadata_columns), training)[
            "kept"
        ]
    ).union(settled)


def extract_document_features(
    docs: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """`doc_id` and the `features` of both views, stored for the rounds to read."""
    return stored(
        docs.select(
            "doc_id", features(docs, training.metadata_columns).alias("features")
        )
    )


def co_train(
    described: DataFrame,
    labels: DataFrame,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit the model to the result of `describe_documents`."""
    sample = F.broadcast(
        stored(_sample_labelled(described, labels, training.max_labelled))
    )
    once = (
        described.join(sample, "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
    )
    table = once.toArrow().sort_by("doc_id")
    rows = to_feature_matrix(table["features"].combine_chunks())
    labelled = [rows[table["quality"].to_numpy() == quality] for quality in (0, 1)]
    if not all(map(len, labelled)):
        return _neutral_model()

    unlabelled = described.join(sample, "doc_id", "left_anti").select("features")
    given: list[Examples] = [[rows[:0], rows[:0]] for _ in VIEWS]
    for number in range(1, training.rounds + 1):
        classifiers = [
            _fit_view(labelled, own, view, training) for own, view in zip(given, VIEWS)
        ]
        quotas = [
            -(-number * training.labels_per_round * len(own) // len(rows))
            for own in labelled
        ]
        given = _select_pseudo_labels(
            unlabelled, classifiers, quotas, training.confidence
        )[::-1]

    truth = np.repeat([0, 1], list(map(len, labelled)))
    held_out = [
        _out_of_fold_log_odds(labelled, own, view, training)
        for own, view in zip(given, VIEWS)
    ]
    calibrations = [_fit_platt_scaling(odds[:, None], truth) for odds in held_out]
    return QualityModel(
        [_fit_view(labelled, own, view, training) for own, view in zip(given, VIEWS)],
        calibrations,
        _fit_platt_scaling(_apply_calibration(calibrations, held_out), truth),
        [sum(map(len, own)) for own in given],
    )


def _sample_labelled(described: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    valid = labels.select(
        "doc_id", F.col("quality").try_cast("double").alias("quality")
    ).where("quality IN (0, 1)")
    agreed = (
        valid.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
    )
    present = agreed.join(described.select("doc_id").distinct(), "doc_id")
    return present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def _neutral_model() -> QualityModel:
    def blank(width: int) -> Logistic:
        return Logistic(np.zeros((width, 2)), np.zeros(2))

    return QualityModel(
        [blank(view.stop - view.start) for view in VIEWS],
        [blank(1), blank(1)],
        blank(2),
        [0, 0],
    )


def _view_features(rows: np.ndarray, view: slice) -> np.ndarray:
    return rows[:, view] / np.float32(255)


def _fit_view(
    labelled: Examples, given: Examples, view: slice, training: CoTrainingConfig
) -> Logistic:
    classes = [np.vstack(parts) for parts in zip(labelled, given)]
    targets = np.repeat(np.eye(2), list(map(len, classes)), axis=0)
    return Logistic.fit(
        _view_features(np.vstack(classes), view), targets, training.penalty
    )


def _out_of_fold_log_odds(
    labelled: Examples, given: Examples, view: slice, training: CoTrainingConfig
) -> np.ndarray:
    """The log-odds of each labelled row by a classifier that was fitted without it."""
    folds = [np.arange(len(rows)) % NUM_FOLDS for rows in labelled]
    rows = np.vstack(labelled)
    row_folds = np.concatenate(folds)
    odds = np.zeros(len(rows))
    for fold in range(NUM_FOLDS):
        model = _fit_view(
            [own[own_folds != fold] for own, own_folds in zip(labelled, folds)],
            given,
            view,
            training,
        )
        odds[row_folds == fold] = model.log_odds(
            _view_features(rows[row_folds == fold], view)
        )
    return odds


def _fit_platt_scaling(odds: np.ndarray, truth: np.ndarray) -> Logistic:
    """Platt scaling: its softened targets keep a few well separated rows from giving certainty."""
    poor, good = np.bincount(truth)
    chances = np.where(truth, (good + 1) / (good + 2), 1 / (poor + 2))
    return Logistic.fit(odds, np.stack([1 - chances, chances], axis=1), penalty=1.0)


def _apply_calibration(
    calibrations: list[Logistic], raw: list[np.ndarray]
) -> np.ndarray:
    return np.stack(
        [model.log_odds(odds[:, None]) for model, odds in zip(calibrations, raw)],
        axis=1,
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: list[Logistic],
    quotas: list[int],
    confidence: float,
) -> list[Examples]:
    """For each view and class, the distinct rows of all `unlabelled` ones that the view is surest of.

    A view passes on no row of which the other is still surer the other way, or they would trade their mistakes.
    """
    least = np.log(confidence / (1 - confidence))
    choices = [
        (teacher, *side)
        for teacher in range(len(VIEWS))
        for side in zip((-1, 1), quotas)
    ]

    def best(rows: np.ndarray, teacher: int, sign: int, quota: int) -> np.ndarray:
        odds = [
            (sign * model.log_odds(_view_features(rows, view))).round(6)
            for model, view in zip(classifiers, VIEWS)
        ]
        sureness = odds[teacher]
        sure = np.flatnonzero((sureness >= least) & (sum(odds) > 0))
        distinct = sure[
            np.unique(rows[sure].view(f"V{FEATURE_WIDTH}").ravel(), return_index=True)[
                1
            ]
        ]
        return rows[distinct[np.argsort(-sureness[distinct], kind="stable")[:quota]]]

    def merge(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
        return [
            best(np.vstack(both), *choice) for *both, choice in zip(one, other, choices)
        ]

    def summarise(batches: Batches) -> list[np.ndarray]:
        found = [np.zeros((0, FEATURE_WIDTH), np.uint8)] * len(choices)
        for batch in batches:
            found = merge(found, [to_feature_matrix(batch["features"])] * len(choices))
        return found

    found = reduce_partitions(unlabelled, summarise, merge)
    return [found[:2], found[2:]]


def _score_column(
    model: QualityModel, packed: Column, training: CoTrainingConfig
) -> Column:
    def judge(rows: pa.Array) -> pa.Array:
        scores = model.scores(to_feature_matrix(rows))
        return pa.StructArray.from_arrays(
            [*scores, scores[-1] >= training.threshold], [*_SCORE_COLUMNS, "kept"]
        )

    fields = ", ".join([*(f"{name} double" for name in _SCORE_COLUMNS), "kept boolean"])
    return F.arrow_udf(judge, fields).asNondeterministic()(packed)
