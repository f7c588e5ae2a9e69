"""Licence detection: a classifier predicts a family for each paragraph, and a template match must confirm it."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.llm.arrays import find, splitmix64
from pacelake.llm.license_notices import (
    NEGATION_CUES,
    HELD_OUT_DECLARATIONS,
    HELD_OUT_MENTIONS,
    LICENSE_NAMES,
    THIRD_PARTY_CUES,
    PROPRIETARY,
    ALL_RIGHTS_RESERVED,
    STANDARD_NOTICES,
    UNKNOWN,
    generate_examples,
    build_templates,
)
from pacelake.llm.regression import Logistic, SparseRows, log_softmax
from pacelake.llm.tasks import (
    Columns,
    BroadcastModel,
    clean_text,
    select_document_fields,
    apply_text_udf,
)
from pacelake.llm.words import Words

# (label, text) pairs.
LabelledExamples = Sequence[tuple[str, str]]

CLASSES = (UNKNOWN, *LICENSE_NAMES)
MAX_NGRAM_SIZE = 3

# A notice whose similarity is more than this below the document's best is treated as a mention of another licence.
RUNNER_UP_MARGIN = 0.1
# Minimum similarity for a notice to count as a verbatim match of its template.
VERBATIM_SIMILARITY = 0.99

# Split paragraphs at a line break that follows a sentence end or precedes a blank line. Wrapped lines stay together.
_PARAGRAPH_END = r"[.!?][ \t\r]*\n\s*|\n\s*\n"
# Matches a negated or third-party declaration, up to the end of its clause.
_NEGATED_OR_THIRD_PARTY_PATTERN = (
    rf"(?i)(?:(?:\b(?:{'|'.join(NEGATION_CUES)})|n['’]t)\s+(?:[\w/-]+\s+){{0,3}}"
    rf"|\b(?:{'|'.join(THIRD_PARTY_CUES)})\s+(?:[\w/-]+,?\s+){{1,5}})"
    r"(?:(?:re)?licen[sc]ed|released|(?:re)?distributed|available|published|provided|used)\s+under\b"
    r"(?s:.*?)(?:[.;!?](?:\s|$)|\b(but)\b|$)"
)
# Match headings that consist only of a licence name.
_LICENSE_TITLES = (
    re.sub("^(the|an?) ", "", name)
    for names in LICENSE_NAMES.values()
    for name in names
    if "License" in name.split()
)
_HEADING_PATTERN = (
    rf"(?i)^\W*(?:the )?({'|'.join(map(re.escape, _LICENSE_TITLES))})(?: \(\w+\))?\W*$"
)
_NOTICE_SCHEMA = "struct<paragraph: long, family: string, probability: double, similarity: double, template: string>"


class Notice(NamedTuple):
    """A confirmed notice, with its zero-based paragraph index, predicted family and matching template."""

    paragraph: int
    family: str
    probability: float
    similarity: float
    template: str


class LicenseClassifier:
    """Logistic regression over binary word n-gram features, with an unknown class for paragraphs with no known licence.

    Only n-grams seen in training are used, so surrounding text does not dilute a notice. The temperature and the
    bias of the unknown class are calibrated on held-out examples.
    """

    def __init__(
        self,
        training: LabelledExamples,
        held_out: LabelledExamples,
        wordings: LabelledExamples,
    ):
        self._template_families, self._templates = map(np.array, zip(*wordings))
        targets, paragraphs = _to_training_arrays(training)
        words = _tokenize_paragraphs(
            pa.concat_arrays([paragraphs, pa.array(self._templates)])
        )
        self._vocabulary = words.distinct
        self._ngrams = np.unique(self._hashed_ngrams(words)[1])
        self._model = Logistic.fit(self._features(paragraphs), targets, penalty=0.05)
        self._calibrate(held_out)

        # Weight template n-grams by inverse family frequency, so the licence name outweighs shared boilerplate.
        template_features = self._features(pa.array(self._templates))
        self._template_ngrams, ngram_indices = np.unique(
            template_features.columns, return_inverse=True
        )
        weights = np.zeros(
            (len(self._template_ngrams), len(self._templates)), np.float32
        )
        weights[ngram_indices, template_features.rows] = 1
        weights /= sum(
            weights[:, self._template_families == family].any(axis=1, keepdims=True)
            for family in LICENSE_NAMES
        )
        self._template_weights = weights / weights.sum(axis=0)

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return calibrated probabilities over `CLASSES` for each paragraph."""
        return np.exp(log_softmax(self._model.logits(self._features(paragraphs))))

    def scan(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> Columns:
        """Return each text's licence, conflict flag, confirmed notices and number of unconfirmed predictions."""
        paragraph_lists = pc.split_pattern_regex(texts, _PARAGRAPH_END)
        doc_indices = pc.list_parent_indices(paragraph_lists).to_numpy()
        doc_offsets = paragraph_lists.offsets.to_numpy()
        features = self._features(_normalize_declarations(paragraph_lists.flatten()))
        class_probs = np.exp(log_softmax(self._model.logits(features)))
        predictions = class_probs.argmax(axis=1)

        notices: list[list[Notice]] = [[] for _ in range(len(texts))]
        unconfirmed_counts = np.zeros(len(texts), np.int64)
        for row in np.flatnonzero(
            (predictions > 0) & (class_probs.max(axis=1) >= min_probability)
        ):
            family = CLASSES[predictions[row]]
            doc_index = doc_indices[row]
            _, matched_ngrams = find(
                self._template_ngrams,
                features.columns[features.bounds[row] : features.bounds[row + 1]],
            )
            coverage = self._template_weights[matched_ngrams].sum(
                axis=0, dtype=float
            ) * (self._template_families == family)
            similarity = coverage.max().round(4)
            template = self._templates[coverage.round(4).argmax()]
            if similarity >= min_similarity:
                probability = class_probs[row].max().round(4)
                notices[doc_index].append(
                    Notice(
                        row - doc_offsets[doc_index],
                        family,
                        probability,
                        similarity,
                        template,
                    )
                )
            else:
                unconfirmed_counts[doc_index] += 1
        families_by_doc = list(map(_resolve_license_families, notices))
        license_columns = {
            "license": [families[0] for families in families_by_doc],
            "conflict": [len(families) > 1 for families in families_by_doc],
        }
        return license_columns | {
            "notices": notices,
            "n_unconfirmed": unconfirmed_counts,
        }

    def _hashed_ngrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and hash of every n-gram whose words are all in the vocabulary."""
        token_ids = words.places_in(self._vocabulary)[words.codes]
        paragraph_indices = np.append(
            np.where(token_ids < len(self._vocabulary), words.owners, -1), -1
        )
        starts = np.flatnonzero(paragraph_indices >= 0)
        hashes = np.zeros(len(starts), np.uint64)
        ngrams = []
        for offset in range(MAX_NGRAM_SIZE):
            can_extend = paragraph_indices[starts + offset] == paragraph_indices[starts]
            starts = starts[can_extend]
            hashes = splitmix64(
                hashes[can_extend] + token_ids[starts + offset].view(np.uint64)
            )
            ngrams.append((paragraph_indices[starts], hashes))
        return tuple(map(np.concatenate, zip(*ngrams)))

    def _features(self, paragraphs: pa.Array) -> SparseRows:
        paragraph_indices, hashes = self._hashed_ngrams(
            _tokenize_paragraphs(paragraphs)
        )
        known, feature_indices = find(self._ngrams, hashes)
        flat_indices = np.sort(
            paragraph_indices[known] * len(self._ngrams) + feature_indices
        )
        unique_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
        return SparseRows(
            *np.divmod(unique_indices, len(self._ngrams)),
            (len(paragraphs), len(self._ngrams)),
        )

    def _calibrate(self, held_out: LabelledExamples) -> None:
        targets, paragraphs = _to_training_arrays(held_out)
        logits = self._model.logits(self._features(paragraphs))
        unknown_one_hot = np.eye(len(CLASSES))[0]
        param_grid = [
            (temperature, unknown_bias)
            for temperature in 2 ** np.linspace(-1, 1, 9)
            for unknown_bias in np.linspace(-2, 2, 9)
        ]
        temperature, unknown_bias = max(
            param_grid,
            key=lambda params: (
                targets * log_softmax(logits / params[0] + params[1] * unknown_one_hot)
            ).sum(),
        )
        self._model = Logistic(
            self._model.weights / temperature,
            self._model.bias / temperature + unknown_bias * unknown_one_hot,
        )


def train_license_classifier(
    labelled: DataFrame | None = None,
    max_labelled: int = 20_000,
    wordings: LabelledExamples = (),
) -> LicenseClassifier:
    """Train a classifier on augmented templates and up to `max_labelled` user-labelled paragraphs.

    `labelled` has `text` and `family` columns. A family that is null or not in `CLASSES` is treated as unknown. Rows
    are sampled by hash, and every fourth is held out for calibration. They only affect prediction, not template
    matching. To confirm notices that match no built-in template, such as those in another language, pass
    (family, template) pairs as `wordings`.
    """
    if not all(
        family in LICENSE_NAMES and any(map(str.isalnum, template))
        for family, template in wordings
    ):
        raise ValueError(
            f"Each wording needs a word, and one of the families {', '.join(LICENSE_NAMES)}."
        )
    user_examples = []
    if labelled is not None:
        family = (
            F.when(F.col("family").isin(*CLASSES), F.col("family"))
            .otherwise(UNKNOWN)
            .alias("family")
        )
        distinct_df = labelled.select(family, clean_text()).distinct()
        user_examples = list(
            map(
                tuple,
                distinct_df.orderBy(F.xxhash64("family", "text"))
                .limit(max_labelled)
                .collect(),
            )
        )
    train_examples = [
        example for index, example in enumerate(user_examples) if index % 4 != 3
    ]
    return LicenseClassifier(
        training=[
            *generate_examples(copies=3, seed=0, own_wordings=wordings),
            *train_examples,
        ],
        held_out=[
            *generate_examples(
                1, 1, wordings, HELD_OUT_DECLARATIONS, HELD_OUT_MENTIONS
            ),
            *user_examples[3::4],
        ],
        wordings=[*build_templates(), *wordings],
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect each document's `license` and the confirmed `notices` in its paragraphs, without a shuffle.

    A notice must reach `min_probability` for its family and `min_similarity` to one of that family's templates;
    `n_unconfirmed` counts paragraphs that meet only the first threshold. If several families match about equally
    well, the most restrictive is chosen and `conflict` is set. An explicit proprietary notice is the most restrictive,
    but any licence grant overrides a bare "all rights reserved", since the two often appear together. Full licence
    texts cite other licences, so when a licence title or standard notice is present, only verbatim matches count.
    Negated declarations and those about bundled third-party works are ignored. Documents without a notice, including
    null or empty texts, get the licence `unknown`.

    Texts are not truncated. Every input row produces a result, including duplicates and rows with a null id. Extra
    columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, classifier)
    schema = f"license string, conflict boolean, notices array<{_NOTICE_SCHEMA}>, n_unconfirmed long"
    return select_document_fields(
        docs,
        apply_text_udf(
            lambda texts: broadcast_model.get().scan(
                texts, min_probability, min_similarity
            ),
            schema,
        ),
    )


def _normalize_declarations(paragraphs: pa.Array) -> pa.Array:
    """Strip negated and third-party declarations, and rewrite bare licence headings as declarations."""
    stripped = pc.replace_substring_regex(
        paragraphs, _NEGATED_OR_THIRD_PARTY_PATTERN, r" \1"
    )
    return pc.replace_substring_regex(stripped, _HEADING_PATTERN, r"License: the \1")


def _resolve_license_families(notices: list[Notice]) -> list[str]:
    """Return the licence families that apply to a document, most restrictive first."""
    candidates = [
        notice for notice in notices if notice.template != ALL_RIGHTS_RESERVED
    ]
    if not candidates:
        return [PROPRIETARY if notices else UNKNOWN]
    verbatim_matches = (
        notice
        for notice in candidates
        if notice.similarity >= VERBATIM_SIMILARITY and notice.family != PROPRIETARY
    )
    if any(
        notice.template in STANDARD_NOTICES.get(notice.family, ())
        for notice in verbatim_matches
    ):
        accepted = (
            notice for notice in candidates if notice.similarity >= VERBATIM_SIMILARITY
        )
    else:
        threshold = max(notice.similarity for notice in candidates) - RUNNER_UP_MARGIN
        accepted = (
            notice
            for notice in candidates
            if notice.similarity >= threshold or notice.family == PROPRIETARY
        )
    return sorted({notice.family for notice in accepted}, key=CLASSES.index)


def _tokenize_paragraphs(paragraphs: pa.Array) -> Words:
    words = Words.terms(paragraphs)
    return Words(
        pc.replace_substring(words.distinct, "licence", "license"),
        words.codes,
        words.bounds,
    )


def _to_training_arrays(examples: LabelledExamples) -> tuple[np.ndarray, pa.Array]:
    """Split examples into one-hot encoded targets and an array of paragraphs."""
    families, paragraphs = zip(*examples)
    return np.eye(len(CLASSES))[list(map(CLASSES.index, families))], pa.array(
        paragraphs
    )
