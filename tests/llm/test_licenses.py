"""Test license notice detection. The works, owners and the Frobnitz license are fictional."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pacelake.llm import jobs
from pacelake.llm.inputs import read_table
from pacelake.llm.license_notices import generate_examples, build_templates
from pacelake.llm.licenses import CLASSES, scan_licenses, train_license_classifier
from tests.builders import make_df, values
from tests.llm.texts import documents, collect_sorted, make_prose

# None of these notices uses the exact wording of a template.
NOTICES = {
    "This project is licensed under the terms of the MIT license.": "MIT",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL",
    "Copyright 2020 Ann Example. All rights reserved. Licenced under the Apache Licence 2.0.": "Apache",
    "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser\n"
    "# General Public License as published by the Free Software Foundation; either version 2.1": "LGPL",
    "Our photos are released under a CC BY-SA 3.0 licence": "CC-BY-SA",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; terms may apply": "CC-BY-SA",
    "TEXT LICENSED UNDER CC BY-NC-SA 2.5!": "CC-BY-NC",
    "This article is distributed under the Creative Commons Attribution 4.0 International License": "CC-BY",
    "All text is available under the terms of the GNU Free Documentation License (see Copyrights)": "GFDL",
    "This package is published under the ISC license.": "ISC",
    "© 2019 Example Press. All Rights Reserved": "proprietary",
    "Licensed under the Frobnitz Public License, version 2.0.": "unknown",
    "She studied at MIT and lost her driving license under the bridge.": "unknown",
    "All seats are reserved, and the rights of all guests are respected.": "unknown",
    "This code is not licensed under the MIT License.": "unknown",
    "This dataset may not be distributed under the terms of the MIT License.": "unknown",
    "This project is no longer released under the MIT License.": "unknown",
    "The fonts aren't available under the Apache License, Version 2.0.": "unknown",
    "It bundles a parser released under the MIT License.": "unknown",
    "It was previously licensed under the MIT License. It is now licensed under the GNU AGPL.": "AGPL",
    "# The MIT License (MIT)": "MIT",
}


def test_detects_paraphrased_notices_and_rejects_hard_negatives(
    spark, license_classifier
):
    texts = [
        f"{make_prose(72, 1)}\n{notice}\n\n{make_prose(20, 2)}" for notice in NOTICES
    ]
    rows = collect_sorted(scan_licenses(documents(spark, texts), license_classifier))
    assert dict(zip(NOTICES, (row["license"] for row in rows))) == NOTICES
    assert {notice["paragraph"] for row in rows for notice in row["notices"]} == {2}


def test_classifier_is_accurate_and_calibrated_on_held_out_examples(license_classifier):
    families, paragraphs = zip(*generate_examples(copies=2, seed=99))
    probs = license_classifier.probabilities(pa.array(paragraphs))
    is_correct = np.array(CLASSES)[probs.argmax(axis=1)] == families
    assert (
        is_correct.mean() > 0.97
        and abs(is_correct.mean() - probs.max(axis=1).mean()) < 0.015
    )
    assert abs(probs[:, 0].mean() - families.count("unknown") / len(families)) < 0.015


def test_probabilities_stay_calibrated_on_unseen_wordings(license_classifier):
    declarations = (
        "Our tool is published under {}",
        "We offer the corpus under {}",
        "Source files are under {}",
    )
    mentions = (
        "Yesterday I read {}",
        "Critics of {} disagree",
        "A talk on {} and its history",
    )
    families, paragraphs = zip(
        *generate_examples(2, 7, declarations=declarations, mentions=mentions)
    )
    probs = license_classifier.probabilities(pa.array(paragraphs))
    is_correct = np.array(CLASSES)[probs.argmax(axis=1)] == families
    assert (
        is_correct.mean() > 0.85
        and abs(is_correct.mean() - probs.max(axis=1).mean()) < 0.06
    )


def test_explicit_proprietary_notice_overrides_grant_and_flags_conflict(
    license_classifier,
):
    proprietary_notice = (
        "Proprietary and confidential. Unauthorized copying is strictly prohibited."
    )
    suffixes = [
        "\nIt bundles a parser released under the MIT License.",
        "\n\nReleased under the MIT License.",
    ]
    result = license_classifier.scan(
        pa.array([proprietary_notice + suffix for suffix in suffixes]), 0.5, 0.6
    )
    assert (result["license"], result["conflict"]) == (
        ["proprietary"] * 2,
        [False, True],
    )


def test_features_and_similarities_match_ngram_set_reference(license_classifier):
    def ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
        return {
            tuple(words[start : start + n])
            for n in (1, 2, 3)
            for start in range(len(words) - n + 1)
        }

    vocabulary = set().union(
        *(
            ngrams(text)
            for _, text in [*generate_examples(copies=3, seed=0), *build_templates()]
        )
    )
    feature_counts = np.diff(
        license_classifier._features(pa.array(list(NOTICES))).bounds
    )
    assert feature_counts.tolist() == [
        len(ngrams(text) & vocabulary) for text in NOTICES
    ]

    family_freq = Counter(
        gram
        for _, gram in {
            (family, gram)
            for family, text in build_templates()
            for gram in ngrams(text)
        }
    )
    texts = [text for text, family in NOTICES.items() if family != "unknown"][:11]
    for text, (notice,) in zip(
        texts, license_classifier.scan(pa.array(texts), 0.5, 0.6)["notices"]
    ):
        template_ngrams = (
            ngrams(template)
            for family, template in build_templates()
            if family == NOTICES[text]
        )
        expected = max(
            sum(1 / family_freq[g] for g in grams & ngrams(text))
            / sum(1 / family_freq[g] for g in grams)
            for grams in template_ngrams
        )
        assert notice.similarity == pytest.approx(expected, abs=1e-4)


def test_selects_most_restrictive_license_and_requires_template_match(
    spark, license_classifier
):
    multi_license_text = "All rights reserved.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."
    long_paragraph = f"{' '.join(make_prose(5000, 1).split())} released under the BSD License {make_prose(9, 2)}"
    docs = documents(spark, [multi_license_text, long_paragraph])
    rows = collect_sorted(scan_licenses(docs, license_classifier))
    assert [(row["license"], len(row["notices"])) for row in rows] == [
        ("CC-BY-NC", 3),
        ("BSD", 1),
    ]
    unconfirmed = scan_licenses(docs, license_classifier, min_similarity=1.1)
    assert values(unconfirmed, "license", "n_unconfirmed") == [
        ("unknown", 1),
        ("unknown", 3),
    ]


def test_referenced_license_does_not_override_declared_license(license_classifier):
    text = "Released under the GNU GPL.\nYou may link it with works under the GNU Affero General Public License."
    result = license_classifier.scan(
        pa.array([text]), min_probability=0.5, min_similarity=0.6
    )
    assert result["license"] == ["GPL"] and [
        notice[1] for notice in result["notices"][0]
    ] == ["GPL", "AGPL"]


def test_license_text_is_not_misclassified_as_stricter_cited_license(
    license_classifier,
):
    lgpl_text = (
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n"
        "This version incorporates the terms and conditions of version 3 of the GNU General Public License."
    )
    bundle_text = f"{lgpl_text}\n\nThe bundled tools are released under the GNU GPL."
    result = license_classifier.scan(
        pa.array([lgpl_text, bundle_text]), min_probability=0.5, min_similarity=0.6
    )
    assert result["license"] == ["LGPL", "GPL"] and [
        notice.family for notice in result["notices"][0]
    ] == ["LGPL", "GPL"]


def test_custom_wordings_are_predicted_and_confirmed(license_classifier):
    wordings = [
        ("proprietary", "Tous droits réservés"),
        ("MIT", "Dieses Werk steht unter der MIT-Lizenz"),
    ]
    texts = pa.array(
        [
            "© Exemple. TOUS DROITS RÉSERVÉS.",
            "Das Werk steht unter der MIT-Lizenz!",
            "Tous les droits",
        ]
    )
    results = [
        model.scan(texts, 0.5, 0.6)
        for model in (license_classifier, train_license_classifier(wordings=wordings))
    ]
    assert [result["license"] for result in results] == [
        ["unknown"] * 3,
        ["proprietary", "MIT", "unknown"],
    ]
    with pytest.raises(ValueError, match="families"):
        train_license_classifier(wordings=[("Frobnitz", "Free for all")])


def test_labelled_paragraphs_extend_training_data(spark, license_classifier):
    rows = [
        (f"Alle Rechte vorbehalten {year}", "proprietary") for year in range(1990, 2020)
    ]
    rows += [(None, None), ("x", "y")]
    retrained = train_license_classifier(
        make_df(spark, "text string, family string", rows)
    )
    paragraph = pa.array(["Alle Rechte vorbehalten."])
    predictions = [
        CLASSES[model.probabilities(paragraph).argmax()]
        for model in (license_classifier, retrained)
    ]
    assert predictions == ["unknown", "proprietary"]


def test_sample_document_licenses_match_their_notices(spark, sample_dir):
    keywords = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "General Public": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    keywords["All rights reserved"] = "proprietary"
    texts = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            next(
                (keywords[keyword] for keyword in keywords if keyword in text),
                "unknown",
            ),
        )
        for doc_id, text in texts
    ]
    assert values(jobs.license_scan(spark, sample_dir), "doc_id", "license") == expected
