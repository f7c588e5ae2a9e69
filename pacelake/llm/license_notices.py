"""Templates for common licence notices, and synthetic training examples generated from them."""

import random
from collections.abc import Iterator, Sequence

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
ALL_RIGHTS_RESERVED = "All rights reserved"

# Templates that declare a licence by name.
DECLARATIONS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "Content is available under {}",
    "License: {}",
)

# Licence names by family, from most restrictive to most permissive. Each family's last name is its SPDX identifier.
LICENSE_NAMES = {
    PROPRIETARY: ("a proprietary license", "LicenseRef-Proprietary"),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC",
        "CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "the Creative Commons Attribution-NoDerivs License",
        "CC BY-ND",
        "CC-BY-ND-4.0",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "GFDL": (
        "the GNU Free Documentation License, version 1.3",
        "the GNU Free Documentation License",
        "the GFDL",
        "GFDL-1.3",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA",
        "CC-BY-SA-4.0",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MPL": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "CC BY 3.0",
        "CC-BY-4.0",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "ISC": ("the ISC License", "ISC"),
    "public-domain": (
        "the Unlicense",
        "the CC0 1.0 Universal Public Domain Dedication",
        "CC0",
        "CC0-1.0",
    ),
}

_GNU_GRANT = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation"
)

# Official licence titles and the opening sentences of their standard notices.
STANDARD_NOTICES = {
    PROPRIETARY: (
        ALL_RIGHTS_RESERVED,
        "Proprietary and confidential. Unauthorized copying is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "AGPL": (
        _GNU_GRANT.format("program", "Affero General"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "GPL": (
        _GNU_GRANT.format("program", "General"),
        "GNU General Public License Version 2, June 1991",
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
        "GNU Free Documentation License Version 1.3, 3 November 2008",
    ),
    "LGPL": (
        _GNU_GRANT.format("library", "Library General"),
        _GNU_GRANT.format("library", "Lesser General"),
        "GNU Lesser General Public License Version 2.1, February 1999",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
}

# Negative examples: licences outside the known families, and templates that mention a licence without declaring it.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License, version 2.0",
    "the European Union Public License",
    "the Open Database License, version 1.0",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Open Government License 3.0",
    "the zlib License",
    "a custom license",
    "the same terms",
)
MENTIONS = (
    "We compared {} with others",
    "What does {} allow",
    "Many people have an opinion on {}",
    "A short history of {}",
    "This is not licensed under {}",
    "It was never released under {}",
    "This may not be distributed under the terms of {}",
    "It is no longer available under {}",
    "It bundles a library released under {}",
    "Third-party components are licensed under {}",
)

# Declaration and mention templates held out from training so they can be used for calibration.
HELD_OUT_DECLARATIONS = (
    "This software is made available under {}",
    "The data are provided under {}",
    "You may use this under the terms of {}",
    "All code here is licensed to you under {}",
)
HELD_OUT_MENTIONS = (
    "A lawyer explains {}",
    "Is {} right for you",
    "The debate about {} goes on",
)

# Cues that, shortly before a declaration, negate it or attribute it to a third-party work.
NEGATION_CUES = (
    "not",
    "never",
    "no longer",
    "cannot",
    "nor",
    "formerly",
    "previously",
    "used to be",
)
THIRD_PARTY_CUES = (
    "bundles",
    "includes",
    "contains",
    "embeds",
    "uses",
    "depends on",
    "ships with",
    "third-party",
)

# Neutral sentence prefixes that carry no signal about the label.
LEAD_INS = (
    "It is",
    "It was",
    "This is",
    "This library is",
    "The components are",
    "It may be",
)

# Common English words used to generate filler text around a notice.
COMMON_WORDS = "the of and to a in is that it for as with was on be by at this are from or an not you may".split()


def build_templates(
    declarations: Sequence[str] = DECLARATIONS,
) -> list[tuple[str, str]]:
    """Return a (family, template) pair for every known template that confirms a licence family."""
    return [
        (family, template)
        for family, names in LICENSE_NAMES.items()
        for template in (
            *(
                declaration.format(name)
                for name in names
                for declaration in declarations
            ),
            *(f"SPDX-License-Identifier: {name}" for name in names if " " not in name),
            *STANDARD_NOTICES.get(family, ()),
        )
    ]


def generate_examples(
    copies: int,
    seed: int,
    own_wordings: Sequence[tuple[str, str]] = (),
    declarations: Sequence[str] = DECLARATIONS,
    mentions: Sequence[str] = MENTIONS,
) -> Iterator[tuple[str, str]]:
    """Yield (label, paragraph) pairs: augmented copies of each template, and a similar number of negative examples."""
    rng = random.Random(seed)
    notices = [*build_templates(declarations), *own_wordings]
    legal_words = [word for _, template in notices for word in template.split()]

    def generate_filler(max_words: int) -> list[str]:
        words = rng.choices(COMMON_WORDS, k=rng.randint(0, max_words))
        return [word if rng.random() < 0.5 else "x" for word in words]

    def augment(family: str, template: str) -> tuple[str, str]:
        words = [
            word
            for word in template.split()
            if word not in ("the", "a", "is", "This") or rng.random() < 0.8
        ]
        if rng.random() < 0.3:
            words = [rng.choice(LEAD_INS), *words]
        if family != UNKNOWN and rng.random() < 0.2:
            words = ["Copyright x. All rights reserved.", *words]
        return family, " ".join(
            words
            if rng.random() < 0.5
            else [*generate_filler(40), "x", *words, "x", *generate_filler(40)]
        )

    oversampled = [
        (family, template)
        for family, templates in STANDARD_NOTICES.items()
        for template in templates
    ] + [*own_wordings]
    other_licenses = [
        (UNKNOWN, declaration.format(name))
        for name in OTHER_LICENSE_NAMES
        for declaration in declarations
    ]
    for _ in range(copies):
        mention_examples = [
            (UNKNOWN, rng.choice(mentions).format(name))
            for names in LICENSE_NAMES.values()
            for name in names
        ]
        yield from (
            augment(*example)
            for example in [
                *notices,
                *oversampled,
                *oversampled,
                *other_licenses,
                *mention_examples,
            ]
        )
        for _ in range(len(notices) // 4):
            yield UNKNOWN, " ".join(generate_filler(rng.choice((4, 150))))
            yield UNKNOWN, " x ".join(rng.choices(legal_words, k=rng.randint(1, 6)))
