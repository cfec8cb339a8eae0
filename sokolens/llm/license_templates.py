"""Templates for well-known licences, and the labelled training paragraphs generated from them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from random import Random
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A licence family's common names and excerpts from its standard notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


# The public names of each family, and the notices that its licences ask users to reproduce.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Licensed under MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        (
            "SPDX-License-Identifier: Apache-2.0",
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License",
            "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause",
            "BSD 2-Clause",
            "3-clause BSD",
            "BSD-style license",
        ),
        (
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0"),
        (
            "SPDX-License-Identifier: MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL 3.0",
            "GPL v2",
        ),
        (
            "SPDX-License-Identifier: GPL-2.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL 3.0",
        ),
        (
            "SPDX-License-Identifier: LGPL-2.1",
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "AGPL": LicenseFamily(
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "GNU AGPL",
            "AGPL 3.0",
        ),
        (
            "SPDX-License-Identifier: AGPL-3.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "CC-BY": LicenseFamily(
        ("CC BY 4.0", "CC BY 3.0", "CC BY license", "Creative Commons Attribution 4.0")
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
            "Creative Commons Attribution-NoDerivatives",
        )
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 3.0",
            "Creative Commons Attribution-NonCommercial",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "CC0 license", "Creative Commons Zero", "Public Domain Dedication"),
        (
            "SPDX-License-Identifier: Unlicense",
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Templates for statements that apply a named licence to a work.
STATEMENT_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This project is distributed under the terms of the {}",
    "The content is available under {}, unless otherwise noted",
    "Use of this source code is governed by the {} that can be found in the LICENSE file",
    "Copyright (c) the authors. All rights reserved. Published under the {}",
    "License: {}",
)

# Negative examples: terms outside the known families, and sentences that only resemble licence text.
OTHER_LICENSE_TERMS = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "Open Font License",
    "GNU Free Documentation License",
    "same terms",
    "supervision of the state",
)
HARD_NEGATIVES = (
    "You need a driving license to rent a car",
    "The general public is invited to the meeting",
    "All seats are reserved for members",
    "Human rights apply to all people",
    "The study was published by researchers at MIT",
    "Version 2.0 of the Apache web server was released",
    "The software is free of charge for any person",
    "The domain name is public",
    "Creative people gathered on the commons",
    "Copy the source code and modify this file",
    "Permission to publish the documentation was granted",
    "The GNU compiler runs on BSD systems",
)

VARIANT_COUNT = 6


def _drop_random_words(text: str, rng: Random) -> str:
    """Randomly drop uncapitalized words. Short texts are kept intact, as they would lose their meaning."""
    words = text.split()
    return " ".join(
        word
        for word in words
        if len(words) < 12 or word[0].isupper() or rng.random() > 0.1
    )


def generate_training_paragraphs(seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, family) pairs: template variants, and `UNKNOWN` examples that share their vocabulary."""
    rng = Random(seed)
    for label, family in LICENSE_FAMILIES.items():
        yield from (
            (statement.format(name), label)
            for statement, name in product(STATEMENT_TEMPLATES, family.names)
        )
        yield from ((name, label) for name in family.names)
        yield from (
            (_drop_random_words(notice, rng), label)
            for notice in family.notices * VARIANT_COUNT
        )
    yield from (
        (f"Copyright (c) the authors. {notice}", "proprietary")
        for notice in LICENSE_FAMILIES["proprietary"].notices
    )

    yield from (
        (statement.format(terms), UNKNOWN)
        for statement, terms in product(STATEMENT_TEMPLATES, OTHER_LICENSE_TERMS)
    )
    yield from ((sentence, UNKNOWN) for sentence in HARD_NEGATIVES * VARIANT_COUNT)
    words = " ".join(
        text
        for family in LICENSE_FAMILIES.values()
        for text in family.names + family.notices
    ).split()
    yield from (
        (token, UNKNOWN)
        for token in sorted({token for word in words for token in word.split("-")})
    )
    yield from (
        (" ".join(rng.sample(words, size)), UNKNOWN)
        for size in list(range(2, 40)) * VARIANT_COUNT
    )
