"""License names, notice templates, and synthetic training paragraphs generated from them."""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

NO_LICENSE = "none"
UNKNOWN_LICENSE = "unknown"
# Placeholder for out-of-vocabulary words in training paragraphs.
OOV_TOKEN = "xyzzy"

# Phrases that declare a license by name, by SPDX identifier, or by a link to its text.
NAME_PHRASES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "The content of this page is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "Copyright (c) 2019 The Authors. Published under the {}; see COPYING for details.",
    "Copyright 2021 The Company. All rights reserved. Licensed under the {}.",
)
IDENTIFIER_PHRASES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "{} licensed",
    "under {}",
)
LINK_PHRASES = (
    "https://{}",
    "http://www.{}",
    "License: https://www.{}",
    "To view a copy of this license, visit http://{}",
    '<a rel="license" href="https://{}">',
)
RIGHTS_RESERVED_NOTICES = (
    "All rights reserved.",
    "Copyright (c) 2019 The Company, Inc. All rights reserved.",
)


@dataclass(frozen=True)
class LicenseFamily:
    """The names, SPDX identifiers, notices and URLs of a family of licenses."""

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()
    links: tuple[str, ...] = ()

    @property
    def templates(self) -> list[str]:
        """Reference texts used to confirm a prediction of this family."""
        tags = (
            phrase.format(name)
            for phrase in IDENTIFIER_PHRASES
            for name in self.identifiers
        )
        return [*self.names, *tags, *self.notices, *self.links]

    @property
    def statements(self) -> list[str]:
        """Sentences that declare a license in this family."""
        by_name = (
            phrase.format(name) for phrase in NAME_PHRASES for name in self.names
        )
        by_link = (
            phrase.format(link) for phrase in LINK_PHRASES for link in self.links
        )
        return [*self.templates, *by_name, *by_link]


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = [
        name
        for code, title in variants
        for version, scope in (
            ("2.0", "Generic"),
            ("3.0", "Unported"),
            ("4.0", "International"),
        )
        for name in (
            f"CC {code} {version}",
            f"Creative Commons {title} {version} {scope} License",
        )
    ]
    names += [f"Creative Commons {title} License" for _, title in variants]
    links = (
        f"creativecommons.org/licenses/{code.lower()}/{version}/"
        for code, _ in variants
        for version in ("2.0", "3.0", "4.0")
    )
    return LicenseFamily(
        tuple(names),
        tuple(f"CC-{code}-4.0" for code, _ in variants),
        links=tuple(links),
    )


def _build_gnu_family(variant: str, code: str, *versions: str) -> LicenseFamily:
    title = f"GNU {variant} Public License"
    return LicenseFamily(
        (
            title,
            f"GNU {code}",
            *(f"{title}, version {version}" for version in versions),
        ),
        (
            code,
            *(
                f"{code}{separator}{version}"
                for version in versions
                for separator in "-v"
            ),
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {title} as published by the Free Software Foundation, either version 3 "
            "of the License, or (at your option) any later version.",
            f"You should have received a copy of the {title} along with this program.",
        ),
        tuple(
            f"gnu.org/licenses/{code.lower()}-{float(version)}.html"
            for version in versions
        ),
    )


# Wording is taken from the public license texts and their standard notices.
FAMILIES = {
    "agpl": _build_gnu_family("Affero General", "AGPL", "3"),
    "apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        ("Apache-2.0",),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
            "ANY KIND, either express or implied.",
        ),
        ("apache.org/licenses/LICENSE-2.0", "opensource.org/licenses/Apache-2.0"),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
        (
            "opensource.org/licenses/BSD-2-Clause",
            "opensource.org/licenses/BSD-3-Clause",
        ),
    ),
    "cc-by": _build_creative_commons_family(("BY", "Attribution")),
    "cc-by-nc": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "cc-by-nd": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-sa": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "gpl": _build_gnu_family("General", "GPL", "2", "3"),
    "lgpl": _build_gnu_family("Lesser General", "LGPL", "2.1", "3"),
    "mit": LicenseFamily(
        ("MIT License", "MIT-style license", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
        ("opensource.org/licenses/MIT",),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL 2.0"),
        ("MPL", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
        ("mozilla.org/MPL/2.0/",),
    ),
    "proprietary": LicenseFamily(
        notices=(
            *RIGHTS_RESERVED_NOTICES,
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication", "Unlicense"),
        ("CC0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
        ("creativecommons.org/publicdomain/zero/1.0/", "unlicense.org"),
    ),
}

# Licenses outside `FAMILIES`, used to train and calibrate the unknown class.
OTHER_LICENSES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2.0",
    "European Union Public License",
    "GNU Free Documentation License",
    "ISC License",
    "Open Database License",
    "Open Government License, version 3",
    "SIL Open Font License",
    "zlib License",
)

# Synthetic sentences that share vocabulary with notices but do not declare a license.
HARD_NEGATIVE_PROSE = (
    "She was licensed to practise medicine under the new law.",
    "He lost his driving license after the accident.",
    "The restaurant applied for a liquor license.",
    "They studied physics at MIT and later taught there.",
    "The Apache server was restarted after the update to version 2.0.",
    "The prisoner was released under the terms of the agreement.",
    "The album was released under a different title.",
    "All seats are reserved for the general public.",
    "Human rights are at the heart of this work.",
    "This program is free of charge and open to any person.",
    "The gnu is a large antelope of the open plains.",
    "The House of Commons debated support for creative industries.",
    "You can obtain a copy of this file from the front desk.",
    "Mozilla published a new version of the browser.",
    "The source code of this project is available for download.",
    "Read more at https://www.example.org/news/2.0/index.html",
    "The manual is at http://www.gnu.org/software/ and the server at https://apache.org/",
    '<a href="https://creativecommons.org/about/">',
    "Copyright law differs from one country to the next.",
)
# Ordered fragments of synthetic sentences that use "license" in the sense of a permit.
PERMIT_SENTENCE_PARTS = (
    ("She", "He", "They", "The owner", f"The {OOV_TOKEN}", f"{OOV_TOKEN} {OOV_TOKEN}"),
    ("applied for", "lost", "has", OOV_TOKEN, f"{OOV_TOKEN} {OOV_TOKEN}"),
    ("a", "the", "her", "his", "their", "no"),
    ("license", "driving license", "license plate", f"{OOV_TOKEN} license"),
    ("", "after", "at the", "for", "from the", "in", "last", "on", "to"),
    (OOV_TOKEN, f"{OOV_TOKEN} {OOV_TOKEN}"),
)


def generate_synthetic_examples(
    prose: Sequence[str],
    other_licenses: Sequence[str],
    examples_per_class: int,
    seed: int,
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, label) pairs: `examples_per_class` per family, more for unknown and none.

    Statements are randomly augmented with word dropout and surrounding `prose`, which must not
    contain license notices. Some are prefixed with an "all rights reserved" notice, over which the
    license takes precedence.
    """
    rng = random.Random(seed)
    prose = [*prose, *HARD_NEGATIVE_PROSE]
    formats = "{0} License", "{0} Public License, version 2.0", "{0} {0} License 1.0"
    unknown = LicenseFamily(
        (*other_licenses, *(fmt.format(OOV_TOKEN) for fmt in formats))
    ).statements
    # Exclude the bare name: outside a declaration, it could equally refer to a permit.
    unknown = [
        statement for statement in unknown if statement != f"{OOV_TOKEN} License"
    ]
    unknown += [
        f"SPDX-License-Identifier: {OOV_TOKEN}{version}" for version in ("", "-2.0")
    ] * 3
    classes = [(label, family.statements) for label, family in FAMILIES.items()]
    classes += [(UNKNOWN_LICENSE, unknown), (NO_LICENSE, HARD_NEGATIVE_PROSE)] * 2
    classes.append(
        (NO_LICENSE, [" ".join(parts) for parts in product(*PERMIT_SENTENCE_PARTS)])
    )
    for label, statements in classes:
        for _ in range(examples_per_class):
            words = rng.choice(statements).split()
            if len(words) > 20:
                words = [word for word in words if rng.random() > 0.05]
            if label != NO_LICENSE and rng.random() < 0.15:
                words.insert(0, rng.choice(RIGHTS_RESERVED_NOTICES))
            prefix, suffix = (
                rng.choice(prose) if rng.random() < 0.25 else "" for _ in range(2)
            )
            yield " ".join([prefix, *words, suffix]), label
    yield from (
        (paragraph, NO_LICENSE)
        for paragraph in ["", OOV_TOKEN] * examples_per_class + prose
    )
