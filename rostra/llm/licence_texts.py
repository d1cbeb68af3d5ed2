"""Common licence names, notices and grant templates, used to train the licence classifier."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's SPDX ``identifiers``, human-readable ``names`` and sample ``notices``."""

    identifiers: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "License: {}",
    "This work is licensed under {}.",
    "This file is distributed under the terms of {}.",
    "The text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "You may copy and modify it under the conditions of {}.",
    "Content is published under {} unless otherwise noted.",
)
SPDX_TAG_TEMPLATE = "SPDX-License-Identifier: {}"


def _build_gnu_family(acronym: str, title: str, *versions: str) -> LicenceFamily:
    spdx_versions = [
        version if "." in version else f"{version}.0" for version in versions
    ]
    return LicenceFamily(
        tuple(
            f"{acronym}-{version}{suffix}"
            for version in spdx_versions
            for suffix in ("-only", "-or-later")
        ),
        (
            f"the GNU {title} License",
            f"the GNU {acronym}",
            *(f"the GNU {title} License, version {version}" for version in versions),
            *(f"{acronym}v{version}" for version in versions),
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {title} License as published by the Free Software Foundation",
            f"You should have received a copy of the GNU {title} License along with this program.",
            f"See the GNU {title} License for more details.",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    versions = ("2.0", "3.0", "4.0")
    return LicenceFamily(
        tuple(f"CC-{code}-{version}" for code, _ in variants for version in versions),
        (
            *(f"CC {code} {version}" for code, _ in variants for version in versions),
            *(
                f"a Creative Commons {title} 4.0 International License"
                for _, title in variants
            ),
            *(f"the Creative Commons {title} License" for _, title in variants),
        ),
    )


LICENCE_FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT",),
        ("the MIT License", "the MIT Licence", "an MIT-style license"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache-2.0",),
        (
            "the Apache License, Version 2.0",
            "the Apache License",
            "the Apache 2.0 license",
        ),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC",),
        ("the ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        ("MPL-2.0",),
        ("the Mozilla Public License", "the Mozilla Public License, v. 2.0", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _build_gnu_family("GPL", "General Public", "2", "3"),
    "LGPL": _build_gnu_family("LGPL", "Lesser General Public", "2.1", "3"),
    "AGPL": _build_gnu_family("AGPL", "Affero General Public", "3"),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0-1.0", "Unlicense"),
        ("CC0 1.0 Universal", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        notices=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        )
    ),
}

# Name templates for licences outside the known families; the placeholder takes arbitrary words.
UNKNOWN_LICENCE_NAME_TEMPLATES = (
    "the {} License",
    "the {} Public License",
    "the {} License, Version 2.0",
    "the {} Public License, version 3",
    "the {} Software Licence 1.0",
    "a {} 4.0 license",
)

# Sentences that resemble a licence notice but do not grant a licence.
HARD_NEGATIVES = (
    "She renewed her driving license and the dog's licence.",
    "He studied at MIT under a famous professor.",
    "The Apache web server was updated to version 2.0.",
    "The general public is not allowed in.",
    "The gnu is a large antelope.",
    "Mozilla released version 3.0 of the browser.",
    "The prisoner was released under the terms of the amnesty.",
    "All seats are reserved, and all people have rights.",
    "The bar is licensed to sell wine.",
    "This work is available to the public.",
    "The source code of this program is in this file.",
    "She was creative, and spoke in the Commons.",
    "Send a copy by mail and cc the office by 4.0 pm.",
    "The server runs BSD and is in another domain.",
    "Permission was granted free of charge.",
    "You may use this software for any purpose that the manual lists.",
)


def templates(family: LicenceFamily) -> list[str]:
    """Return all notices, grant statements and SPDX tags for a licence family."""
    grants = [
        template.format(name) for name in family.names for template in GRANT_TEMPLATES
    ]
    return [
        *family.notices,
        *grants,
        *map(SPDX_TAG_TEMPLATE.format, family.identifiers),
    ]
