"""Templates for detecting common licenses: notices, standard headers and license terms."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a license. A match must align every word in ``required``."""

    license: str
    category: str
    text: str
    required: str = ""

    def __post_init__(self):
        if self.category not in CATEGORIES:
            raise ValueError(
                f"the category of {self.license} must be one of {CATEGORIES}"
            )


# Creative Commons licenses: the category and full name of each, followed by their versions.
_CC_TERMS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_CC_SPELLINGS = {
    "NonCommercial": ("Non Commercial",),
    "ShareAlike": ("Share Alike",),
    "NoDerivatives": ("No Derivatives", "NoDerivs", "No Derivative Works"),
}

# SPDX identifier -> (category, license name as it appears in a notice).
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "the Apache License, Version 2.0"),
    "BSL-1.0": ("permissive", "the Boost Software License, Version 1.0"),
    "Zlib": ("permissive", "the zlib License"),
    "EPL-2.0": ("copyleft", "the Eclipse Public License, version 2.0"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, version 1.3"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
} | {
    f"CC-{terms}-{version}": (category, f"CC {terms} {version}")
    for (terms, (category, _)), version in product(_CC_TERMS.items(), _CC_VERSIONS)
}
_FILLER_WORDS = ("the", "license", "version")

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} General Public License as published by the Free Software Foundation, either version {}
    of the License, or (at your option) any later version.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_MIT_TERMS = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_ISC_TERMS = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE_TERMS = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_LONG_LICENSE_TEXTS = (
    ("Unlicense", _UNLICENSE_TERMS, ""),
    ("MIT", _MIT_TERMS, ""),
    ("ISC", _ISC_TERMS, ""),
    ("BSD-2-Clause", _BSD_CONDITIONS, ""),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT, "endorse"),
    ("Apache-2.0", _APACHE_HEADER, "Apache"),
    ("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser", "2.1"), "Lesser 2.1"),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser", 3), "Lesser 3"),
    ("GPL-2.0", _GNU_HEADER.format("", 2), "2"),
    ("GPL-3.0", _GNU_HEADER.format("", 3), "3"),
    ("AGPL-3.0", _GNU_HEADER.format("Affero", 3), "Affero 3"),
)


def _build_notices(spdx_id: str, category: str, name: str) -> list[LicenseTemplate]:
    required_words = " ".join(
        w for w in name.split() if w.strip(",").lower() not in _FILLER_WORDS
    )
    return [
        LicenseTemplate(spdx_id, category, f"Licensed under {name}", required_words),
        LicenseTemplate(spdx_id, category, f"Released under {name}", required_words),
        LicenseTemplate(
            spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", spdx_id
        ),
    ]


def _cc_full_name_notices() -> Iterator[LicenseTemplate]:
    """Yield templates for the full Creative Commons license names commonly used on web pages."""
    for (terms, (category, name)), version in product(_CC_TERMS.items(), _CC_VERSIONS):
        for words in product(
            *((word, *_CC_SPELLINGS.get(word, ())) for word in name.split("-"))
        ):
            text = f"Creative Commons {'-'.join(words)} {version}"
            yield LicenseTemplate(f"CC-{terms}-{version}", category, text, text)


TEMPLATES = (
    *(
        notice
        for key, details in _LICENSES.items()
        for notice in _build_notices(key, *details)
    ),
    *(
        LicenseTemplate(key, _LICENSES[key][0], *fields)
        for key, *fields in _LONG_LICENSE_TEXTS
    ),
    *_cc_full_name_notices(),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved"),
)
