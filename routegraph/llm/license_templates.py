"""Notice templates for common licenses, covering license names, SPDX tags and standard headers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. Phrases between ``<<`` and ``>>``, such as the name and version, must match verbatim.

    Licenses in the same ``family`` have similar wording, so their matches may overlap.
    """

    license: str
    family: str
    category: str
    text: str


# Versioned licenses: (SPDX identifier prefix, category, versions, names).
_VERSIONED_LICENSES = (
    ("AFL", "permissive", "2.1 3.0", ["Academic Free License"]),
    ("AGPL", "copyleft", "3.0", ["GNU Affero General Public License", "GNU AGPL"]),
    (
        "Apache",
        "permissive",
        "1.0 1.1 2.0",
        ["Apache License", "Apache Software License"],
    ),
    ("Artistic", "permissive", "1.0 2.0", ["Artistic License"]),
    ("BSL", "permissive", "1.0", ["Boost Software License"]),
    ("CDDL", "copyleft", "1.0 1.1", ["Common Development and Distribution License"]),
    ("EPL", "copyleft", "1.0 2.0", ["Eclipse Public License"]),
    (
        "EUPL",
        "copyleft",
        "1.1 1.2",
        ["European Union Public Licence", "European Union Public License"],
    ),
    ("GFDL", "copyleft", "1.1 1.2 1.3", ["GNU Free Documentation License"]),
    ("GPL", "copyleft", "1.0 2.0 3.0", ["GNU General Public License", "GNU GPL"]),
    (
        "LGPL",
        "copyleft",
        "2.0 2.1 3.0",
        ["GNU Lesser General Public License", "GNU LGPL"],
    ),
    ("LGPL", "copyleft", "2.0", ["GNU Library General Public License"]),
    ("MPL", "copyleft", "1.0 1.1 2.0", ["Mozilla Public License"]),
    ("ODbL", "copyleft", "1.0", ["Open Database License"]),
    ("OFL", "copyleft", "1.0 1.1", ["SIL Open Font License"]),
)
# Creative Commons licenses: (code, category, condition names).
_CC_LICENSES = (
    ("BY", "permissive", ["Attribution"]),
    ("BY-SA", "copyleft", ["Attribution-ShareAlike", "Attribution-Share Alike"]),
    ("BY-ND", "no-derivatives", ["Attribution-NoDerivatives", "Attribution-NoDerivs"]),
    (
        "BY-NC",
        "non-commercial",
        ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    ),
    (
        "BY-NC-SA",
        "non-commercial",
        [
            "Attribution-NonCommercial-ShareAlike",
            "Attribution-NonCommercial-Share Alike",
        ],
    ),
    (
        "BY-NC-ND",
        "non-commercial",
        [
            "Attribution-NonCommercial-NoDerivatives",
            "Attribution-NonCommercial-NoDerivs",
        ],
    ),
)
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Excerpts from the official license texts.
_GNU_GRANT = "under the terms of the <<{name} as published by the Free Software Foundation, {either}version {version}>>"
_GNU_HEADER = (
    f"This program is free software: you can redistribute it and/or modify it {_GNU_GRANT} of the License, or (at "
    "your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
    "{name} for more details."
)
_APACHE_HEADER = (
    'Licensed under the <<Apache License, Version 2.0>> (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
    "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
    "the License for the specific language governing permissions and limitations under the License."
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the <<Mozilla Public License, v. 2.0>>. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), <<to deal in the Software>> without restriction'
)
_MIT_TERMS = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
    "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_BSD_GRANT = (
    "<<Redistribution and use in source and binary forms>>, with or without modification, are permitted provided "
    "that the following conditions are met: "
)
_BSD_CLAUSES = (
    "1. <<Redistributions of source code>> must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. <<Redistributions in binary form>> must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_BSD_ADVERTISING = (
    "3. <<All advertising materials>> mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder. "
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to <<endorse or promote "
    "products>> derived from this software without specific prior written permission."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose <<with or without fee>> is "
    "hereby granted"
)
_ZLIB_GRANT = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
    "<<to alter it and redistribute it freely>>, subject to the following restrictions"
)
# Additional notices for individual licenses: (SPDX identifier, family, category, notices).
_LICENSE_NOTICES = (
    (
        "Apache-2.0",
        "Apache",
        "permissive",
        [_APACHE_HEADER, "<<Apache 2.0 License>>", "<<MIT OR Apache-2.0>>"],
    ),
    (
        "BSD-2-Clause",
        "BSD",
        "permissive",
        [_BSD_GRANT + _BSD_CLAUSES, "<<BSD 2-Clause>>", "<<2-Clause BSD>>"],
    ),
    (
        "BSD-3-Clause",
        "BSD",
        "permissive",
        [f"{_BSD_GRANT}{_BSD_CLAUSES}3. {_BSD_ENDORSEMENT}", "<<BSD 3-Clause>>"],
    ),
    ("BSD-3-Clause", "BSD", "permissive", ["<<3-Clause BSD>>", "<<New BSD License>>"]),
    (
        "BSD-4-Clause",
        "BSD",
        "permissive",
        [f"{_BSD_GRANT}{_BSD_CLAUSES}{_BSD_ADVERTISING}4. {_BSD_ENDORSEMENT}"],
    ),
    ("CC0-1.0", "CC0", "public-domain", ["<<CC0 1.0>>"]),
    ("ISC", "ISC", "permissive", [_ISC_GRANT, "<<under the ISC License>>"]),
    (
        "MIT",
        "MIT",
        "permissive",
        [_MIT_GRANT, _MIT_GRANT + _MIT_TERMS, "<<under the MIT License>>"],
    ),
    (
        "MIT",
        "MIT",
        "permissive",
        ["<<under the terms of the MIT License>>", "<<Apache-2.0 OR MIT>>"],
    ),
    ("MIT-0", "MIT", "permissive", ["<<MIT No Attribution>>"]),
    ("MPL-2.0", "MPL", "copyleft", [_MOZILLA_HEADER]),
    (
        "Unlicense",
        "Unlicense",
        "public-domain",
        ["<<free and unencumbered software>> released into the public domain"],
    ),
    ("Zlib", "Zlib", "permissive", [_ZLIB_GRANT, "<<under the zlib License>>"]),
)


def _generate_versioned_templates() -> Iterator[LicenseTemplate]:
    for family, category, versions, names in _VERSIONED_LICENSES:
        for name, prefix in product(names, ("under the", "under the terms of the")):
            yield LicenseTemplate(family, family, category, f"<<{prefix} {name}>>")
        for name, version in product(names, versions.split()):
            notices = [
                f"<<{name} {version_prefix}{version}>>"
                for version_prefix in ("", "v. ", "version ")
            ]
            notices += [
                f"<<version {version} of the {name}>>",
                f"<<under the {family}v{version}>>",
            ]
            if name.endswith("General Public License"):
                variants = product((_GNU_GRANT, _GNU_HEADER), ("", "either "))
                notices += [
                    text.format(name=name, version=version, either=either)
                    for text, either in variants
                ]
            yield from (
                LicenseTemplate(f"{family}-{version}", family, category, notice)
                for notice in notices
            )


def _generate_cc_templates() -> Iterator[LicenseTemplate]:
    for code, category, conditions in _CC_LICENSES:
        for name in (
            f"CC {code}",
            *(f"Creative Commons {condition}" for condition in conditions),
        ):
            yield LicenseTemplate(f"CC-{code}", "CC", category, f"<<{name} License>>")
            for version, version_prefix in product(
                _CC_VERSIONS, ("", "License ", "License, version ")
            ):
                yield LicenseTemplate(
                    f"CC-{code}-{version}",
                    "CC",
                    category,
                    f"<<{name} {version_prefix}{version}>>",
                )


def _generate_templates() -> Iterator[LicenseTemplate]:
    notice_templates = [
        LicenseTemplate(*fields, text)
        for *fields, notices in _LICENSE_NOTICES
        for text in notices
    ]
    name_templates = [*_generate_versioned_templates(), *_generate_cc_templates()]
    yield LicenseTemplate(
        "proprietary", "proprietary", "reserved", "<<All rights reserved>>"
    )
    yield LicenseTemplate("BSD", "BSD", "permissive", _BSD_GRANT)
    yield from name_templates + notice_templates
    for template in notice_templates + [
        t for t in name_templates if t.license[-1].isdigit()
    ]:
        yield template._replace(text=f"<<SPDX-License-Identifier: {template.license}>>")


# A license mentioned without a version is reported by its SPDX identifier prefix.
TEMPLATES = tuple(dict.fromkeys(_generate_templates()))
