"""Licence templates for the scanner: published texts, standard headers and notice variants."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence text or notice, with its SPDX identifier and category of terms."""

    licence: str
    terms: str
    text: str


# Ordered from lowest to highest precedence. Any licence grant takes precedence over a bare "all rights reserved".
TERMS = ("reserved", "public_domain", "permissive", "copyleft", "restricted")

_NO_WARRANTY_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_GRANT_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_CONDITIONS_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_NO_WARRANTY_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = f"""{_GRANT_ISC}, provided that the above copyright notice and this permission notice appear in all copies.

{_NO_WARRANTY_ISC}"""

BSD_0 = f"{_GRANT_ISC}.\n\n{_NO_WARRANTY_ISC}"

BSD_2 = f"{_CONDITIONS_BSD}\n\n{_NO_WARRANTY_BSD}"

BSD_3 = f"""{_CONDITIONS_BSD}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

{_NO_WARRANTY_BSD}"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# Identifier, title and text of the licences that are short enough to be a standalone file.
FULL_TEXTS = (
    ("MIT", "MIT License", MIT),
    ("ISC", "ISC License", ISC),
    ("0BSD", "BSD Zero Clause License", BSD_0),
    ("BSD-2-Clause", "BSD 2-Clause License", BSD_2),
    ("BSD-3-Clause", "BSD 3-Clause License", BSD_3),
)
# Abbreviation, name and versions of the GNU licences.
GNU_LICENCES = (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
)
# Code, name and terms of the Creative Commons licences.
CREATIVE_COMMONS_LICENCES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_notices(
    licence: str, terms: str, *aliases: str
) -> Iterator[LicenceTemplate]:
    """Yield notice templates. The scanner maps phrases like "released under the terms of the" to "licensed under"."""
    yield LicenceTemplate(licence, terms, f"SPDX-License-Identifier: {licence}")
    for name in (licence, *aliases):
        yield LicenceTemplate(licence, terms, f"Licensed under {name}")
        yield LicenceTemplate(licence, terms, f"Licensed under {name} License")


def _expand_versioned_names(name: str, *versions: str) -> list[str]:
    return [
        f"{name} {prefix}{version}"
        for version in versions
        for prefix in ("", "v", "version ")
    ]


def generate_licence_templates() -> Iterator[LicenceTemplate]:
    for licence, title, text in FULL_TEXTS:
        yield from _generate_notices(licence, "permissive", title)
        for heading in ("", title, f"The {title}", f"The {title} ({licence})"):
            yield LicenceTemplate(licence, "permissive", f"{heading}\n{text}")
    yield LicenceTemplate("Apache-2.0", "permissive", APACHE_HEADER)
    yield from _generate_notices(
        "Apache-2.0",
        "permissive",
        *_expand_versioned_names("Apache License", "2.0", '2.0 (the "License")'),
    )
    yield LicenceTemplate("MPL-2.0", "copyleft", MPL_HEADER)
    yield from _generate_notices(
        "MPL-2.0", "copyleft", *_expand_versioned_names("Mozilla Public License", "2.0")
    )
    for abbreviation, name, versions in GNU_LICENCES:
        for version in versions:
            licence = f"{abbreviation}-{float(version)}"
            aliases = [f"{licence}-only", f"{licence}-or-later"]
            for title in (abbreviation, f"GNU {abbreviation}", f"GNU {name}"):
                aliases += _expand_versioned_names(title, version, str(float(version)))
            yield from _generate_notices(licence, "copyleft", *aliases)
            yield LicenceTemplate(
                licence, "copyleft", GPL_HEADER.format(name=name, version=version)
            )
    for code, name, terms in CREATIVE_COMMONS_LICENCES:
        for version in CREATIVE_COMMONS_VERSIONS:
            title = f"Creative Commons {name} {version}"
            yield from _generate_notices(
                f"CC-{code}-{version}",
                terms,
                title,
                f"{title} International",
                f"{title} Unported",
            )
    yield from _generate_notices("CC0-1.0", "public_domain", "CC0", "CC0 1.0 Universal")
    yield from _generate_notices("Unlicense", "public_domain")
    yield LicenceTemplate("Unlicense", "public_domain", UNLICENSE_HEADER)
    yield LicenceTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    )
