"""Built-in licence catalogue: names, standard notices and headers, and published licence texts."""

from importlib.resources import files
from itertools import product
from typing import NamedTuple


class Licence(NamedTuple):
    """A licence's SPDX identifier, its category, and the aliases used for it in notices."""

    licence_id: str
    category: str
    names: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

RESERVED = Licence("LicenseRef-All-Rights-Reserved", "reserved", ())
RESERVED_NOTICE = "All rights reserved."

# One-line notice templates; `{}` is a licence's name or identifier.
NOTICES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    *(
        f"{subject}{verb} under {terms}{{}}{noun}."
        for subject in (
            "",
            *(
                f"This {work_type} is "
                for work_type in ("work", "file", "project", "software", "document")
            ),
        )
        for verb in ("licensed", "released", "distributed", "available")
        for terms in ("", "a ", "the ", "the terms of the ")
        for noun in ("", " License")
    ),
)


def _gnu_licence(code: str, variant: str, version: str) -> Licence:
    version_forms = sorted({version, version.removesuffix(".0")})
    titles = (f"GNU {variant}General Public License", f"GNU {code}", code)
    names = (
        f"{title} {prefix}{number}"
        for title in titles
        for prefix in ("version ", "v")
        for number in version_forms
    )
    return Licence(
        f"{code}-{version}",
        "copyleft",
        (*names, f"{code}-{version}-only", f"{code}-{version}-or-later"),
    )


def _creative_commons_licences(code: str, terms: str, category: str) -> list[Licence]:
    return [
        Licence(f"CC-{code}-{version}", category, (title, f"{title} {jurisdiction}"))
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
        for title in [f"Creative Commons {terms} {version}"]
    ]


LICENCES = (
    Licence("CC0-1.0", "public_domain", ("CC0", "CC0 1.0 Universal")),
    Licence("Unlicense", "public_domain", ()),
    Licence("MIT", "permissive", ()),
    Licence("ISC", "permissive", ()),
    Licence("BSD-2-Clause", "permissive", ("2-Clause BSD", "Simplified BSD")),
    Licence("BSD-3-Clause", "permissive", ("3-Clause BSD", "New BSD")),
    Licence(
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0"),
    ),
    Licence(
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    ),
    _gnu_licence("GPL", "", "2.0"),
    _gnu_licence("GPL", "", "3.0"),
    _gnu_licence("LGPL", "Lesser ", "2.1"),
    _gnu_licence("LGPL", "Lesser ", "3.0"),
    _gnu_licence("AGPL", "Affero ", "3.0"),
    *_creative_commons_licences("BY", "Attribution", "permissive"),
    *_creative_commons_licences("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_licences("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    *_creative_commons_licences("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    *_creative_commons_licences(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_creative_commons_licences(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
)

# Title templates that may precede a full licence text; `{}` is the identifier.
TITLES = ("", "{} License", "The {} License", "The {} License ({})")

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

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the {title}
{terms}.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details.

You should have received a copy of the {title} along with this {work}; if not, {source}."""

_GNU_TERMS = (
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
    "version",
    "as published by the Free Software Foundation; either version {}, or (at your option) any later version",
    "as published by the Free Software Foundation; version {} of the License",
    "as published by the Free Software Foundation; version {}",
    "version {} as published by the Free Software Foundation",
)
_GNU_SOURCES = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
)


def _read_licence_text(name: str) -> str:
    return (
        files("worthcast.llm")
        .joinpath("published_licences", f"{name}.txt")
        .read_text(encoding="utf-8")
    )


def _with_first_paragraphs(*texts: str) -> tuple[str, ...]:
    return tuple(
        dict.fromkeys(
            variant for text in texts for variant in (text, text.partition("\n\n")[0])
        )
    )


def _gnu_headers(variant: str, version: str) -> list[str]:
    title = f"GNU {variant}General Public License"
    return [
        _GNU_HEADER.format(
            work=work, title=title, terms=terms.format(version), source=source
        )
        for work, terms, source in product(
            ("program", "library"), _GNU_TERMS, _GNU_SOURCES
        )
    ]


# A first paragraph that is unique to its licence is also listed separately, so it matches inside longer documents.
FULL_TEXTS = {
    "MIT": _with_first_paragraphs(MIT),
    "ISC": _with_first_paragraphs(ISC),
    "BSD-2-Clause": (f"{_BSD_TWO_CLAUSES}\n\n{_BSD_DISCLAIMER}",),
    "BSD-3-Clause": (
        f"{_BSD_TWO_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    ),
    "Apache-2.0": _with_first_paragraphs(
        APACHE_HEADER, _read_licence_text("Apache-2.0")
    ),
    "MPL-2.0": (MPL_HEADER, _read_licence_text("MPL-2.0")),
    "GPL-2.0": _with_first_paragraphs(
        _read_licence_text("GPL-2.0"), *_gnu_headers("", "2")
    ),
    "GPL-3.0": _with_first_paragraphs(
        _read_licence_text("GPL-3.0"), *_gnu_headers("", "3")
    ),
    "LGPL-2.1": _with_first_paragraphs(
        _read_licence_text("LGPL-2.1"), *_gnu_headers("Lesser ", "2.1")
    ),
    "LGPL-3.0": _with_first_paragraphs(
        _read_licence_text("LGPL-3.0"), *_gnu_headers("Lesser ", "3")
    ),
    "AGPL-3.0": _with_first_paragraphs(*_gnu_headers("Affero ", "3")),
    "Unlicense": _with_first_paragraphs(_read_licence_text("Unlicense")),
    "CC0-1.0": (_read_licence_text("CC0-1.0"),),
    "CC-BY-3.0": (_read_licence_text("CC-BY-3.0"),),
    "CC-BY-SA-3.0": (_read_licence_text("CC-BY-SA-3.0"),),
    "CC-BY-SA-4.0": (
        _read_licence_text("CC-BY-SA-4.0"),
        _read_licence_text("CC-BY-SA-4.0-web"),
    ),
}

# Equivalent spellings under the SPDX matching guidelines, written as stems of canonical text (which has no spaces).
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
