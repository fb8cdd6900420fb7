"""Built-in licence catalogue, keyed by SPDX identifier and used when no custom catalogue is provided."""

from itertools import product

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

# Official text of the short licences, plus the standard file headers for Apache-2.0 and MPL-2.0.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
""",
}

# Common prefixes of one-sentence licence notices.
_NOTICE_SUBJECTS = (
    "",
    *(
        f"This {noun} is"
        for noun in ("code", "document", "file", "project", "software", "work")
    ),
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "published", "released")

# Versioned licence families, as (SPDX identifier prefix, versions, aliases).
_LICENCE_FAMILIES = (
    ("AGPL", ("3.0",), ("GNU AGPL", "GNU Affero General Public License")),
    ("Apache", ("2.0",), ("Apache License",)),
    ("CC-BY", ("3.0", "4.0"), ("Creative Commons Attribution",)),
    ("CC-BY-NC", ("3.0", "4.0"), ("Creative Commons Attribution-NonCommercial",)),
    (
        "CC-BY-NC-ND",
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives",),
    ),
    (
        "CC-BY-NC-SA",
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike",),
    ),
    ("CC-BY-ND", ("3.0", "4.0"), ("Creative Commons Attribution-NoDerivatives",)),
    ("CC-BY-SA", ("3.0", "4.0"), ("Creative Commons Attribution-ShareAlike",)),
    ("CC0", ("1.0",), ("Creative Commons Zero",)),
    ("GPL", ("2.0", "3.0"), ("GNU GPL", "GNU General Public License")),
    ("LGPL", ("2.1", "3.0"), ("GNU LGPL", "GNU Lesser General Public License")),
    ("MPL", ("2.0",), ("Mozilla Public License",)),
)


def _build_licence_names() -> list[tuple[str, str]]:
    names = [
        (name, name)
        for name in (
            "0BSD",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "ISC",
            "MIT",
            "Unlicense",
            "Zlib",
        )
    ]
    for family, versions, aliases in _LICENCE_FAMILIES:
        for version, name in product(versions, (family, *aliases)):
            licence = f"{family}-{version}" + "-only" * family.endswith("GPL")
            version_variants = {
                version,
                version.removesuffix(".0"),
                licence.removeprefix(family),
            }
            version_variants |= (
                {f"{version} International"} if version == "4.0" else set()
            )
            names += [
                (licence, f"{name} {variant}") for variant in sorted(version_variants)
            ]
    return names


def known_texts() -> list[tuple[str, str]]:
    """Return ``(licence, text)`` pairs for each full text, with and without a title, and each SPDX identifier tag."""
    titled = [
        (licence, f"{article} {licence} License\n{text}")
        for licence, text in TEXTS.items()
        for article in ("", "The")
    ]
    spdx_tags = [
        (licence, f"SPDX-License-Identifier: {name}")
        for licence, name in _build_licence_names()
    ]
    return [*TEXTS.items(), *titled, *spdx_tags]


def notice_parts() -> tuple[list[str], list[tuple[str, str]]]:
    """Return notice prefixes and ``(licence, suffix)`` pairs. Any prefix can be combined with any suffix."""
    prefixes = [
        " ".join(words)
        for words in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, ("under ", "under a ", "under the ")
        )
    ]
    return prefixes, [
        (licence, name + noun)
        for licence, name in _build_licence_names()
        for noun in ("", " License")
    ]
