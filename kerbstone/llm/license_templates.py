"""Default license notice and full-text templates for license scanning."""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is its SPDX identifier, if it has one."""

    license: str
    terms: str
    text: str


# Common phrases that precede the license name in a one-sentence notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "Text is available under",
)

# Licenses outside the CC BY family: (SPDX identifier, category, name used in notices).
LICENSE_NAMES = (
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    ("CC0-1.0", "public domain", "CC0 1.0"),
    ("GFDL-1.3", "copyleft", "the GNU Free Documentation License, version 1.3"),
    ("GPL-2.0", "copyleft", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "the GNU General Public License, version 3"),
    ("ISC", "permissive", "the ISC License"),
    ("LGPL-2.1", "copyleft", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("MIT", "permissive", "the MIT License"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
)

# Creative Commons licenses: (code, category, full name).
CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non-commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non-commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non-commercial", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = (("3.0", "Unported"), ("4.0", "International"))

# Standard license texts and file headers, without their copyright lines.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

GFDL_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
Free Documentation License, Version 1.3 or any later version published by the Free Software
Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.
"""

CC0_HEADER = """
To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed
without any warranty.
"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

# Includes "All rights reserved" so that it is not reported as a separate proprietary notice.
BSD_TEXT = """
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

# The parts of AGPL-3.0 that differ from GPL-3.0: the preamble and section 13.
AGPL_PREAMBLE = """
A secondary benefit of defending all users' freedom is that improvements made in alternate versions
of the program, if they receive widespread use, become available for other developers to
incorporate. Many developers of free software are heartened and encouraged by the resulting
cooperation. However, in the case of software used on network servers, this result may fail to come
about. The GNU General Public License permits making a modified version and letting the public
access it on a server without ever releasing its source code to the public.

The GNU Affero General Public License is designed specifically to ensure that, in such cases, the
modified source code becomes available to the community. It requires the operator of a network
server to provide the source code of the modified version running there to the users of that server.
"""

AGPL_SECTION = """
13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software.
"""

# GNU licenses that share ``GPL_HEADER``: (SPDX identifier, name prefix, version).
GNU_FAMILY = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)


def load_license_texts() -> dict[str, str]:
    """Load the full texts in ``license_texts`` by SPDX identifier, deriving AGPL-3.0 from GPL-3.0."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=str)
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }
    gpl = texts["GPL-3.0"].replace("GNU General", "GNU Affero General")
    intro = gpl[: gpl.index("To protect your rights")].replace(
        "GENERAL", "AFFERO GENERAL"
    )
    terms = gpl[gpl.index("The precise terms and conditions") :]
    terms = terms.replace(
        "13. Use with the GNU Affero General Public License.", AGPL_SECTION
    )
    return texts | {"AGPL-3.0": intro + AGPL_PREAMBLE + terms}


def _build_standard_texts() -> list[tuple[str, str]]:
    variants = [
        ("Apache-2.0", APACHE_HEADER),
        ("BSD-2-Clause", BSD_TEXT.format(third_clause="")),
        ("BSD-3-Clause", BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE)),
        ("CC0-1.0", CC0_HEADER),
        ("GFDL-1.3", GFDL_HEADER),
        ("ISC", ISC_TEXT),
        ("MIT", MIT_TEXT),
        ("MPL-2.0", MPL_HEADER),
    ]
    for spdx_id, name_prefix, version in GNU_FAMILY:
        header = GPL_HEADER.format(version=version).replace("General", name_prefix)
        for text in (header, header.replace("program", "library")):
            # Many files include only the first paragraph.
            variants += [(spdx_id, text), (spdx_id, text.partition("\n\n")[0])]
    for spdx_id, text in load_license_texts().items():
        # Many copies omit the "how to apply" appendix that follows the terms.
        variants += [(spdx_id, text), (spdx_id, text.partition("END OF TERMS AND")[0])]
    return variants


def build_standard_templates() -> list[LicenseTemplate]:
    """Build the deduplicated list of default templates.

    Includes every combination of notice prefix and license name, SPDX tags, the standard license
    texts and headers, and the "All rights reserved" notice.
    """
    licenses = list(LICENSE_NAMES)
    for code, category, full_name in CREATIVE_COMMONS:
        for version, scope in CREATIVE_COMMONS_VERSIONS:
            long_name = f"a Creative Commons {full_name} {version} {scope} License"
            licenses += [
                (f"CC-{code}-{version}", category, n)
                for n in (f"CC {code} {version}", long_name)
            ]
    category_by_id = {spdx_id: category for spdx_id, category, _ in licenses}
    templates = [
        LicenseTemplate("All rights reserved", "proprietary", "All rights reserved")
    ]
    templates += [
        LicenseTemplate(spdx_id, category_by_id[spdx_id], text)
        for spdx_id, text in _build_standard_texts()
    ]
    for spdx_id, category, name in licenses:
        templates += [
            LicenseTemplate(spdx_id, category, f"{prefix} {name}")
            for prefix in NOTICE_PREFIXES
        ]
        templates.append(
            LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        )
    return list(dict.fromkeys(templates))
