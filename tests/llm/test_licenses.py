"""Test license detection on examples and against brute-force passage-to-template matching."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import accumulate, combinations, pairwise

from kerbstone.llm.license_templates import (
    APACHE_HEADER,
    BSD_TEXT,
    BSD_THIRD_CLAUSE,
    CC0_HEADER,
    GPL_HEADER,
    ISC_TEXT,
    MIT_TEXT,
    LicenseTemplate,
    load_license_texts,
)
from kerbstone.llm.licenses import scan_licenses
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

# Synthetic notices, each mapped to the licenses expected to be detected.
NOTICE_CASES = {
    "Released under the MIT License.": ["MIT"],
    "Thanks! RELEASED under the “MIT” licence. Enjoy.": ["MIT"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "This code is licensed under the GNU General Public License, version 2.": [
        "GPL-2.0"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "All rights reserved.\nReleased under the MIT License.": [
        "MIT",
        "All rights reserved",
    ],
    textwrap.indent(textwrap.fill(MIT_TEXT.replace("AUTHORS", "X"), 50), " * "): [
        "MIT"
    ],
    APACHE_HEADER: ["Apache-2.0"],
    GPL_HEADER.format(version=3): ["GPL-3.0"],
    GPL_HEADER.format(version=3).replace("General", "Lesser General"): ["LGPL-3.0"],
    GPL_HEADER.format(version=2.1).replace("General", "Lesser General"): ["LGPL-2.1"],
    GPL_HEADER.format(version=3).replace("General", "Affero General"): ["AGPL-3.0"],
    BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE).replace(
        "COPYRIGHT HOLDER", "REGENT"
    ): ["BSD-3-Clause"],
    BSD_TEXT.format(third_clause="")
    .replace("1.", "*")
    .replace("2.", "*"): ["BSD-2-Clause"],
    ISC_TEXT.replace("and/or", "and"): ["ISC"],
    CC0_HEADER: ["CC0-1.0"],
    "# SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: (GPL-2.0-or-later WITH x-note) AND ISC */": [
        "GPL-2.0",
        "ISC",
    ],
    "We argued about the MIT License for hours.": [],
}


def collect_notices(scanned_df):
    scanned_rows = scanned_df.orderBy("doc_id").collect()
    return [[tuple(notice) for notice in row.notices] for row in scanned_rows]


def test_detects_notices_in_long_documents(spark):
    texts = [
        f"{generate_prose(500, 1)}\n{notice}\n{generate_prose(500, 2)}"
        for notice in NOTICE_CASES
    ]
    actual = collect_notices(scan_licenses(documents(spark, enumerate(texts))))
    assert [[notice[0] for notice in notices] for notices in actual] == list(
        NOTICE_CASES.values()
    )
    assert actual[0] == [("MIT", "permissive", 1.0, 51, 51)]


def test_identifies_full_license_texts_when_rewrapped_or_missing_appendix(spark):
    cases = [
        (license_id, text)
        for license_id, full_text in load_license_texts().items()
        for text in (
            textwrap.fill(full_text, 53),
            full_text.split("END OF TERMS")[0].replace("You", "U"),
        )
    ]
    texts = [
        f"{generate_prose(50, 1)}\n{text}\n{generate_prose(50, 2)}" for _, text in cases
    ]
    actual = collect_notices(scan_licenses(documents(spark, enumerate(texts))))
    assert [[notice[0] for notice in notices] for notices in actual] == [
        [license_id] for license_id, _ in cases
    ]


def brute_force_matches(lines, templates, threshold):
    words = sum(lines, [])
    line_offsets = [0, *accumulate(map(len, lines))]
    matches = []
    for template_index, template in enumerate(templates):
        template_bigrams = Counter(pairwise(template.text.split()))
        for start, end in combinations(range(len(line_offsets)), 2):
            passage_bigrams = Counter(
                pairwise(words[line_offsets[start] : line_offsets[end]])
            )
            overlap = (template_bigrams & passage_bigrams).total()
            total = template_bigrams.total() + passage_bigrams.total()
            if overlap and 2 * overlap / total >= threshold:
                matches.append(
                    (
                        total - 3 * overlap,
                        template_index,
                        start,
                        end,
                        2 * overlap / total,
                    )
                )
    selected = []
    for _, template_index, start, end, dice in sorted(matches):
        if all(end < other[3] or other[4] <= start for other in selected):
            selected.append((*templates[template_index][:2], dice, start + 1, end))
    return selected


def test_pruned_scan_matches_brute_force(spark):
    rng = random.Random(7)
    templates = [
        LicenseTemplate(f"L{n}", "made up", " ".join(rng.choices("abcde", k=n)))
        for n in range(16)
    ]
    tokenized_docs = [
        [rng.choices("abcdef", k=rng.randint(1, 6)) for _ in range(n % 14)]
        for n in range(150)
    ]
    docs_df = documents(
        spark, enumerate("\n".join(map(" ".join, lines)) for lines in tokenized_docs)
    )
    expected = [brute_force_matches(lines, templates, 0.5) for lines in tokenized_docs]
    assert sum(map(len, expected)) > 100
    assert collect_notices(scan_licenses(docs_df, templates, 0.5)) == expected


def test_handles_edge_case_rows(spark):
    records = [
        (None, "All rights reserved"),
        (-1, "All rights"),
        (-1, "All rights"),
        (0, "reserved"),
    ]
    actual = collect_notices(
        scan_licenses(documents(spark, [*records, *enumerate(EDGE_CASE_TEXTS, 1)]))
    )
    assert list(map(len, actual)) == [1] + [0] * (3 + len(EDGE_CASE_TEXTS))


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_notices(
        scan_licenses(documents(spark, [(1, "All rights reserved.")]), [])
    ) == [[]]
