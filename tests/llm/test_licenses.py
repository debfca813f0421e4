"""Test that license notices are detected at any offset, without false positives."""

import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from routegraph.llm import queries
from routegraph.llm.license_templates import TEMPLATES, LicenseTemplate
from routegraph.llm.licenses import LshConfig, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import assert_rows

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": {
        "GPL-3.0"
    },
    "All rights reserved.": {"proprietary"},
    "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"},
    "Released under the MIT License.": {"MIT"},
    "Licensed under the Apache License, Version 2.0.": {"Apache-2.0"},
    "Licensed under the Apache License 2.0": {"Apache-2.0"},
    "subject to the terms of the Eclipse Public License, v. 2.0": {"EPL-2.0"},
    "subject to the terms of the Mozilla Public License, v. 1.1": {"MPL-1.1"},
    "subject to the terms of the Imaginary Public License, v. 2.0": set(),
    "GNU General Public License, version 1": {"GPL-1.0"},
    "GNU General Public License, version 2.5": set(),
    "under the terms of the GNU General Public License, version 2.0": {"GPL-2.0"},
    "released under the GNU General Public License by its authors": {"GPL"},
    "a history of the GNU General Public License": set(),
    "GNU Lesser General Public License, version 2.1": {"LGPL-2.1"},
    "available under the GPLv3.": {"GPL-3.0"},
    "SPDX-License-Identifier: MIT": {"MIT"},
    "SPDX-License-Identifier: MIT-0": {"MIT-0"},
    "SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0"},
    "SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
    "CC BY-NC 2.0": {"CC-BY-NC-2.0"},
    "CC BY 4.0, CC BY-SA 3.0": {"CC-BY-4.0", "CC-BY-SA-3.0"},
    f"CC BY 4.0 {generate_text(0, 300)} Creative Commons Attribution-NonCommercial-ShareAlike License 4.0": {
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
    },
}


def terms_of(text):
    return [
        term.removesuffix(".0")
        for term in re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", text.lower())
    ]


def licenses_by_id(matches):
    licenses = defaultdict(set)
    for row in matches.collect():
        licenses[row.doc_id].add(row.license)
    return licenses


def test_notices_match_expected_licenses(spark):
    texts = [
        f"{generate_text(n, n)} {notice} {generate_text(-n, 5)}"
        for n, notice in enumerate(NOTICES)
    ]
    actual = licenses_by_id(scan_licenses(documents(spark, texts)))
    assert {notice: actual[n] for n, notice in enumerate(NOTICES)} == NOTICES


def test_every_template_matches_its_license_at_every_offset(spark):
    cases = [
        case
        for case in itertools.product(TEMPLATES, range(9))
        if " OR " not in case[0].text[:20]
    ]
    texts = [
        f"{generate_text(n, offset)} {template.text.upper()} {generate_text(n, n % 7)}"
        for n, (template, offset) in enumerate(cases)
    ]
    expected = [
        (
            template.license,
            template.category,
            1.0,
            offset,
            offset + len(terms_of(template.text)),
        )
        for template, offset in cases
    ]
    assert_rows(
        scan_licenses(documents(spark, texts)),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_containment_is_exact_and_edits_are_tolerated_outside_required_phrases(spark):
    words = list(dict.fromkeys(terms_of(generate_text(7, 60, "south"))))[:25]
    marked = " ".join(
        [
            *words[:5],
            "<<",
            *words[5:9],
            ">>",
            *words[9:20],
            "<<",
            words[20],
            ">>",
            *words[21:],
        ]
    )
    templates = [
        LicenseTemplate("marked", "a", "made-up", marked),
        LicenseTemplate("plain", "b", "made-up", " ".join(words)),
    ]
    edits = itertools.product(range(25), (0, 1, 3, 7), ([], ["new"], ["new"] * 5))
    texts = [
        " ".join(
            [generate_text(pos, 9), *words[:pos], *inserted, *words[pos + n_deleted :]]
        )
        for pos, n_deleted, inserted in edits
    ]
    expected = []
    for n, terms in enumerate(map(terms_of, texts)):
        containment = (
            len(set(itertools.pairwise(words)) & set(itertools.pairwise(terms))) / 24
        )
        has_required_phrases = words[20] in terms and any(
            terms[pos : pos + 4] == words[5:9] for pos in range(len(terms))
        )
        expected += [
            (n, name, containment)
            for name in ("plain", "marked")[: 1 + has_required_phrases]
            if containment >= 0.8
        ]
    assert_rows(
        scan_licenses(documents(spark, texts), templates).select(
            "doc_id", "license", "containment"
        ),
        expected,
    )


def test_query_finds_exactly_the_known_notices_without_python_udfs(spark, data_dirs):
    matches = queries.license_matches(spark, data_dirs["medium"])
    docs = queries.read_corpus(spark, data_dirs["medium"])
    doc_notices = [
        (doc.doc_id, line)
        for doc in docs.collect()
        for line in NOTICES
        if line.lower() in doc.text.lower()
    ]
    expected = {
        (doc_id, name) for doc_id, notice in doc_notices for name in NOTICES[notice]
    }
    assert expected
    assert_rows(matches.select("doc_id", "license"), expected)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(matches))


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(0.6, 1e-6), LshConfig(rows_per_band=2)]
)
def test_lsh_banding_meets_false_negative_bound(spark, banding):
    assert (
        1 - banding.least_similarity**banding.rows_per_band
    ) ** banding.n_bands <= banding.miss_probability
    texts = [
        f"{generate_text(seed, 8 + seed % 4)} All rights reserved. {generate_text(-seed, 9)}"
        for seed in range(1000)
    ]
    assert scan_licenses(documents(spark, texts), TEMPLATES[:1], banding).count() >= 999


def test_handles_edge_case_rows_long_texts_and_scattered_words(spark):
    scattered = f"all rights {generate_text(1, 200)} rights reserved"
    texts = [
        *EDGE_CASE_TEXTS,
        scattered,
        generate_text(2, 80_000) + " CC0 1.0 Universal",
        *["All rights reserved"] * 3,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 102, 102, None]
    docs = documents(spark, texts, ids).withColumns(
        {"license": lit(1), "terms": lit(2), "start": lit("x")}
    )
    expected = [(101, "CC0-1.0"), (102, "proprietary"), (None, "proprietary")]
    assert_rows(scan_licenses(docs).select("doc_id", "license"), expected)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_rejects_two_word_template(spark):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(
            documents(spark, ["a"]),
            [LicenseTemplate("MIT", "MIT", "permissive", "MIT License")],
        )
