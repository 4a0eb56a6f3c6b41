"""Test license detection on synthetic documents with injected license notices."""

import re
from pathlib import Path

import pytest
from pytest import approx

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    uses_python_worker,
    with_conflicting_columns,
)
from wattfold.llm.license_templates import TEMPLATES, Template
from wattfold.llm.licenses import Banding, choose_banding, find_licenses
from wattfold.llm.queries import license_scan, read_documents

TEMPLATE_TEXTS = {
    (template.license, template.form): template.text for template in TEMPLATES
}
# Synthetic notices, written independently of the templates, mapped to their expected licenses.
NOTICES = {
    "Photo: Attribution-NonCommercial 3.0 Unported": {"CC-BY-NC-3.0"},
    "Text is available under CC BY-SA 3.0; icons CC BY 4.0": {
        "CC-BY-SA-3.0",
        "CC-BY-4.0",
    },
    "<a href='https://creativecommons.org/licenses/by-nc/4.0/deed.de'>": {
        "CC-BY-NC-4.0"
    },
    "a Creative Commons Attribution-Noncommercial-No Derivative Works 2.5 License": {
        "CC-BY-NC-ND-2.5"
    },
    "Share it (CC BY-NC-SA).": {"CC-BY-NC-SA"},
    "GNU General Public License version 2 or GNU Lesser General Public License version 3": {
        "GPL-2.0",
        "LGPL-3.0",
    },
    "Distributed under the LGPLv2.1, docs under the GPLv3": {"LGPL-2.1", "GPL-3.0"},
    "the GNU General Public License version 4, the Apache License Version 3.0, or Mozilla Public License": set(),
    "// SPDX-License-Identifier: MIT AND GPL-3.0-only": {"MIT", "GPL-3.0"},
    "# İ SPDX-License-Identifier: MIT-0\nAND Zlib": {"MIT-0"},
    "spdx-license-identifier: ((GPL-2.0+ WITH Linux-syscall-note) or mit). Thanks": {
        "GPL-2.0",
        "MIT",
    },
    "Write SPDX-License-Identifier: and then a name": set(),
}
# The full license texts shipped with Debian, and the expected license for each file.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    **{
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
}


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.fixture
def scan(spark):
    return lambda texts, *args: sorted(
        map(tuple, find_licenses(make_documents(spark, texts), *args).collect()),
        key=str,
    )


def test_banding_meets_target_recall_for_least_similar_window():
    assert (
        choose_banding([1, 50], 80, 0.999) == Banding(52, 1)
        and (7 / 8) ** 52 < 0.001 < (7 / 8) ** 51
    )
    assert (
        choose_banding([50], 80, 0.999) == Banding(32, 2)
        and (1 - (4 / 9) ** 2) ** 32 < 0.001
    )


def test_detects_every_template_at_every_offset_without_false_matches(scan):
    # Older Creative Commons versions differ from 4.0 only in their digits, so offsets are assigned to them round-robin.
    cases = [
        (template, offset)
        for n, template in enumerate(TEMPLATES)
        if template.license
        for offset in (
            [n % 9] if re.match("CC-.*-[1-3]", template.license) else range(9)
        )
    ]
    texts = [
        f"{generate_prose(n, offset)} {template.text.upper()} {generate_prose(n, n % 7, 'xb')}"
        for n, (template, offset) in enumerate(cases)
    ]
    expected = [
        (n, template.license, template.form, 1.0, offset)
        for n, (template, offset) in enumerate(cases)
    ]
    assert sorted(row[:5] for row in scan(texts)) == expected


def test_edited_notice_matches_with_exact_containment_score(scan):
    grant = TEMPLATE_TEXTS["MIT", "grant"]
    edited = grant.replace("any person", "any natural or legal person").replace(
        "merge, ", ""
    )
    containment = len(shingles(edited) & shingles(grant)) / len(shingles(grant))
    matches = scan(
        [
            f"{generate_prose(1)} {edited} {generate_prose(2)}",
            f"{generate_prose(3)} {grant[: len(grant) // 2]}",
        ]
    )
    assert [row[:5] for row in matches] == [
        (0, "MIT", "grant", approx(containment), 120)
    ] and containment < 0.95


def test_detects_spdx_tags_in_source_files(scan):
    spdx_ids = ["GPL-2.0-or-later", "BSD-3-Clause", "CC-BY-SA-4.0", "LicenseRef-House"]
    matches = scan(
        [
            f"/* SPDX-License-Identifier: {name} */\n{generate_prose(1)}"
            for name in spdx_ids
        ]
    )
    assert [(row[1], row[-1]) for row in matches] == list(
        zip(["GPL-2.0", *spdx_ids[1:]], spdx_ids)
    )


def test_distinguishes_similar_licenses(scan):
    matches = scan(
        [
            f"{generate_prose(n, 30)} {notice} {generate_prose(n, 30)}"
            for n, notice in enumerate(NOTICES)
        ]
    )
    assert {
        notice: {row[1] for row in matches if row[0] == n}
        for n, notice in enumerate(NOTICES)
    } == NOTICES


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system carries no license texts"
)
def test_identifies_full_license_texts_and_ignores_cross_references(scan):
    matches = [
        row
        for row in scan(
            [(SYSTEM_LICENSES_DIR / name).read_text() for name in FULL_TEXT_LICENSES]
        )
        if row[2] != "notice"
    ]
    assert sorted({row[:2] for row in matches}) == list(
        enumerate(FULL_TEXT_LICENSES.values())
    )


def test_scattered_phrases_do_not_match(scan):
    words = TEMPLATE_TEXTS["ISC", "grant"].split()
    scattered = " ".join(
        " ".join([*words[i : i + 6], generate_prose(i, 40)])
        for i in range(0, len(words), 3)
    )
    assert shingles(TEMPLATE_TEXTS["ISC", "grant"]) <= shingles(scattered)
    assert scan([scattered]) == []


def test_handles_edge_case_duplicate_and_long_documents(spark):
    repeated = "All rights reserved. " * 2 + "Released under the MIT license"
    rows = [
        *EDGE_CASE_TEXTS,
        (20, repeated),
        (20, repeated),
        (None, generate_prose(1, 60_000) + " CC0 1.0 Universal"),
    ]
    matches = find_licenses(
        with_conflicting_columns(
            make_documents(spark, rows), "words", "key", "start", "license"
        )
    ).collect()
    assert sorted(map(tuple, matches), key=str) == [
        (20, "All-Rights-Reserved", "notice", 1.0, 0, 2, None),
        (20, "MIT", "name", 1.0, 7, 10, None),
        (None, "CC0-1.0", "name", 1.0, 60_000, 60_003, None),
    ]


def test_handles_custom_templates_and_empty_input(scan):
    templates = [
        Template(
            "House",
            "notice",
            "Nur für den Gebrauch im Hause bestimmt, Weitergabe verboten",
        )
    ]
    assert [
        row[:2] for row in scan([templates[0].text, "All rights reserved"], templates)
    ] == [(0, "House")]
    assert scan([]) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan([], [Template("MIT", "name", "MIT License")])


def test_query_matches_brute_force_without_python_workers(spark, sample):
    patterns = [
        (
            template[:2],
            shingles(template.text),
            set().union(*map(shingles, template.required)),
        )
        for template in TEMPLATES
    ]
    ngrams_by_doc = {
        row.doc_id: shingles(row.text)
        for row in read_documents(spark, sample).collect()
    }
    expected = set()
    for doc_id, doc_ngrams in ngrams_by_doc.items():
        matches = [
            (key, ngrams)
            for key, ngrams, required in patterns
            if required <= doc_ngrams and len(ngrams & doc_ngrams) >= 0.8 * len(ngrams)
        ]
        expected |= {
            (doc_id, *key)
            for key, ngrams in matches
            if not any(ngrams < other for _, other in matches)
        }
    result = license_scan(spark, sample)
    assert {tuple(row)[:3] for row in result.collect()} == expected != set()
    assert not uses_python_worker(result)
