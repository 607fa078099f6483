import random

import pyarrow as pa
import pytest

from debtdrift.llm.inputs import read_table
from debtdrift.llm.license_texts import STANDARD_TEMPLATES, LicenseTemplate
from debtdrift.llm.licenses import BAND_ROWS, TemplateIndex, scan_licenses
from debtdrift.llm.queries import license_notices
from tests.llm.corpus import documents, make_text, words


def shingles(tokens: list[str]) -> list[tuple]:
    return list(zip(tokens, tokens[1:], tokens[2:]))


def best_containment(
    template: LicenseTemplate, text: str, window_factor: float
) -> float:
    """Return the highest containment over all windows ``window_factor`` times the template length."""
    template_shingles = set(shingles(template.text.split()))
    text_shingles = shingles(text.split())
    windows = (
        text_shingles[n : n + int(window_factor * len(template_shingles))]
        for n in range(len(text_shingles))
    )
    return max(len(template_shingles.intersection(window)) for window in windows) / len(
        template_shingles
    )


def test_each_standard_notice_matches_only_its_own_license():
    index = TemplateIndex(STANDARD_TEMPLATES, 0.8, 1e-6)
    notices = [template.text.upper() for template in STANDARD_TEMPLATES]
    texts = [
        f"{make_text(n, n)} {notice} {make_text(9, n)}"
        for n, notice in enumerate(notices)
    ]
    for n, matches in enumerate(index.matches(pa.array(texts))):
        actual = [
            (match.license, match.first_word, match.containment) for match in matches
        ]
        assert actual == [(STANDARD_TEMPLATES[n].license, n, 1.0)]
    for scale in index.scales:
        assert (1 - scale.least_jaccard**BAND_ROWS) ** scale.bands <= 1e-6


def test_lsh_bands_retrieve_all_sliding_window_matches():
    rng = random.Random(0)
    templates = [
        LicenseTemplate(str(size), make_text(size, size))
        for size in (3, 7, 19, 35, 66, 140)
    ]
    index = TemplateIndex(templates, 0.8, 1e-6)
    outcomes = set()
    for case in range(120):
        template = templates[case % len(templates)]
        notice = template.text.split()
        for _ in range(rng.randint(0, 1 + len(notice) // 6)):
            notice.insert(rng.randrange(len(notice)), "inserted")
        text = " ".join([*words(case, "lead"), *notice, *words(case % 7, "tail")])
        (matches,) = index.matches(pa.array([text]))
        outcomes.add(bool(matches))
        if matches:
            assert 0.8 <= matches[0].containment <= best_containment(template, text, 4)
        else:
            assert best_containment(template, text, 1.5) < 0.8
    assert outcomes == {True, False}


def test_scattered_shingles_do_not_match():
    template = LicenseTemplate("own", make_text(20, 0))
    text = f" {make_text(50, 1)} ".join(map(" ".join, shingles(template.text.split())))
    assert TemplateIndex([template], 0.8, 1e-6).matches(pa.array([text])) == [[]]


def test_scan_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = f"All rights\n * reserved {make_text(300_000, 0)} “Released under the MIT License”"
    rows = [
        (1, None),
        (2, ""),
        (None, "CC BY 4.0"),
        *[(4, "all rights")] * 2,
        (5, long_text),
    ]
    assert [row[:2] for row in scan_licenses(documents(spark, rows)).collect()] == [
        (1, []),
        (2, []),
        (None, ["CC-BY-4.0"]),
        (4, []),
        (4, []),
        (5, ["LicenseRef-Proprietary", "MIT"]),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_invalid_templates():
    for templates in ([], [LicenseTemplate("short", "two words")]):
        with pytest.raises(ValueError):
            TemplateIndex(templates, 0.8, 1e-6)


def test_detects_licenses_in_sample_documents(spark, data_root):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-Proprietary": "All rights reserved",
        "MIT": "under the MIT License",
    }
    data_dir = str(data_root / "sf0.01")
    joined_df = license_notices(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    for row in joined_df.collect():
        assert row.licenses == [
            name for name, phrase in phrases.items() if phrase in row.text
        ]
