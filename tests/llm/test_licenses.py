import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.license_templates import MIT_GRANT, TEMPLATES
from reelmart.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    LicenseIndex,
    banded_alignment,
    scan_licenses,
    winnow,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

INDEX = LicenseIndex(TEMPLATES, 0.75)
SEQUENCES = st.lists(st.integers(0, 3), max_size=10)


def strip_template_markup(template: str) -> str:
    return template.replace("[", "").replace("]", "").rstrip(".")


def test_detects_license_notices_in_sample_corpus(spark, sample_tables):
    notices = {
        "Apache-2.0": "licensed under the apache license version 20",
        "CC-BY-NC-4.0": "licensed under cc bync 40",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    expected = {}
    for row in read_parquet_rows(sample_tables, "documents"):
        normalized = " ".join(
            "".join(
                c for c in row["text"].lower() if c.isalnum() or c.isspace()
            ).split()
        )
        expected[row["doc_id"]] = ",".join(
            name for name, notice in notices.items() if notice in normalized
        )
    assert len(set(expected.values())) > 5
    assert (
        dict(
            queries.document_licenses(spark, sample_tables)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_each_template_matches_only_itself():
    matches = INDEX.scan(
        [
            f"é😀 {strip_template_markup(template.text)}. {generate_text(5, 0)}"
            for template in TEMPLATES
        ]
    )
    assert matches == [
        [(3, 3 + len(strip_template_markup(text)), name, category, 1.0)]
        for name, category, text in TEMPLATES
    ]


def test_reports_coverage_for_edited_and_reflowed_text():
    words = replace_words(strip_template_markup(MIT_GRANT), [20, 40]).split()
    words = [*words[:10], "added", "words", *words[10:30], *words[33:]]
    text = textwrap.fill(" ".join(words), 30, subsequent_indent="# ")
    [[match]] = INDEX.scan([text])
    assert match[:3] == (0, len(text), "MIT")
    # Of the template's 67 words, two were replaced and three removed.
    assert match.coverage == pytest.approx(62 / 67)


def test_ignores_near_misses_fragments_and_mentions():
    texts = [
        "Released under the XYZ License",
        "some rights reserved",
        strip_template_markup(MIT_GRANT)[:150],
        "All rights",
        "reserved",
    ]
    texts.append("This essay is about the GNU General Public License, version 2.")
    assert INDEX.scan(texts) == [[]] * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = f"All rights reserved. {generate_text(200_000, 0)} all rights reserved, ALL RIGHTS RESERVED"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(None, "Released under the MIT License.")] * 2,
    ]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    end_offsets = [
        [match.end for match in row.licenses] for row in scanned_df.collect()
    ]
    assert end_offsets == [
        [],
        [],
        [19, len(long_text) - 21, len(long_text)],
        [30],
        [30],
    ]
    assert_conflicting_columns_preserved(scanned_df)
    assert scan_licenses(documents(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_score_matches_full_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal_score = scores[i, j] + (MATCH if template[i] == text[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    score, pairs = banded_alignment(template, text, 0, 10)
    assert score == scores.max()
    assert all(template[i] == text[j] for i, j in pairs)


def test_winnow_selects_rightmost_min_hash_per_window():
    assert winnow(np.array([5, 3, 3, 9, 8, 7, 1]), 3).tolist() == [2, 5, 6]
