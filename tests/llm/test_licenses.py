"""Tests for detecting license statements injected into synthetic text."""

from __future__ import annotations

import pytest

from airledger.llm import queries
from airledger.llm.license_templates import TEMPLATES, Template
from airledger.llm.licenses import LshConfig, scan_licenses
from tests.llm.samples import documents, edited, read_input_texts, random_text
from tests.support import collect_sorted_rows


def test_detects_each_template_at_any_offset_without_matching_similar_licenses(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(7)]
    texts = [
        f"{random_text(template, n)} {template.text.upper()}. {random_text(n, n % 3)}"
        for template, n in cases
    ]
    assert collect_sorted_rows(scan_licenses(documents(spark, enumerate(texts)))) == [
        (doc_id, template.license, template.category, 1.0, offset)
        for doc_id, (template, offset) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "banding",
    [LshConfig(), LshConfig(window=3, stride=1, rows_per_band=2)],
    ids=["default", "wide"],
)
def test_containment_is_exact_and_scattered_words_do_not_match(spark, banding):
    terms = random_text("terms", 32)
    first_half = " ".join(terms.split()[:17])
    second_half = " ".join(terms.split()[15:])
    templates = [
        Template("Own", "restricted", terms),
        Template("Tiny", "permissive", "too short"),
    ]
    rows = [
        (1, edited(terms, [10])),
        (2, edited(terms, [10, 20])),
        (3, edited(terms, [5, 15, 25])),
    ]
    rows += [
        (4, f"{first_half} {random_text(4, 200)} {second_half}"),
        (5, f"{random_text(5, 100_000)} {terms} {terms}"),
    ]
    rows += [
        (6, None),
        (7, ""),
        (8, "too short"),
        (None, terms),
        (None, terms),
        (1, terms),
    ]
    matches_df = scan_licenses(documents(spark, rows), templates, banding=banding)
    assert collect_sorted_rows(matches_df, "doc_id", "containment", "first_word") == [
        (None, 1.0, 0),
        (1, 0.9, 0),
        (1, 1.0, 0),
        (2, 0.8, 0),
        (5, 1.0, 100_000),
    ]


def test_detects_license_text_without_header_or_appendix(spark):
    mit_text = """to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
    SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    # The reworded opening and the truncated texts are synthetic test data.
    reworded = f"Anyone may deal in the Software without restriction, including without limitation the rights {mit_text}"
    longest_texts = {
        template.license: template.text
        for template in sorted(TEMPLATES, key=lambda template: len(template.text))
    }
    names = ["Apache-2.0", "BSD", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "Unlicense"]
    texts = [" ".join(longest_texts[name].split()[12:]) for name in names] + [
        reworded,
        f"{reworded} All rights reserved.",
    ]
    texts += [
        edited(longest_texts["LGPL-2.1"], [500]),
        longest_texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL"),
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "license"
    )
    expected_edited = [
        (7, "MIT"),
        (8, "All-Rights-Reserved"),
        (8, "MIT"),
        (9, "LGPL-2.1"),
        (10, "AGPL-3.0"),
    ]
    assert actual == [*enumerate(names), *expected_edited]


def test_shortest_notice_meets_lsh_recall_target(spark):
    texts = [
        f"{random_text(n, 5 + n % 3)} all rights reserved {random_text(-n, 5)}"
        for n in range(3000)
    ]
    assert scan_licenses(documents(spark, enumerate(texts))).count() >= 3000 * (
        1 - LshConfig().miss_rate
    )


def test_license_statements_query_finds_embedded_notices(spark, medium_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "MIT": "the MIT License",
    }
    texts = read_input_texts(medium_dir)
    expected = [
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, notice in notices.items()
        if notice in text
    ]
    assert (
        collect_sorted_rows(
            queries.license_statements(spark, medium_dir), "doc_id", "license"
        )
        == expected
        != []
    )
