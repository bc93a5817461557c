"""Tests for exact and fuzzy license matching, including distinguishing similar licenses."""

import random

import pytest

from tallymark.llm import queries
from tallymark.llm.license_templates import TEMPLATES, Template, phrase
from tallymark.llm.licenses import scan_licenses
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
    write_corpus,
)


def collect_license_matches(spark, texts, *templates):
    scanned = scan_licenses(make_df(spark, enumerate(texts), TEXTS_SCHEMA), *templates)
    return [row.matches for row in sorted(scanned.collect())]


def test_base_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = (
        "under the MIT license,cc,by,nc,CC BY-NC,Apache\nLicense,version,2.0,20,the mit"
    )
    fragments = [part + sep for part in parts.split(",") for sep in "  _\n\xa0é"]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(400)]
    texts += ["cc by nc", "cc by", "cc by nc " * 500, "under the MİT license"]
    rows = [*enumerate(texts, start=100), *make_edge_case_rows()]
    actual = collect_sorted(
        queries.license_findings(spark, write_corpus(tmp_path, rows, []))
    )
    expected = [(doc_id, *plain.license_phrases(text)) for doc_id, text in rows]
    assert [row[:6] for row in actual] == sort_rows(expected)
    # The fragments can also combine into "CC BY 2.0", which has no base phrase.
    normalised = {
        n: f" {' '.join(plain.alphanumeric_words(text))} " for n, text in rows
    }
    cc_by_ids = {n for n, text in normalised.items() if " cc by 2 0 " in text}
    for row in actual:
        labels = sorted(
            {*row[5].split(","), "cc-by" if row[0] in cc_by_ids else ""} - {""}
        )
        assert row[6:] == (",".join(labels), float(bool(labels)))


def test_each_template_matches_only_its_own_label(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(rng, 30)}\n{template.text}\n{prose(rng, 30)}" for template in TEMPLATES
    ]
    for index, (template, matches) in enumerate(
        zip(TEMPLATES, collect_license_matches(spark, texts))
    ):
        assert {match.label for match in matches} == {template.label}
        assert (index, 30, 1.0) in [
            (m.template, m.first_word, m.score) for m in matches
        ]


def test_detects_spdx_identifiers_and_short_names(spark):
    lines = [
        f"// SPDX-License-Identifier: {name}"
        for name in ("BSD-3-Clause", "AGPL-3.0-only")
    ]
    matches = collect_license_matches(spark, [*lines, "Photo: CC BY-ND 4.0"])
    assert [match.label for [match] in matches] == ["bsd", "agpl-3", "cc-by-nd"]


def test_edits_that_shift_alignment_yield_a_single_span(spark):
    words = [f"w{n}" for n in range(40)]
    variants = [
        [*words[:10], "and", "also", *words[10:25], *words[26:]],
        [*words[:20], "changed", *words[21:]],
        [*words, *["filler"] * 30, *words],
        words[:25],
        [*words[20:], *words[:20]],
    ]
    texts = [" ".join(["some", "start", *variant, "end"]) for variant in variants]
    assert collect_license_matches(
        spark, texts, [Template("made-up", " ".join(words))]
    ) == [
        [("made-up", 0, 2, 41, 39 / 41)],
        [("made-up", 0, 2, 40, 39 / 40)],
        [("made-up", 0, 2, 40, 1), ("made-up", 0, 72, 40, 1)],
        [],
        [],
    ]


def test_edge_case_rows_without_licenses_have_no_matches(spark):
    rows = scan_licenses(make_edge_case_df(spark)).collect()
    assert len(rows) == len(make_edge_case_rows()) and not any(
        row.matches for row in rows
    )


def test_accepts_empty_input_and_rejects_short_template(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ValueError, match="3 words"):
        collect_license_matches(spark, [], [phrase("mit", "MIT license")])
