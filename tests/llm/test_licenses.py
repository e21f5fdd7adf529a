"""Test the license scanner. All notices and copyright holders are fictitious."""

import itertools
import re

import pytest

from longstop.llm import queries, sql
from longstop.llm.licenses import compile_template, scan_licenses, split_words
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    run_sql,
    make_invalid_documents,
)


def matches(markup, text):
    return list(compile_template(markup).find(split_words(text.encode())))


def test_license_mentions_match_sql(spark, corpus_dir):
    result = queries.license_scan(spark, corpus_dir).toArrow()
    expected = run_sql(sql.LICENSE_MENTIONS, corpus_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0 < row["score"] < 1) if row["labels"] else row["score"] == 0


def test_nested_optional_regions_match_fully_or_are_skipped():
    markup = "use <<beginOptional>>or <<beginOptional>>even<<endOptional>> sell<<endOptional>> freely"
    assert matches(
        markup, "Use freely! USE, or sell, freely; use or even sell freely"
    ) == [(0, 2, 2), (2, 6, 4), (6, 11, 5)]
    assert (
        matches(markup, "use or freely, use even freely, use or sell it freely") == []
    )


def test_replaceable_regions_match_any_words_up_to_limit():
    markup = 'made by <<var;name="who";match=".+";words="2">> for <<var;match="you|all of us">>'
    assert matches(markup, "made by for you, made by Ann Lee for all of us") == [
        (0, 4, 4),
        (4, 12, 6),
    ]
    assert matches(markup, "made by Ann Lee Ray for you, made by Ann for them") == []


def test_automaton_is_equivalent_to_regex():
    automaton = compile_template(
        'a <<beginOptional>>b <<var;words="2">> a<<endOptional>> <<var;match="b|c c">> a'
    )
    pattern = re.compile("a(b.{0,2}a)?(b|cc)a")
    for letters in (
        letters
        for size in range(1, 9)
        for letters in itertools.product("abc", repeat=size)
    ):
        spans = [
            span[:2] for span in automaton.find([letter.encode() for letter in letters])
        ]
        assert ((0, len(letters)) in spans) == bool(pattern.fullmatch("".join(letters)))


@pytest.mark.parametrize(
    "markup",
    ["", "<<var>>", "a <<endOptional>>", "a <<beginOptional>> b", "a <<other>>"],
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError):
        compile_template(markup)


def test_license_matching_ignores_formatting_but_rejects_changed_words(spark):
    isc_text = """# Copyright (c) 2020, Ann Lee
        # Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
        # granted, provided that the above copyright notice and this permission notice appear in all copies."""
    cc_notices = "Licensed under CC BY-NC 4.0. Released under a Creative Commons Attribution-ShareAlike 3.0 licence."
    texts = [
        isc_text,
        isc_text.replace("and distribute", "and/or distribute"),
        isc_text.replace("any", "no"),
        cc_notices,
    ]
    results = (
        scan_licenses(
            make_documents_df(spark, [make_document(*row) for row in enumerate(texts)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        {(match.label, match.start) for match in row.matches} for row in results
    ] == [
        {("isc", 0)},
        {("isc", 0)},
        set(),
        {("cc-by", 2), ("cc-by-nc-4.0", 0), ("cc-by-sa-3.0", 7)},
    ]
    assert (
        results[0].matches[0].stop == results[0].n_words
        and results[0].score > results[3].score > 0
    )


def test_scan_returns_one_result_per_invalid_row(spark):
    rows = make_invalid_documents()
    scanned_df = scan_licenses(make_documents_df(spark, rows, clashing=True))
    assert_same_rows(scanned_df.select("doc_id"), [(row["doc_id"],) for row in rows])
