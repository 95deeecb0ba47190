import re
from random import Random

import pytest

from herdpool.llm import queries
from herdpool.llm.license_rules import LICENSE_RULES, Rule
from herdpool.llm.licenses import scan_licenses
from herdpool.sources.tables import table_path
from tests.llm.corpus import make_documents_df, read_stored_rows
from tests.support import physical_plan, collect_sorted

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC-BY-NC-SA": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "a Creative Commons picture": ["cc"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Namensnennung - Nicht-kommerziell": ["cc-by-nc"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU General Public Licence": ["gpl"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause": [
        "gpl-2.0",
        "bsd-3-clause",
    ],
    "SPDX-License-Identifier: MIT": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under the MIT License.": ["mit", "mit"],
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy": [
        "mit"
    ],
    "Mozilla Public License, v. 2.0": ["mpl-2.0"],
    "Copyright (c) 2019-2024 Nobody. ALL RIGHTS\nRESERVED": ["copyright", "reserved"],
    "Tous droits réservés": ["reserved"],
    "not licensed under the GPL, but under the ISC license": ["isc"],
    "This is not in the public domain.": [],
    "The Apache 2 web server, a driving license, artistic license, Kaffee mit Milch, reserved seats.": [],
}
BASE_LICENSE_PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def expected_base_matches(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        i: BASE_LICENSE_PHRASES[phrase]
        for i in range(len(words))
        for phrase in BASE_LICENSE_PHRASES
        if tuple(words[i : i + len(phrase)]) == phrase
    }
    labels = ",".join(sorted({*matches.values()}))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def generate_matching_texts(rule: Rule, rng: Random) -> set[str]:
    """Generate texts that match the rule's pattern by randomly expanding its alternatives and optional parts."""

    def expand_group(match: re.Match) -> str:
        min_repeats, max_repeats = (
            (0, 1)
            if match["optional"]
            else (int(match["least"] or 1), int(match["most"] or 1))
        )
        return rng.choice(match["choices"].split("|")) * rng.randint(
            min_repeats, max_repeats
        )

    def generate_text() -> str:
        text = (
            re.sub(r"\(\?<?![^()]*\)", "", rule.pattern)
            .replace(r"\S+", "thing")
            .replace("[0-9]{2}", "99")
        )
        text = re.sub(r"\[(\w+)\]", lambda match: rng.choice(match[1]), text)
        text = re.sub(r"([\w ])\?", r"(\1)?", text)
        while "(" in text:
            text = re.sub(
                r"\((?P<choices>[^()]*)\)((?P<optional>\?)|\{(?P<least>\d+),(?P<most>\d+)\})?",
                expand_group,
                text,
            )
        return text

    texts = {generate_text() for _ in range(30)}
    return {
        text.replace("@", "").replace(".", "'")
        for text in texts
        if re.match(f" ({rule.pattern}) $", f" {text} ")
    }


def test_each_rule_determines_the_label_of_its_matching_texts(spark):
    rng = Random(0)
    cases = [
        (rule, text)
        for rule in LICENSE_RULES
        for text in sorted(generate_matching_texts(rule, rng))
    ]
    assert {rule for rule, _ in cases} == set(LICENSE_RULES)
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(f"Note: {text}. End" for _, text in cases))
    )
    actual = [
        (text, set(labels))
        for (_, text), (_, labels) in zip(
            cases, collect_sorted(scanned_df, "doc_id", "notices.label")
        )
    ]
    assert [
        case
        for case, (rule, _) in zip(actual, cases)
        if case[1] != {rule.label} - {None}
    ] == []


def test_assigns_most_specific_label_to_notices(spark):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(NOTICES)))
    assert (
        dict(
            zip(
                NOTICES,
                (
                    labels
                    for _, labels in collect_sorted(
                        scanned_df, "doc_id", "notices.label"
                    )
                ),
            )
        )
        == NOTICES
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))


def test_each_rule_is_a_unique_valid_regex_with_a_keyword():
    assert len({rule.pattern for rule in LICENSE_RULES}) == len(LICENSE_RULES) > 250
    assert all(
        re.compile(rule.pattern) and rule.keyword.isalnum() for rule in LICENSE_RULES
    )
    with pytest.raises(ValueError, match="keyword"):
        assert Rule("x", "(@a|b) c").keyword


def test_resolves_overlapping_matches_by_priority_and_nested_matches_by_length(spark):
    rules = [
        Rule("first", "@a b", 1),
        Rule("shadowed", "@a b c", 1),
        Rule("inner", "@b", 1),
        Rule("crossing", "b @c", 1),
        Rule("strong", "c @d", 2, 0.75),
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, [(1, "a b c"), (2, "x a b c d")]), rules, phrases=[]
    ).orderBy("doc_id")
    assert [
        ([notice[:3] for notice in row.notices], row.score)
        for row in scanned_df.collect()
    ] == [
        ([("first", 0, 1), ("crossing", 1, 2)], 0.5),
        ([("first", 1, 2), ("strong", 3, 4)], 0.75),
    ]


def test_counts_base_phrases_in_stored_and_edge_case_rows(spark, data_dir, folder):
    edge_cases = [
        "cc cc_BY cc by",
        "écc by, cc byé, cc by",
        "all rİghts reserved",
        "general public licence",
        "cc",
        "",
        None,
    ]
    edge_cases += ["word " * 100_000 + "cc by " * 2000, "cc by email", *NOTICES]
    docs = [
        *read_stored_rows(data_dir, "documents", "doc_id", "text"),
        *enumerate(edge_cases, -99),
        *[(None, "cc by")] * 2,
    ]
    make_documents_df(spark, docs).write.parquet(table_path(folder, "documents"))
    actual = collect_sorted(queries.license_labels(spark, folder))
    assert sorted((row[:6] for row in actual), key=str) == sorted(
        ((doc_id, *expected_base_matches(text)) for doc_id, text in docs), key=str
    )
    for *_, base_labels, labels, score in actual:
        assert {*base_labels.split(",")} - {""} <= {*labels.split(",")}
        assert 0 <= score <= 1 and bool(score) == bool(labels)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
