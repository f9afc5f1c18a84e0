import re

import pytest

from sparkmart.llm import license_rules, licenses

CASES = {
    "": "", "no terms": "", "The MIT\n  License applies": "mit", "submit license": "", "mit licenses": "",
    "Licensed under the Apache License, Version 2.0": "apache-2.0", "GNU General Public License v3": "gpl-3.0",
    "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "All rights\nreserved.": "all-rights-reserved",
    "see https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
    "general public license 1991": "", "Apache License 2019": "", "a fair license fee": "",
    "under the Fair License": "fair", "Apache License 2": "apache-2.0",
    "MIT License. Eclipse Public License 2.0": "epl-2.0,mit",
}


def test_labels_after_suppression(documents):
    rows = licenses.license_matches(documents([*CASES, None])).orderBy("doc_id").collect()
    found = [",".join(sorted({m["label"] for m in r["matches"]} - {"apache", "gpl"})) for r in rows]
    assert found == [*CASES.values(), ""]


def test_phrases_at_all_places(documents, prose):
    text = f"MIT license mit-LICENSE {prose(1, 900)} é Apache\t\nLicense 🙂 general public license mit éLicense"
    row = licenses.license_matches(documents([text])).first()
    word = license_rules.LETTER
    exact = sorted((m.start(), m.end(), label) for phrase, label in license_rules.PHRASES.items()
                   for m in re.finditer(f"(?<!{word}){'[^a-z0-9é🙂]+'.join(phrase.split())}(?!{word})",
                                        text.lower()))
    assert sorted((m["start"], m["end"], m["label"]) for m in row["phrases"]) == exact and len(exact) == 4


def test_matches_inside_stronger_ones_go(documents):
    rule = license_rules.Rule
    table = [rule("long", 3, "licence", "one licence text"), rule("inner", 3, "licence", "licence"),
             rule("stronger", 2, "licence", "licence text")]
    row = licenses.license_matches(documents(["one licence text, licence"]), table=table).first()
    assert [(m["label"], m["start"]) for m in row["matches"]] == [("long", 0), ("stronger", 4), ("inner", 18)]


def test_every_rule_can_pass_its_gates():
    for rule in license_rules.rules():
        text = rule.pattern.replace("\\", "").replace("licen[cs]e", "license")
        assert rule.keyword and rule.keyword in text, rule
        assert any(gate in text for gate in license_rules.GATES) or "sil" in text, rule


def test_no_python_in_the_plan(documents):
    plan = licenses.license_matches(documents(["a"]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


@pytest.mark.parametrize("text, words", [("", 0), ("A-b c", 3), ("é🙂x 1\x7f2", 3)])
def test_word_count(documents, text, words):
    row = licenses.license_matches(documents([text])).select(licenses.word_count("lower")).first()
    assert row[0] == words


def test_many_matches_are_all_kept(documents):
    text = "mit license and apache license 2.0 or " * 150
    row = licenses.license_matches(documents([text])).first()
    assert sorted(m["start"] for m in row["phrases"]) == sorted(m.start() for m in re.finditer("mit|apache", text))
    labels = [m["label"] for m in row["matches"] if m["label"] == "apache-2.0"]
    assert len(labels) == 150
