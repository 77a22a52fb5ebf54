import random
import re

from salescope.llm import licences

SCHEMA = "doc_id bigint, text string, words string, found string"


def test_base_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    bits = ["CC", "by", "cc-BY", "General", "public", "License", "all rights", "Reserved.", "naïve", "x1", "…", "\x00", "licensed under", "MIT", "4.0"]
    texts = [None, "", "...", "cc by cc by", "É"] + [rng.choice([" ", "\n", ", "]).join(rng.choices(bits, k=rng.randrange(90))) for _ in range(300)]
    spark.createDataFrame([(d, t, "x", None) for d, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in licences.document_licences(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for d, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in licences.BASE.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        r = got[d]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places)), text
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {*r["base_labels"].split(",")} - {""} <= {*r["labels"].split(",")} and 0 <= r["score"] <= 1


def test_rules_and_suppression(spark):
    cases = {
        "SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "Released under the MIT License.": {"mit"},
        "licensed under the GNU Lesser General Public License v3": {"lgpl-3.0"},
        "This text is available under CC BY-NC-SA 4.0": {"cc-by-nc-sa-4.0"},
        "Copyright (c) 2021 A. Nother, BSD 3-Clause License": {"copyright", "bsd-3-clause"},
        "Released under the X11 license": {"mit"},
        "the Expat license": {"mit"},
        "the FreeBSD license": {"bsd-2-clause"},
        "I permit it under protest": set(),
    }
    frame = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(cases)], SCHEMA)
    got = {r["doc_id"]: {d["label"] for d in r["found"]} for r in licences.licence_notices(frame).collect()}
    assert got == dict(enumerate(cases.values()))
    assert len(licences.rules()) > 200
    assert licences.licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def spellings(pattern):
    """Every text that a pattern of groups, alternatives and optional parts matches."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        parts = {*group[1].split("|"), *([""] if group[2] else [])}
    elif group := re.search(r"([^?])\?", pattern):
        parts = {group[1], ""}
    else:
        return {pattern}
    return {s for part in parts for s in spellings(pattern[:group.start()] + part + pattern[group.end():])}


def test_every_name_has_one_of_its_keywords():
    for label, names, keywords in licences.NAMES:
        for name in spellings(names):
            assert re.search(names, name) and any(f" {k}" in f" {name}" for k in keywords.split("|")), (label, name)


def test_long_texts_are_searched_in_parts(spark):
    rng = random.Random(2)
    bits = ["licensed under the MIT License", "cc by", "GNU lesser general public license 3 license", "ü\U0001F600 word", "all rights reserved", "x"]
    text = " ".join(rng.choices(bits, k=4000))
    many = "all rights reserved. Released under the MIT license. " * 50_000
    frame = spark.createDataFrame([(0, text, "", ""), (1, many, "", "")], SCHEMA)
    got = {r["doc_id"]: r for r in licences.licence_notices(frame).selectExpr(
        "doc_id", "words", "if(doc_id = 0, base, NULL) AS base", "if(doc_id = 0, found, NULL) AS found", "size(base) AS n", "size(found) AS m").collect()}
    assert got[1]["n"] == 50_000 and got[1]["m"] == 50_000
    words = got[0]["words"]
    assert sorted((d["start"], d["end"]) for d in got[0]["base"]) == sorted(
        m.span() for phrase in licences.BASE for m in re.finditer(f"(?<= ){phrase}(?= )", words))
    every = [(m.start(), m.end(), r["priority"], r["label"]) for r in licences.rules() for m in re.finditer(r["pattern"], words)]
    ends = {}
    for d in every:
        ends.setdefault(d[0] // 300, []).append(d)
    near = lambda d: ends.get(d[0] // 300, []) + ends.get(d[0] // 300 - 1, [])
    left = [d for d in every if not any(e[0] <= d[0] and e[1] >= d[1] and (e[2], e[1] - e[0]) > (d[2], d[1] - d[0]) for e in near(d))]
    assert sorted((d["start"], d["end"], d["priority"], d["label"]) for d in got[0]["found"]) == sorted(left)
