"""Finding licence notices in texts with ordered signature rules.

A rule is a regular expression over lower-case words, keywords without which it cannot match, and a
priority.  Rules come from licence names and the phrases around them.  Texts without any
keyword are passed over.  Where detections overlap, one that lies within another of the same
or a higher priority is suppressed, so "gnu lesser general public license 3" is not also a
mention of the plain licence.
"""

from __future__ import annotations

import functools
import json
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.tables import read_table

#: Phrases that are always reported, wherever their words stand together, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_VERSION = "(?:version |v ?)?"
#: Label, names as a regular expression over words, keywords: every name has a word that starts with one of them.
NAMES = (
    ("mit", "(?:mit|expat|x11)", "mit|expat|x11"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib(?: libpng)?", "zlib"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("apache-1.1", f"apache(?: software)?(?: license)? {_VERSION}1 1", "apache"),
    ("apache-2.0", f"apache(?: software)?(?: license)? {_VERSION}2(?: 0)?", "apache"),
    ("bsd-2-clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", "bsd|freebsd"),
    ("bsd-3-clause", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", "bsd"),
    ("bsd-4-clause", "(?:bsd 4 clause|4 clause bsd|original bsd)", "bsd"),
    ("gpl-1.0", f"(?:gnu )?(?:gpl|general public license) {_VERSION}1(?: 0)?", "gpl|public"),
    ("gpl-2.0", f"(?:gnu )?(?:gpl|general public license) {_VERSION}2(?: 0)?", "gpl|public"),
    ("gpl-3.0", f"(?:gnu )?(?:gpl|general public license) {_VERSION}3(?: 0)?", "gpl|public"),
    ("lgpl-2.1", f"(?:gnu )?(?:lgpl|lesser general public license) {_VERSION}2 1", "lgpl|lesser"),
    ("lgpl-3.0", f"(?:gnu )?(?:lgpl|lesser general public license) {_VERSION}3(?: 0)?", "lgpl|lesser"),
    ("agpl-3.0", f"(?:gnu )?(?:agpl|affero general public license) {_VERSION}3(?: 0)?", "agpl|affero"),
    ("mpl-1.1", f"(?:mpl|mozilla public license) {_VERSION}1 1", "mpl|mozilla"),
    ("mpl-2.0", f"(?:mpl|mozilla public license) {_VERSION}2(?: 0)?", "mpl|mozilla"),
    ("epl-1.0", f"(?:epl|eclipse public license) {_VERSION}1(?: 0)?", "epl|eclipse"),
    ("epl-2.0", f"(?:epl|eclipse public license) {_VERSION}2(?: 0)?", "epl|eclipse"),
    ("cddl-1.0", f"(?:cddl|common development and distribution license) {_VERSION}1(?: 0)?", "cddl|development"),
    ("eupl-1.2", f"(?:eupl|european union public licence) {_VERSION}1 2", "eupl|european"),
    ("artistic-2.0", f"artistic(?: license)? {_VERSION}2(?: 0)?", "artistic"),
    ("boost-1.0", f"(?:bsl|boost software license) {_VERSION}1(?: 0)?", "bsl|boost"),
    ("ofl-1.1", f"(?:sil )?(?:ofl|open font license) {_VERSION}1 1", "ofl|font"),
    ("odbl-1.0", f"(?:odbl|open database license) {_VERSION}1(?: 0)?", "odbl|database"),
    ("cc0-1.0", "(?:cc0|creative commons zero)(?: 1 0)?", "cc0|commons"),
    *((f"cc-by{parts}-{version}", f"(?:cc|creative commons) {words} {number}", "cc|commons")
      for parts, words in (("", "(?:by|attribution)"), ("-sa", "(?:by sa|attribution share ?alike)"),
                           ("-nc", "(?:by nc|attribution non ?commercial)"), ("-nd", "(?:by nd|attribution no ?deriv(?:ative)?s?)"),
                           ("-nc-sa", "(?:by nc sa|attribution non ?commercial share ?alike)"),
                           ("-nc-nd", "(?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?)"))
      for version, number in (("2.0", "2 0"), ("3.0", "3 0"), ("4.0", "4 0"))),
)
#: Priority, certainty, phrase around a name and its own keyword; the surest come first.
FORMS = (
    (5, 1.0, "spdx license identifier {}", "spdx"),
    (4, 0.95, "(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", "under "),
    (4, 0.9, "subject to (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", "subject to "),
    (3, 0.8, "{} licen[cs]e", "licen"),
    (3, 0.8, "licen[cs]e {}", "licen"),
)
#: Notices without a licence name: label, phrase, keyword.
NOTICES = (
    ("copyright", "copyright(?: c)? (?:19|20)[0-9]{2}", "copyright"),
    ("public-domain", "(?:in|into|to) the public domain", "public"),
    ("proprietary", "(?:proprietary and confidential|confidential and proprietary)", "proprietary"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute"),
    ("bsd", "redistributions? (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice", "redistribution"),
)

_RULE = "array<struct<label:string,pattern:string,keywords:array<string>,phrase:string,priority:int,certainty:double>>"
_FOUND = "struct<label:string,start:int,end:int,priority:int,certainty:double>"


def rules() -> list[dict]:
    """All rules, surest first, with a space on either side of what they match."""
    named = [_rule(label, form.format(name), keywords.split("|"), own, priority, certainty)
             for priority, certainty, form, own in FORMS for label, name, keywords in NAMES]
    return named + [_rule(label, phrase, [keyword], keyword, 2, 0.7) for label, phrase, keyword in NOTICES]


def _rule(label: str, pattern: str, keywords: list[str], phrase: str, priority: int, certainty: float) -> dict:
    """A rule that needs ``phrase`` and one of ``keywords``, each at the start of a word."""
    return {"label": label, "pattern": f"(?<= ){pattern}(?= )", "keywords": [f" {k}" for k in keywords], "phrase": f" {phrase}",
            "priority": priority, "certainty": certainty}


def _base_rules() -> list[dict]:
    return [_rule(label, phrase, [phrase], phrase, 0, 0.5) for phrase, label in BASE.items()]


#: Texts are searched in parts of so many characters, so that time grows with their length alone.  A part is read with so
#: many characters of its neighbours, more than any rule matches.
_PART, _AROUND = 8192, 256
_PARTS = f"""transform(array(if(length(words) <= {_PART}, array(words), regexp_extract_all(words, '(?s).{{1,{_PART}}}', 0))), p -> transform(p, (own, i) ->
    named_struct('text', concat(if(i > 0, right(p[i - 1], {_AROUND}), ''), own, if(i + 1 < size(p), left(p[i + 1], {_AROUND}), '')),
                 'at', i * {_PART}, 'before', if(i > 0, {_AROUND}, 0), 'size', length(own))))[0]"""
#: All matches of the rules whose keyword occurs in a part: pieces between the matches give their places.
_DETECT = f"""flatten(transform(filter({{rules}}, r -> contains(t.text, r.phrase) AND exists(r.keywords, k -> contains(t.text, k))), r -> transform(
    array(named_struct('pieces', split(t.text, r.pattern, -1), 'found', regexp_extract_all(t.text, r.pattern, 0))), m -> aggregate(
        m.found, named_struct('at', length(m.pieces[0]), 'out', cast(array() AS array<{_FOUND}>)),
        (s, x) -> named_struct(
            'at', s.at + length(x) + length(m.pieces[size(s.out) + 1]),
            'out', array_append(s.out, named_struct('label', r.label, 'start', s.at, 'end', s.at + length(x),
                                                    'priority', r.priority, 'certainty', r.certainty))),
        s -> s.out))[0]))"""
_SUPPRESS = """NOT exists(found, e -> e.start <= d.start AND e.end >= d.end AND (
    e.priority > d.priority OR e.priority = d.priority AND e.end - e.start > d.end - d.start))"""


def _detections(rules: str, kept: str) -> str:
    """SQL for the matches that start in each of ``parts`` and meet the condition ``kept``, by their places in the whole text."""
    return f"""flatten(transform(parts, t -> transform(array({_DETECT.format(rules=rules)}), found -> transform(
        filter(found, d -> d.start >= t.before AND d.start < t.before + t.size AND {kept}),
        d -> named_struct('label', d.label, 'start', d.start - t.before + t.at, 'end', d.end - t.before + t.at,
                          'priority', d.priority, 'certainty', d.certainty)))[0]))"""


def licence_notices(docs: DataFrame) -> DataFrame:
    """``(doc_id, words, base, found)`` for every row of ``docs (doc_id, text)``.

    ``words`` is the text in lower case (A-Z) with a space around each word, a word being a run of
    letters, digits and characters beyond ASCII; null counts as empty.  ``base`` and ``found`` list the places of base
    phrases and the detections left after suppression: ``label``, ``start`` and ``end`` in
    ``words``, ``priority`` and ``certainty``.  Other columns are ignored.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spaced = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    every = rules()
    phrases = sorted({r["phrase"] for r in [*every, *_base_rules()]})
    literal = lambda some: "from_json('" + json.dumps(some).replace("\\", "\\\\").replace("'", "\\'") + f"', '{_RULE}')"
    texts = docs.select("doc_id", spaced.alias("words")).withColumn(
        "hit", functools.reduce(operator.or_, (F.contains("words", F.lit(p)) for p in phrases)))
    none = f"cast(array() AS array<{_FOUND}>)"
    return (texts.withColumn("parts", F.expr(f"if(hit, {_PARTS}, NULL)"))
            .withColumn("base", F.expr(f"if(hit, {_detections(literal(_base_rules()), 'true')}, {none})"))
            .withColumn("found", F.expr(f"if(hit, {_detections(literal(every), _SUPPRESS)}, {none})")).drop("hit", "parts"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document and where its base phrases stand."""
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" ")))
    word_at = lambda start: (spaces(F.substring("words", F.lit(1), start)) - 1).cast("bigint")
    starts = F.transform("base", lambda b: b["start"])
    labels = lambda found: F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"])))
    both = F.concat("base", "found")
    return licence_notices(read_table(spark, folder, "documents")).select(
        "doc_id", (spaces(F.col("words")) - 1).cast("bigint").alias("n_words"), F.size("base").cast("bigint").alias("n_base"),
        word_at(F.array_min(starts)).alias("first_word"), word_at(F.array_max(starts)).alias("last_word"),
        F.array_join(labels("base"), ",").alias("base_labels"), F.array_join(labels(both), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda d: d["certainty"])), F.lit(0.0)).alias("score"))
