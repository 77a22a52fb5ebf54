"""Main text of web pages with page templates inferred from the pages of a host.

A page is a stream of block tags and texts.  Repeated neighbours fold into a group, and the
streams of a host's pages are aligned one after the other into a wrapper: an expression of tags, text
slots, repeated groups ``(...)+`` and optional groups ``(...)?``, without alternatives.  Where
streams differ, the odd part becomes optional.  A slot whose text is the same on all pages
belongs to the template; a slot in a menu, form or notice is known by its tags.  The other slots
hold the main text.
"""

from __future__ import annotations

import functools
import html as references
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import run_dir
from salescope.sources.tables import read_table

TEXT = "#"
_SKIPPED = "script|style|noscript|template|svg|math|iframe|object|title|textarea|select"
#: A head up to its end tag, or without one up to the first tag or text that belongs to the body.
_HEAD = (r"<head\b[^>]*>(?:(?:[^<]++|<(?!body\b|/head\b))*+</head\s*>|(?:\s+|<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
         r"</?(?:meta|link|base)\b(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)|"
         + "|".join(rf"<{name}\b[^>]*>.*?(?:</{name}\s*>|\Z)" for name in ("title", "script", "style", "noscript", "template")) + ")*+)")
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|{_HEAD}|<({_SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
                    re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Tags within a line of text; they do not end a block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
              "strong sub sup time tt u var wbr".split())
#: Tags that their next sibling or their parent's end may close.
_OPEN_ENDED = set("p li dt dd tr td th thead tbody tfoot option colgroup col hr input link meta source area base embed param track".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_MAIN = {"article", "main"}
_ASIDE = set("nav aside footer form button menu dialog".split())
#: Names of parts whose articles are readers' comments or teasers of other pages.
_OTHERS = r"comments?|respond|replies|disqus\w*|related|recommended"
_ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscri\w+|"
    rf"shar(?:e|ing)|social|sidebar|menu|nav(?:bar|igation)?|breadcrumbs?|{_OTHERS}|footer|"
    r"widget|pagination|toolbar|skip|complementary|search)")
_ASIDE_NAME = re.compile(rf"(?:^|[\s_-]){_ASIDE_WORD}(?:$|[\s_-])", re.I)
#: An aside by its whole name or with others' articles.  Any other name may be that of a layout around the main text, as "has-sidebar".
_CLOSED_NAME = re.compile(rf"^\s*{_ASIDE_WORD}\s*$|(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(?:{_OTHERS})(?:$|[\s_-])", re.I)
#: Longest group of tags and texts that may repeat, and different pages of a host that make a constant text part of its template.
_LONGEST_UNIT, _ENOUGH_PAGES = 8, 3
_SHAPES_AT_ONCE = 1000


def stream(page: str) -> tuple[list[str], list[str]]:
    """Block tags and text marks of a page in order, and its texts.  Tags are marked ``!`` if their names
    tell an aside, ``!!`` if it cannot be a layout around the main text."""
    tokens: list[str] = []
    texts: list[str] = []
    held: list[str] = []
    at = 0

    def close() -> None:
        text = " ".join(references.unescape("".join(held)).split())
        held.clear()
        if text:
            tokens.append(TEXT)
            texts.append(text)

    for match in _TOKEN.finditer(page):
        held.append(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            held.append(" " if name == "br" else "")
            continue
        close()
        if match[2]:
            if name not in _OPEN_ENDED:
                tokens.append(f"</{name}>")
        else:
            names = [value.strip("\"'") for kind, value in _NAMES.findall(match[4]) if name not in _HEADINGS or kind.lower() != "id"]
            mark = "" if not any(map(_ASIDE_NAME.search, names)) else "!!" if any(map(_CLOSED_NAME.search, names)) else "!"
            tokens.append(f"<{name}{mark}>")
    held.append(page[at:])
    close()
    return tokens, texts


def fold(tokens: list[str]) -> tuple[tuple[str, ...], list[int]]:
    """The stream with repeated neighbours folded into ``( )+`` groups, and the slot of every text."""
    items: list[tuple[str, list[int]]] = []
    number = 0
    for token in tokens:
        items.append((token, [number] if token == TEXT else []))
        number += token == TEXT
        for unit in range(1, _LONGEST_UNIT + 1):
            new, keys = items[-unit:], [k for k, _ in items[-unit:]]
            if TEXT not in keys:
                continue
            if [k for k, _ in items[-2 * unit - 2:-unit]] == ["(", *keys, ")+"]:  # one more of a known group
                known, rest = items[-2 * unit - 1:-unit - 1], []
            elif [k for k, _ in items[-2 * unit:-unit]] == keys:  # the second of its kind
                known = items[-2 * unit:-unit]
                rest = [("(", []), *known, (")+", [])]
            else:
                continue
            for (_, own), (_, more) in zip(known, new):
                own += more
            del items[-2 * unit if rest else -unit:]
            items += rest
            break
    slots = [own for key, own in items if key == TEXT]
    place = [0] * number
    for slot, own in enumerate(slots):
        for text in own:
            place[text] = slot
    return tuple(k for k, _ in items), place


@functools.lru_cache(10_000)
def slot_kinds(shape: tuple[str, ...]) -> tuple[str, ...]:
    """For each text slot of a stream: ``main`` in an article, ``aside`` in a menu, form or notice, else ``open``.

    Articles in a form or in a part named like an aside count if the page has no others, main elements always.
    """
    stack: list[tuple[str, str]] = []
    kinds = []
    for token in shape:
        name = token.strip("</!>")
        if token == TEXT:
            kinds.append(stack[-1][1] if stack else "open")
        elif token.startswith("</"):
            if any(n == name for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif token.startswith("<") and name not in _OPEN_ENDED:
            kind = stack[-1][1] if stack else "open"
            if name == "main":
                kind = "main"
            elif name == "article" and kind != "aside" and not token.endswith("!!>"):
                kind = "inner" if kind in ("layout", "inner") else "main"
            elif kind != "aside" and name not in ("body", "html"):
                if name in _ASIDE - {"form"} or token.endswith("!!>") or name == "header" and kind in ("open", "layout"):
                    kind = "aside"
                elif name == "form" or token.endswith("!>"):
                    kind = "layout" if kind in ("open", "layout") else "aside"
            stack.append((name, kind))
        elif token.endswith("!>"):
            stack.append((name, "aside")) if name in ("li", "tr", "td") else None
    inner = "aside" if "main" in kinds else "main"
    return tuple({"inner": inner, "layout": "aside"}.get(kind, kind) for kind in kinds)


def infer(shapes: list[tuple[str, ...]]) -> tuple[list[tuple[str, bool]], list[list[int]]]:
    """Align streams into one wrapper of ``(token, optional)``; for each, the wrapper's place of every text slot."""
    wrapper: list[list] = []  # token, optional; lists, so that a place stays known while others are inserted
    found = []
    for shape in shapes:
        mine: list[list] = []
        merged: list[list] = []
        for kind, a, b, c, d in SequenceMatcher(None, [t for t, _ in wrapper], shape, autojunk=False).get_opcodes():
            if kind == "equal":
                merged += wrapper[a:b]
                mine += wrapper[a:b]
                continue
            for item in wrapper[a:b]:
                item[1] = True
            new = [[token, bool(found)] for token in shape[c:d]]
            merged += wrapper[a:b] + new
            mine += new
        wrapper = merged
        found.append([item for item in mine if item[0] == TEXT])
    place = {id(item): i for i, item in enumerate(wrapper)}
    return [tuple(item) for item in wrapper], [[place[id(item)] for item in own] for own in found]


def expression(wrapper: list[tuple[str, bool]]) -> str:
    """The wrapper as text, neighbouring optional parts in one ``( )?`` group."""
    out, open_group = [], False
    for token, optional in [*wrapper, ("", False)]:
        if optional != open_group:
            out.append("(" if optional else ")?")
            open_group = optional
        out.append(token)
    return " ".join(out).strip()


def _parsed(pages: DataFrame) -> DataFrame:
    """``pages (page_id, url, html)`` as host, stream shape, texts, their slots, and hashes of each slot's text and of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for page in part.column(2).to_pylist():
                    tokens, texts = stream(page or "")
                    shape, slots = fold(tokens)
                    first = {}
                    for text, slot in zip(texts, slots):  # a slot with several texts varies
                        first[slot] = None if slot in first else xxhash.xxh64_intdigest(text) >> 1
                    rows.append((" ".join(shape), texts, slots, [first[s] or 0 for s in sorted(first)],
                                 xxhash.xxh64_intdigest("\n".join(texts)) >> 1))
                columns = zip(*rows)
                kinds = (pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                                 ["page_id", "url", "shape", "texts", "slots", "marks", "content"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")))
    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id bigint, url string, shape string, texts array<string>, slots array<int>, marks array<bigint>, content bigint").withColumn("host", host)


def host_wrappers(parsed: DataFrame) -> DataFrame:
    """For each host and page shape: the host's wrapper, and which of the shape's text slots hold main text.

    Pages are first reduced to distinct shapes with each slot's lowest and highest text hash, so a host with
    most of the pages costs no more than another.  Copies of a page count once, since they cannot tell its
    own text from the template.  A host with very many shapes is aligned in parts.
    """
    different = parsed.groupBy("host", "shape", "content").agg(F.first("marks").alias("marks"))
    marks = different.select("host", "shape", "content", F.posexplode_outer("marks").alias("slot", "mark"))
    slots = marks.groupBy("host", "shape", "slot").agg(
        F.min("mark").alias("low"), F.max("mark").alias("high"), F.count("*").alias("pages"),
        F.min("content").alias("one"), F.max("content").alias("other"))
    shapes = slots.groupBy("host", "shape").agg(
        F.max("pages").alias("pages"), F.min("one").alias("one"), F.max("other").alias("other"),
        F.sort_array(F.collect_list(F.struct("slot", "low", "high"))).alias("marks"))
    shapes = shapes.select("host", "shape", "pages", "one", "other", "marks.low", "marks.high")
    parts = shapes.groupBy(F.col("host").alias("_host")).agg(F.ceil(F.count("*") / _SHAPES_AT_ONCE).alias("_parts"))
    dealt = shapes.join(parts, shapes["host"] == parts["_host"]).withColumn("part", F.pmod(F.xxhash64("shape"), "_parts")).drop("_host", "_parts")

    def align(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pages", "shape"], ascending=[False, True])
        shapes = [tuple(s.split(" ")) if s else () for s in rows["shape"]]
        wrapper, places = infer(shapes)
        low, high = np.full(len(wrapper), np.iinfo(np.int64).max), np.zeros(len(wrapper), np.int64)
        enough = np.zeros(len(wrapper), bool)
        contents: list[set[int]] = [set() for _ in wrapper]  # shapes may share pages' texts; two hashes are all of a shape with less than three
        for own, a, b, count, one, other in zip(places, rows["low"], rows["high"], rows["pages"], rows["one"], rows["other"]):
            if own:
                enough[own] |= count >= _ENOUGH_PAGES
                low[own], high[own] = np.minimum(low[own], a), np.maximum(high[own], b)
                for place in own:
                    contents[place] |= {one, other}
        constant = (low == high) & (low > 0) & (enough | np.array([len(c) >= _ENOUGH_PAGES for c in contents], bool))
        main = []
        for shape, own in zip(shapes, places):
            kinds = slot_kinds(shape)
            main.append([k == "main" if "main" in kinds else k == "open" and not constant[p] for k, p in zip(kinds, own)])
        return pd.DataFrame({"host": rows["host"], "shape": rows["shape"], "main": main, "wrapper": expression(wrapper)})

    return dealt.groupBy("host", "part").applyInPandas(align, "host string, shape string, main array<boolean>, wrapper string")


def template_texts(chosen: DataFrame) -> DataFrame:
    """``(host, template)``: hashes of the texts in ``chosen (host, texts)`` that stand on most pages of a host, wherever they stand.

    Pages count as different if their longest texts differ, so an article's copies and near copies
    count once and do not make its paragraphs a template.  A host has at most twice as many such texts as a page has
    on average.
    """
    longest = F.array_max(F.transform("texts", lambda t: F.struct(F.length(t).alias("size"), t.alias("text"))))["text"]
    pages = chosen.where(F.size("texts") > 0).select("host", F.xxhash64(longest).alias("body"), "texts")
    counts = pages.select("host", "body").distinct().groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("all"))
    found = (pages.select("host", "body", F.explode(F.transform("texts", lambda t: F.xxhash64(t))).alias("mark")).distinct()
             .groupBy("host", "mark").agg(F.count("*").alias("pages")).where(F.col("pages") >= _ENOUGH_PAGES))
    return (found.join(counts, found["host"] == counts["_host"]).where(F.col("pages") * 2 > F.col("all"))
            .groupBy("host").agg(F.collect_list("mark").alias("template")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, wrapper)`` for every row of ``pages (page_id, url, html)``.

    ``text`` has the blocks of the main text in page order, one a line, with character
    references decoded and white space inside a block as one space.  It is empty if there is none, as for
    null and empty pages.  Texts that most pages of a host share are left out, also within an article.  ``wrapper`` is the
    expression inferred for the page's host; pages without a valid url are taken for one host.  Other columns are ignored.
    """
    spark, path = pages.sparkSession, run_dir(pages.sparkSession, "wrappers")
    _parsed(pages).write.option("compression", "zstd").parquet(f"{path}/parsed")
    parsed = spark.read.parquet(f"{path}/parsed")
    # small as a rule: Spark sees their size and sends them to the pages, or else joins by key
    host_wrappers(parsed).write.parquet(f"{path}/wrappers")
    known = spark.read.parquet(f"{path}/wrappers").select(F.col("host").alias("_host"), F.col("shape").alias("_shape"), "main", "wrapper")
    main = F.expr("transform(filter(arrays_zip(texts, slots), x -> main[x.slots]), x -> x.texts)")
    chosen = parsed.join(known, (parsed["host"] == known["_host"]) & (parsed["shape"] == known["_shape"])).select(
        "page_id", "url", "host", "wrapper", main.alias("texts"))
    # among main texts alone: a list of related pages may name an article on every page
    template_texts(chosen).write.parquet(f"{path}/templates")
    shared = spark.read.parquet(f"{path}/templates").select(F.col("host").alias("_site"), "template")
    own = F.expr("if(template IS NULL, texts, filter(texts, x -> NOT array_contains(template, xxhash64(x))))")
    return chosen.join(shared, chosen["host"] == shared["_site"], "left").select(
        "page_id", "url", F.array_join(own, "\n").alias("text"), "wrapper")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    found = main_texts(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
