"""Removing lines that repeat an earlier line of the corpus, exactly or but for one word.

Near copies are found by the deletion neighbourhood.  Two lines that differ by one replaced word
are equal once that word is deleted from both, and after one inserted word the longer line without
it equals the shorter.  Each line therefore emits a hashed key for every such variant, and lines with
equal keys are verified by their edit distance.  One edit leaves one half of a line as it was, so only lines that
share a half with another line emit variants; this loses no pair.

Words end at spaces.  In scripts written without spaces, such as Chinese, Japanese and Thai, every
character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import run_dir
from salescope.sources.tables import read_table

#: Shorter lines are near each other by chance, so only their exact copies go.  One edit in five words keeps 0.8 of a line.
MIN_WORDS = 5

#: Thai to Burmese, Khmer, kana and ideographs.
_UNSPACED = "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
_WORDS = f"""if(octet_length(content) > length(content) AND content RLIKE '{_UNSPACED}',
    split(content, ' |(?<={_UNSPACED})(?=[^ ])|(?<=[^ ])(?={_UNSPACED})'), split(content, ' '))"""
_PLACE = "named_struct('doc_id', doc_id, 'line', line, 'row', row)"
#: Hashes of the halves of a line of n words: head and tail as the shorter (m = n), then as the longer (m = n - 1) of a pair.
_HALVES = """flatten(transform(array(n, n - 1), m -> array(
    xxhash64('head', m, slice(words, 1, m div 2)), xxhash64('tail', m, slice(words, n - m + m div 2 + 1, m - m div 2)))))"""
#: Hash of a line by its words, each with its place, so that order and repeats count.
_WHOLE = "aggregate(transform(words, (w, i) -> xxhash64(i, w)), 0L, (h, x) -> h ^ x)"
#: For each word, the hash of the line without it, in which later words move up.  Neighbouring entries differ by one
#: word's move; these differences are summed up from the first entry on, over twice as many at each step.
_SHORTENED = """aggregate(sequence(0, cast(log2(n) AS int)), transform(words, (w, i) -> if(i = 0,
        aggregate(transform(words, (v, j) -> if(j = 0, 0L, xxhash64(j - 1, v))), 0L, (h, x) -> h ^ x),
        xxhash64(i - 1, words[i - 1]) ^ xxhash64(i - 1, w))),
    (sums, step) -> transform(sums, (x, i) -> if(i < shiftleft(1, step), x, x ^ sums[i - shiftleft(1, step)])))"""
#: Variants of a line whose head or tail is shared: the words of the other half are deleted in turn.
_VARIANTS = """if(longer,
    transform(sequence(if(side = 'head', (n - 1) div 2, 0), if(side = 'head', n - 1, (n - 1) div 2)),
              i -> named_struct('key', xxhash64('insert', n - 1, shortened[i]), 'longer', true)),
    concat(array(named_struct('key', xxhash64('insert', n, whole), 'longer', false)),
           transform(sequence(if(side = 'head', n div 2, 0), if(side = 'head', n - 1, n div 2)),
                     i -> named_struct('key', xxhash64('replace', n, i, whole ^ xxhash64(cast(i AS int), words[i])), 'longer', false))))"""
#: At most one word is replaced, inserted or deleted: what precedes and follows one place is equal.
_ONE_EDIT = """abs(size(a) - size(b)) <= 1 AND exists(
    array(coalesce(array_position(zip_with(a, b, (x, y) -> coalesce(x <> y, true)), true), 0)),
    p -> p = 0 OR slice(a, p + if(size(a) < size(b), 0, 1), size(a)) = slice(b, p + if(size(b) < size(a), 0, 1), size(b)))"""


#: The opened lines of a text with their content, and a text without the lines that go; each splits the text once.
_OPENED = """transform(array(split(text, '\\n')), all -> transform(
    opened, o -> named_struct('line', o._line, 'ways', o.ways, 'content', all[o._line])))[0]"""
_KEPT = """transform(array(split(text, '\\n')), all -> array_join(transform(
    array_except(sequence(0, size(all) - 1), gone), i -> all[i]), '\\n'))[0]"""


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared work folder and read back; compressed, unlike a checkpoint."""
    path = run_dir(rows.sparkSession, "lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, row, line, content, words, n)`` for every line that is not blank."""
    lines = docs.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("line", "content")).where(F.col("content").rlike(r"\S"))
    return lines.withColumn("words", F.expr(_WORDS)).withColumn("n", F.size("words"))


def repeated_lines(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """``(row, line, near, doc_id)`` for each line of ``docs (doc_id, text, row)`` that an earlier one makes superfluous.

    Lines are ordered by ``doc_id``, then by their place.  ``near`` tells near copies from equal lines.
    """
    marked = _lines(docs).select(F.expr(_PLACE).alias("place"), F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"),
                                 F.when(F.col("n") >= least, F.expr(_HALVES)).alias("halves"))
    first = _stored(marked.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("copies"),
                                           F.any_value("halves").alias("halves")).select(
        "*", F.col("first.row").alias("_row"), F.col("first.line").alias("_line")))
    many = first.where("copies > 1").select(F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), "first")
    equal = marked.join(many, (marked["h1"] == many["_h1"]) & (marked["h2"] == many["_h2"])).where("place <> first")

    halves = first.select("_row", "_line", F.posexplode("halves").alias("_at", "half")).select(
        "_row", "_line", "half", F.when(F.col("_at") % 2 == 0, "head").otherwise("tail").alias("side"), (F.col("_at") > 1).alias("longer"))
    shared = halves.groupBy(F.col("half").alias("_half")).agg(
        F.count("*").alias("n"), F.bool_and("longer").alias("all_longer")).where("n > 1 AND NOT all_longer")
    open_lines = halves.join(shared, halves["half"] == shared["_half"], "left_semi")
    opened = open_lines.groupBy("_row", "_line").agg(F.collect_set(F.struct("side", "longer")).alias("ways")).groupBy(
        "_row").agg(F.collect_list(F.struct("_line", "ways")).alias("opened"))

    texts = docs.select("doc_id", "text", "row")
    candidates = _stored(texts.join(opened, texts["row"] == opened["_row"]).select("doc_id", "row", F.inline(F.expr(_OPENED))).select(
        F.expr(_PLACE).alias("place"), "ways", "content")).select(
        "place", "ways", F.expr(_WORDS).alias("words")).withColumn("n", F.size("words"))
    hashed = candidates.withColumn("whole", F.expr(_WHOLE)).withColumn(
        "shortened", F.expr(f"if(exists(ways, w -> w.longer), {_SHORTENED}, null)"))
    variants = hashed.select("place", "words", "n", "whole", "shortened", F.inline("ways")).select(
        "place", F.explode(F.expr(_VARIANTS)).alias("v")).select("place", "v.*")
    groups = variants.groupBy(F.col("key").alias("_key")).agg(
        F.count("*").alias("n"), F.min(F.when(F.col("longer"), F.col("place"))).alias("long"),
        F.min(F.when(~F.col("longer"), F.col("place"))).alias("short")).where("n > 1")
    met = variants.join(groups, variants["key"] == groups["_key"]).select(
        "place", F.explode(F.array("long", "short")).alias("earlier")).where("earlier < place").distinct()
    a = candidates.select(F.col("place").alias("_a"), F.col("words").alias("a"))
    b = candidates.select(F.col("place").alias("_b"), F.col("words").alias("b"))
    near = met.join(a, met["place"] == a["_a"]).join(b, met["earlier"] == b["_b"]).where(_ONE_EDIT)
    return equal.select("place.row", "place.line", F.lit(False).alias("near"), "place.doc_id").union(
        near.select("place.row", "place.line", F.lit(True), "place.doc_id").distinct())


def without_repeated_lines(docs: DataFrame, least: int = MIN_WORDS, keep_row: bool = False) -> DataFrame:
    """``(doc_id, text, n_lines, n_equal, n_near)`` for every row of ``docs``, its text without repeated lines.

    A line goes if an earlier line of the corpus is equal, or has the same words but for one
    replaced, inserted or deleted word, whether or not that line stays itself.  Lines end at
    ``\\n``.  Of lines of fewer than ``least`` words only equal ones go, and blank lines always stay.  A null text stays null.  Rows that repeat
    both ``doc_id`` and text keep the same lines; with ``keep_row``,
    column ``row`` tells those apart from others.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    gone = repeated_lines(docs, least).groupBy(F.col("row").alias("_row"), F.col("doc_id").alias("_id")).agg(
        F.collect_set("line").alias("gone"), F.count_if("near").alias("n_near"), F.count_if(~F.col("near")).alias("n_equal"))
    joined = docs.join(gone, (docs["row"] == gone["_row"]) & docs["doc_id"].eqNullSafe(gone["_id"]), "left")
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.expr(_KEPT))
    return joined.select("doc_id", *(["row"] if keep_row else []), kept.alias("text"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
                         F.coalesce("n_equal", F.lit(0)).alias("n_equal"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one, and how many went."""
    return without_repeated_lines(read_table(spark, folder, "documents"))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each text reduced to the lines that repeat no earlier one, and ``n_chars`` to match if there is one.

    No row is left out; a text may become empty.
    """
    key = F.xxhash64("doc_id", "text")
    texts = without_repeated_lines(docs, keep_row=True).select(F.col("row").alias("_row"), F.col("text").alias("_text")).dropDuplicates(["_row"])
    others = [c for c in docs.columns if c != "text"]
    joined = docs.select(*others, key.alias("_key")).join(texts, F.col("_key") == F.col("_row"))
    out = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return joined.select(*(out[c].alias(c) if c in out else c for c in docs.columns))
