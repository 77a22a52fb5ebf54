"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words, so each of its documents should be taken
``target / source size`` times, usually not a whole number.  Pivotal rounding settles the
fractions in pairs: it moves words from one document's fraction to the other's, in a random
direction that keeps both expectations, until one of the two is whole.  The other goes on to
the next pair.  As no words are lost on the way, a source misses its target by part of one
document at most.  Pairs are settled in small groups at once; what each group leaves over
meets in the groups of the next level, up to one group for the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.keys import with_positions
from salescope.session import ensure_checkpoint_dir
from salescope.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents settled in one group of a level, on average.
GROUP = 64

_FRACTION = "struct<doc_id:bigint,size:bigint,part:double>"
_SETTLED = "array<struct<doc_id:bigint,size:bigint,extra:int>>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` for each source of ``sizes (source, size)``.

    All sizes together are shared out by weight.  A target above ``most`` times its source's
    size is cut to that, and the rest is shared again among the other sources.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_positions(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, len(weights)) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", most * F.col("source_size")).checkpoint()
    share = 0.0
    while True:  # each pass cuts at least one more source, or ends
        full = F.col("most") <= share * F.col("weight")
        free, taken, total = ranked.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, F.col("most"))),
                                        F.sum("source_size")).first()
        now = ((total or 0) - (taken or 0)) / free if free else share
        if now <= share:
            break
        share = now
    target = F.least(F.col("most").cast("double"), F.lit(float(share)) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _settle(state: Column, item: Column, seed: int) -> Column:
    """Settle the held fraction against ``item``; one of them becomes whole, the other is held."""

    def step(pair: Column) -> Column:
        held, new = pair["held"], pair["new"]
        held_room, held_words = (1 - held["part"]) * held["size"], held["part"] * held["size"]
        new_room, new_words = (1 - new["part"]) * new["size"], new["part"] * new["size"]
        up, down = F.least(held_room, new_words), F.least(held_words, new_room)
        chance = F.pmod(F.xxhash64(held["doc_id"], new["doc_id"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
        whole = lambda x, extra: F.struct(x["doc_id"], x["size"], F.lit(extra).alias("extra"))
        rest = lambda x, words: F.struct(x["doc_id"], x["size"], (words / x["size"]).alias("part"))
        return (F.when(chance * (up + down) < down,
                       F.when(held_room <= new_words, F.struct(whole(held, 1), rest(new, new_words - held_room)))
                       .otherwise(F.struct(whole(new, 0), rest(held, held_words + new_words))))
                .otherwise(F.when(held_words <= new_room, F.struct(whole(held, 0), rest(new, new_words + held_words)))
                           .otherwise(F.struct(whole(new, 1), rest(held, held_words - new_room)))))

    first = F.struct(item.alias("held"), state["done"].alias("done"))
    later = _let(_let(F.struct(state["held"].alias("held"), item.alias("new")), step),
                 lambda s: F.struct(s["col2"].cast(_FRACTION).alias("held"),
                                    F.array_append(state["done"], s["col1"]).cast(_SETTLED).alias("done")))
    return F.when(state["held"].isNull(), first).otherwise(later)


def take(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each row of ``sized (doc_id, source, size)`` is taken.

    Returns ``(doc_id, size, source_size, target, copies)``, one row for each given.  Null is a
    source of its own, the last.  Rows of size 0 are taken as often as whole copies are due
    to their source.  The same rows and ``seed`` always give the same mix.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    sized = sized.select("doc_id", "source", "size").checkpoint()
    targets = source_targets(sized, weights, most).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(0.0)).alias("_times"))
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).select(
        "doc_id", "size", "source", "source_size", "target", F.floor("_times").alias("whole"),
        (F.col("_times") - F.floor("_times")).alias("part")).checkpoint()
    by = ["source", "source_size", "target", "whole"]
    open_rows = "size > 0 AND part > 0"
    settled = rows.where(f"NOT ({open_rows})").select("doc_id", "size", *by, F.lit(0).alias("extra"))
    held, level = rows.where(open_rows), 0
    while True:
        counts = held.groupBy(F.col("source").alias("_source")).agg(F.ceil(F.count("*") / GROUP).alias("_groups"))
        groups = counts.agg(F.max("_groups")).first()[0]
        if groups is None:
            return settled.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
        dealt = held.join(counts, held["source"].eqNullSafe(counts["_source"])).withColumn(
            "_group", F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.col("_groups")))
        order = F.xxhash64("doc_id", F.lit(seed - 1 - level))
        grouped = dealt.groupBy(*by, "_group").agg(
            F.sort_array(F.collect_list(F.struct(order, "doc_id", "size", "part"))).alias("items"))
        items = F.transform("items", lambda x: F.struct(x["doc_id"], x["size"], x["part"]).cast(_FRACTION))
        start = F.struct(F.lit(None).cast(_FRACTION).alias("held"), F.array().cast(_SETTLED).alias("done"))
        folded = grouped.select(*by, F.aggregate(items, start, lambda s, x: _settle(s, x, seed)).alias("s")).checkpoint()
        settled = settled.union(folded.select("*", F.explode("s.done").alias("d")).select(
            "d.doc_id", "d.size", *by, "d.extra"))
        held = folded.select("s.held.doc_id", "s.held.size", *by, "s.held.part")
        if groups == 1:  # one fraction is left of each source: it goes to the nearer whole number
            last = held.select("doc_id", "size", *by, F.when(F.col("part") >= 0.5, 1).otherwise(0).alias("extra"))
            settled, held = settled.union(last), held.limit(0)
        level += 1


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def _row() -> Column:
    """A number for a row that also tells those apart that repeat or lack a ``doc_id``."""
    return F.xxhash64("doc_id", "source", "text")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, its source's size and target, and the words that the mix takes."""
    mix = take(_sized(read_table(spark, folder, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, and without those it leaves out.

    Copies are settled row by row, whether or not a ``doc_id`` is null or repeats.  Only rows that are
    equal in ``doc_id``, source and text are taken equally often.
    """
    copies = take(_sized(docs.withColumn("doc_id", _row()))).groupBy(F.col("doc_id").alias("_row")).agg(
        F.max("copies").alias("_copies")).where("_copies > 0")
    return docs.withColumn("_own", _row()).join(copies, F.col("_own") == F.col("_row")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))).select(*docs.columns)
