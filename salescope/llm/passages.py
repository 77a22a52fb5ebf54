"""Removing repeated passages: every byte in a string of some length that also starts elsewhere.

The suffixes of a corpus are put in order only as far as the answer needs it, by induction from
sampled ones, with Spark's disk-backed shuffle and sort as the external memory:

1. Every window of text picks a sampled position by its content (:mod:`salescope.llm.anchors`),
   so equal windows pick equal samples.  Suffix tuples are made for samples alone, about one
   for every 150 bytes, and those whose first bytes occur once are done: no window there recurs.
2. Tuples that agree in everything their windows cover are equal as a whole, as in copies of
   documents.  They are settled together, and one of them stands for all.
3. Where contexts differ, the samples' suffixes are sorted with the lengths of their common
   prefixes.  The order of the windows that start before a sample is induced from it: two of
   them are equal if the bytes before the samples agree and the common prefix reaches far enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.anchors import samples
from salescope.llm.groups import block_pairs, compare_pairs
from salescope.session import ensure_checkpoint_dir
from salescope.sources.tables import read_table

WINDOW = 400
CORE = 64
_FEW = 24


def _tuples(docs: DataFrame, window: int, core: int) -> DataFrame:
    """A suffix tuple for each run of window starts that pick the same sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["core", "span", "row", "place", "first", "last"]
        for batch in batches:
            found = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                for hashes, places, firsts, lasts in samples(data, window, core):
                    spans = [xxhash.xxh3_64_intdigest(data[a:b + window], p - a)
                             for a, b, p in zip(firsts.tolist(), lasts.tolist(), places.tolist())]
                    found.append((hashes.view(np.int64), np.array(spans, np.uint64).view(np.int64),
                                  np.full(len(spans), row), places, firsts, lasts))
                if sum(len(f[0]) for f in found) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names)
                    found = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names)

    return docs.select("row", "text").mapInArrow(
        run, "core bigint, span bigint, row bigint, place bigint, first bigint, last bigint")


def _common(rows: np.ndarray, others: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of byte rows, at most ``most``."""
    differ = rows != others
    return np.minimum(np.where(differ.any(axis=-1), differ.argmax(axis=-1), differ.shape[-1]), most)


def _padded(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width)


def recurring(before: list[bytes], after: list[bytes], window: int) -> np.ndarray:
    """For each sample and distance, whether the window that starts so far before it recurs.

    ``before`` holds the bytes ahead of each sample, backwards, and ``after`` those from it on.
    """
    count, reach = len(before), max(map(len, before)) + 1
    left, right = np.array([len(b) for b in before]), np.array([len(a) for a in after])
    back, ahead = _padded(before, reach), _padded(after, window)
    found = np.zeros((count, reach + 1), np.int64)
    if count <= _FEW:
        i, j = np.triu_indices(count, 1)
        most = _common(back[i], back[j], np.minimum(left[i], left[j]))
        least = np.maximum(window - _common(ahead[i], ahead[j], np.minimum(right[i], right[j])), 0)
        good = most >= least
        for own in (i[good], j[good]):
            np.add.at(found, (own, least[good]), 1)
            np.add.at(found, (own, most[good] + 1), -1)
        return found.cumsum(axis=1)[:, :reach] > 0
    ranks = []
    for parts, rows, sizes in ((before, back, left), (after, ahead, right)):
        order = np.array(sorted(range(count), key=parts.__getitem__))
        shared = _common(rows[order[1:]], rows[order[:-1]], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
        ranks.append((order, np.append(-1, shared)))
    for distance in range(reach):
        own = np.flatnonzero((left >= distance) & (right >= window - distance))
        key = np.zeros(count, np.int64)
        for (order, shared), depth in zip(ranks, (distance, window - distance)):
            name = np.empty(count, np.int64)
            name[order] = np.cumsum(shared < depth)
            key = key * (count + 1) + name
        _, name, copies = np.unique(key[own], return_inverse=True, return_counts=True)
        found[own, distance] = copies[name] > 1
    return found[:, :reach] > 0


def repeated_spans(docs: DataFrame, window: int = WINDOW, core: int = CORE) -> DataFrame:
    """``(row, start, end)`` byte ranges of ``docs (doc_id, text, row)`` covered by recurring windows; they may overlap."""
    ensure_checkpoint_dir(docs.sparkSession)
    tuples = _tuples(docs, window, core)
    again = tuples.groupBy(F.col("core").alias("_core")).agg(F.count("*").alias("_n")).where("_n > 1").select("_core")
    tuples = tuples.join(again, tuples["core"] == again["_core"], "left_semi").checkpoint()
    classes = tuples.groupBy("core", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "place", "first", "last")).alias("one")).checkpoint()
    whole = classes.where("copies > 1").select(F.col("core").alias("_core"), F.col("span").alias("_span"))
    equal = tuples.join(whole, (tuples["core"] == whole["_core"]) & (tuples["span"] == whole["_span"]), "left_semi").select(
        "row", F.col("first").alias("start"), (F.col("last") + window).alias("end"))

    pairs = block_pairs(classes.select("core", "span", "one.*"), "core", "span").drop("side", "span")
    texts = docs.select("doc_id", "text", F.col("row").alias("_row"))  # as in without_repeats, to share its shuffle
    contexts = pairs.join(texts, pairs["row"] == texts["_row"]).select(
        "pair", "row", "place", "first", "doc_id",
        F.expr(f"substring(cast(text AS binary), cast(first + 1 AS int), cast(last - first + {window} AS int))").alias("context"))

    def compare(columns: dict[str, np.ndarray], starts: np.ndarray) -> pa.Table:
        rows, places, firsts, contexts = (columns[c] for c in ("row", "place", "first", "context"))
        ahead = places - firsts
        spans = []
        for a, b in zip(starts[:-1], starts[1:]):
            hit = recurring([c[:n][::-1] for c, n in zip(contexts[a:b], ahead[a:b])],
                            [c[n:n + window] for c, n in zip(contexts[a:b], ahead[a:b])], window)
            edges = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            own, near = np.nonzero(edges == 1)
            far = np.nonzero(edges == -1)[1] - 1
            spans.append((rows[a:b][own], places[a:b][own] - far, places[a:b][own] - near + window))
        return pa.table(dict(zip(("row", "start", "end"), (pa.array(np.concatenate(x), pa.int64()) for x in zip(*spans)))))

    return equal.union(compare_pairs(contexts, compare, "row bigint, start bigint, end bigint"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_bytes, kept, spans)`` for every row of ``docs (doc_id, text)``.

    Texts are UTF-8 bytes, null as none.  ``spans`` are the maximal byte ranges that are
    removed: each byte of a ``window``-byte string that starts at two places or more, in one
    document or several, overlaps included.  All of its places are removed.  ``kept`` is what
    remains.  Repeated rows count as places of their own.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(docs, window)
    spans = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "end")).alias("found"))
    joined = docs.join(spans, docs["row"] == spans["_row"], "left").select(
        "doc_id", "text", "found.start", "found.end")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [_cut(t.as_buffer().to_pybytes() if t.is_valid else b"", a.as_py(), b.as_py())
                        for t, a, b in zip(*part.columns[1:])]
                sizes, kept, removed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "n_bytes", "kept", "spans"])

    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<start:bigint,end:bigint>>")


def _cut(data: bytes, starts: list[int] | None, ends: list[int] | None) -> tuple[int, bytes, list[dict]]:
    spans: list[dict] = []
    for start, end in sorted(zip(starts or (), ends or ())):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
    return len(data), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document recurs elsewhere, and what does not with its checksum; a character cut in two shows as a replacement."""
    cut = without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
