"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared around anchors.  The anchors of a 32-bit half are the words of a
covering code: a Hamming code on 31 of the bits, the last bit free, so every half lies within
one bit of an anchor.  If two fingerprints differ in at most three bits, one of their halves
differs in at most one.  Each half is therefore sent to every anchor within 1 + 1 bits, and
two such fingerprints meet at the anchor nearest to either of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.groups import compare_in_blocks, local_roots, matching_groups
from salescope.session import ensure_checkpoint_dir
from salescope.sources.tables import read_table

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if over half the shingle hashes have it.

    A-Z count as lower case and words end at ASCII white space.  A text with fewer words than
    a shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[part], ends[part])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, content, bits)`` for every row of ``docs``: a hash of its text, and the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits.view(np.int64))],
                                             ["doc_id", "content", "bits"])

    return docs.select("doc_id", F.xxhash64("text").alias("content"), "text").mapInArrow(
        run, "doc_id bigint, content bigint, bits bigint")


def _anchor_masks() -> list[np.ndarray]:
    """By syndrome of a half's low 31 bits: what to flip to reach each anchor within two bits.

    The nearest anchor comes first.  The syndrome of a word is the exclusive or of the numbers
    (1 to 31) of its set bits, and it is 0 for anchors.
    """
    bit = lambda number: 1 << (number - 1) if number else 0
    masks = []
    for syndrome in range(32):
        pairs = [bit(i) | bit(i ^ syndrome) for i in range(1, 32) if i < i ^ syndrome] if syndrome else []
        masks.append(np.array([bit(syndrome), bit(syndrome) | 1 << 31, *pairs], np.uint64))
    return masks


def at_anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, fingerprint and whether the anchor is the nearest, for every anchor of every half."""
    masks, found = _anchor_masks(), []
    for half in (0, 1):
        word = bits >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        syndrome = np.zeros(len(bits), np.int64)
        for number in range(1, 32):
            syndrome ^= number * (word >> np.uint64(number - 1) & np.uint64(1)).astype(np.int64)
        for value in np.unique(syndrome):
            chosen = syndrome == value
            anchors = word[chosen, None] ^ masks[value] | np.uint64(half << 32)
            near = np.zeros(anchors.shape, bool)
            near[:, 0] = True
            found.append((anchors.ravel(), np.repeat(bits[chosen], len(masks[value])), near.ravel()))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (bits, bits, bits.astype(bool))


def near_fingerprints(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints of ``bits`` within ``max_bits`` bits.

    Not every close pair is returned, but all close pairs are connected through the links.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find fingerprints up to {MAX_BITS} bits apart")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, own, near = at_anchors(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(own.view(np.int64)), pa.array(near)],
                ["anchor", "bits", "near"])

    def compare(columns: dict[str, np.ndarray], starts: np.ndarray) -> pa.Table:
        own = columns["bits"].view(np.uint64)
        close = lambda i, j: np.bitwise_count(own[i] ^ own[j]) <= max_bits
        found = []
        for first, end in zip(*matching_groups(starts, close)):
            linked = np.bitwise_count(own[first:end, None] ^ own[None, first:end]) <= max_bits
            roots = local_roots(linked) + first
            moved = np.flatnonzero(roots != np.arange(first, end)) + first
            found.append((own[moved], own[roots[moved - first]]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found)) if found else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rows = bits.select("bits").distinct().mapInArrow(deal, "anchor bigint, bits bigint, near boolean")
    return compare_in_blocks(rows, "anchor", "bits", compare, "a bigint, b bigint", needs="near")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, content, bits, component_id)`` for every row of ``docs``; ``content`` is a hash of its text.

    ``component_id`` is the smallest ``doc_id`` reachable over links between fingerprints at
    most ``max_bits`` bits apart, the document's own included.  Null and empty texts share
    fingerprint 0 and are linked like any other.  Rows that repeat a ``doc_id`` are grouped by
    their own text.  A row with a null ``doc_id`` keeps its row; its group's id comes from the
    others, and is null if there are none.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = near_fingerprints(marked, max_bits)
    reach = connected_components(links)
    # each side has a row for every fingerprint or group: merged, as the driver would build a broadcast one in its memory
    ids = first.join(reach.hint("merge"), first["bits"] == reach["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = ids.groupBy(F.col("component").alias("_component")).agg(F.min("first_id").alias("component_id"))
    named = ids.join(smallest.hint("merge"), ids["component"] == smallest["_component"]).select(
        F.col("bits").alias("_bits"), "component_id")
    return marked.join(named.hint("merge"), marked["bits"] == named["_bits"]).select("doc_id", "content", "bits", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose near-duplicate group holds a smaller ``doc_id``.

    Each row is judged by its own text, also where a ``doc_id`` repeats.  Rows with a null ``doc_id``
    stay, and so do rows that repeat the kept one's ``doc_id``.
    """
    others = simhash_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
    return docs.join(others, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_content")), "left_anti")
