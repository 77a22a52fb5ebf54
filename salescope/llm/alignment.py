"""Aligning the tokens of two tokenizers over the same texts, as for distillation between models.

Both tokenizers cut the same bytes.  Each token list becomes a dictionary from the byte at which a
token ends to the token's place.  The ends that both dictionaries hold, in order, cut the two lists
into groups of tokens that cover the same bytes, and the tokens that close a group are linked.
How often a pair of ids is linked over the whole corpus tells habitual pairs from accidents.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, count

import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.joins import bounded_broadcast
from salescope.session import run_dir
from salescope.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How the byte tokenizer cuts texts before it merges bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHARS_AT_ONCE = 1 << 20
_SCHEMA = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
           "links array<struct<a:int,b:int,n:bigint>>")


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1 for itself, others from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE vocabulary file; special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        special = {t["content"] for t in settings["added_tokens"]}
        byte = _printable_bytes()
        ranks = {bytes(byte[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError(f"the ids of {path} are not its merges' ranks")
        self.sizes, self.names = list(map(len, self.tokens)), list(map(str, range(len(self.tokens))))
        self.encoding = tiktoken.Encoding("bytes", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model file, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]
        self.sizes, self.names = list(map(len, self.tokens)), list(map(str, range(len(self.tokens))))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@functools.cache
def _tokenizers(byte_file: str, piece_file: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, read once in each Python worker."""
    return ByteTokenizer(byte_file), PieceTokenizer(piece_file)


def common_ends(ends_a: Iterable[int], ends_b: Iterable[int]) -> tuple[list[int], list[int]]:
    """The places of both lists' tokens that end at the same bytes, in order."""
    place_a, place_b = dict(zip(ends_a, count())), dict(zip(ends_b, count()))
    common = sorted(place_a.keys() & place_b.keys())
    return list(map(place_a.__getitem__, common)), list(map(place_b.__getitem__, common))


def group_names(a: list[str], b: list[str], last_a: list[int], last_b: list[int]) -> str:
    """``a1,a2|b1;a3|b2``: the tokens of every group, cut after the given places."""
    groups, next_a, next_b = [], 0, 0
    for i, j in zip(last_a, last_b):
        if i == next_a and j == next_b:
            groups.append(f"{a[i]}|{b[j]}")
        else:
            groups.append(f"{','.join(a[next_a:i + 1])}|{','.join(b[next_b:j + 1])}")
        next_a, next_b = i + 1, j + 1
    return ";".join(groups)


def align(text: str, a: list[int], b: list[int], first: ByteTokenizer,
          second: PieceTokenizer) -> tuple[int, str, dict[tuple[int, int], int]] | None:
    """The number of groups, their checksum and the links of a text's two id lists.

    None if the second's tokens do not join to a space and the text; the first's always do.
    """
    if b"".join(map(second.tokens.__getitem__, b)) != (" " + text).encode():
        return None
    last_a, last_b = common_ends(*(accumulate(map(own.sizes.__getitem__, ids)) for own, ids in ((first, a), (second, b))))
    names = group_names([first.names[i] for i in a], [second.names[i] for i in b], last_a, last_b)
    links = Counter(zip(map(a.__getitem__, last_a), map(b.__getitem__, last_b)))
    return len(last_a), hashlib.sha256(names.encode()).hexdigest(), links


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For every row of ``docs (doc_id, text)``, its tokens, groups and how often it links each pair of ids.

    A null or empty text has no tokens.  Neither has one that a tokenizer does not give back as it
    was.  ``row`` tells rows apart that repeat a ``doc_id``; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(byte_file, piece_file)
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
        names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
        for batch in batches:
            for part in _portions(batch):
                texts = [t or "" for t in part.column(2).to_pylist()]
                rows = []
                for text, a, b in zip(texts, first.encode([" " + t for t in texts]), second.encode(texts)):
                    found = align(text, a, b, first, second) if text else None
                    rows.append((len(a), len(b), *found) if found else (0, 0, 0, "", {}))
                n_a, n_b, n_groups, digests, links = zip(*rows)
                offsets = list(accumulate(map(len, links), initial=0))
                flat = pa.StructArray.from_arrays(
                    [pa.array([a for own in links for a, _ in own], pa.int32()),
                     pa.array([b for own in links for _, b in own], pa.int32()),
                     pa.array([n for own in links for n in own.values()], pa.int64())], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)),
                     pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, _SCHEMA)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about :data:`_CHARS_AT_ONCE` bytes of text, so that long texts do not pile up."""
    start = size = 0
    for number in range(batch.num_rows):
        text = batch.column(2)[number]
        size += len(text.as_buffer()) if text.is_valid else 0
        if size > _CHARS_AT_ONCE or number == batch.num_rows - 1:
            yield batch.slice(start, number + 1 - start)
            start, size = number + 1, 0


def alignments(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """:func:`aligned_texts` with how habitual each row's links are over all rows.

    ``n_links`` counts the row's links and ``count_sum`` adds up how many links of the corpus join
    each one's pair of ids.  ``n_best`` counts the links to the first tokenizer's id that the second's
    is linked to most often, ties included.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "alignment")
    aligned_texts(docs, byte_file, piece_file).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    links = texts.select("row", F.inline("links"))
    most = F.max("total").over(Window.partitionBy("b"))
    links.groupBy("a", "b").agg(F.sum("n").alias("total")).select(
        F.col("a").alias("_a"), F.col("b").alias("_b"), "total", (F.col("total") == most).alias("best")).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    sums = links.join(bounded_broadcast(pairs, 4_000_000), (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b"))).groupBy(
        F.col("row").alias("_row")).agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"),
                                        F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    joined = texts.join(sums, texts["row"] == sums["_row"], "left")
    none = F.lit(0).cast("bigint")
    return joined.select("doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")),
                         "groups_sha256")


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens of every document line up."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignments(read_table(spark, folder, "documents"), os.path.join(files, BYTE_FILE), os.path.join(files, PIECE_FILE))
