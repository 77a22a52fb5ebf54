"""Packing tokenised documents into fixed-length training sequences by harmonic classes.

A document is cut into pieces whose lengths belong to reciprocal classes of the capacity:
a piece of class ``n`` is at most ``capacity / n`` ids long, and a sequence of that class holds
``n`` of them.  Cutting at the class bounds leaves almost nothing unused, and as a class needs
no search for room, every task fills its own sequences while it reads.  Only the few pieces
left over when a task ends are dealt by class to other tasks, which go on filling; what then
remains is less than one sequence for each class, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from salescope.llm.tokens import word_tokenizer
from salescope.session import run_dir
from salescope.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces up to this length are not cut further.
SHORT = 63

PIECE = ("doc_id bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, doc_tokens bigint, "
         "sequence_id bigint, offset bigint")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
#: Sequence ids are the filling task's number times this, plus a running number in the task.
_IDS_OF_A_TASK = 1 << 36
_ROWS_AT_ONCE = 2000


def cut_lengths(total: int, capacity: int = CAPACITY, short: int = SHORT) -> list[int]:
    """Piece lengths for a document of ``total`` ids: each the largest class bound that still fits."""
    lengths = [capacity] * (total // capacity)
    rest = total % capacity
    while rest > short:
        lengths.append(capacity // -(-capacity // rest))
        rest -= lengths[-1]
    return lengths + [rest] * (rest > 0)


class _Filler:
    """Fills sequences class by class, a fixed number of equally long pieces in each."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)

    def add(self, piece: tuple) -> list[tuple]:
        """The pieces of the sequence that ``piece`` completes, if any."""
        length = piece[2]
        group = self.waiting[length]
        group.append(piece)
        if len(group) < self.capacity // length:
            return []
        self.waiting[length] = []
        self.next_id += 1
        return [(*p[:6], self.next_id - 1, k * length) for k, p in enumerate(group)]

    def left_over(self) -> list[tuple]:
        return [(*p[:6], None, None) for group in self.waiting.values() for p in group]


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), _ROWS_AT_ONCE):
        columns = zip(*rows[at:at + _ROWS_AT_ONCE])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _first_id(level: int) -> int:
    return (level << 24 | TaskContext.get().partitionId()) * _IDS_OF_A_TASK


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT,
         keep_ids: bool = True) -> DataFrame:
    """Tokenise every row of ``docs`` and lay its ids out in sequences of at most ``capacity`` ids.

    Each document is its text's ids followed by ``end_id``; a null or empty text is that id
    alone.  Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit; null without ``keep_ids``), their
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every id of
    every row lies in exactly one piece.  Rows that repeat a ``doc_id``, or have none, are
    packed as documents of their own.  Other columns are ignored.
    """
    spark = docs.sparkSession

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, filler = word_tokenizer(tokenizer_file), _Filler(capacity, _first_id(0))
        for batch in batches:
            done: list[tuple] = []
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    ids, start = np.append(ids, end_id).astype("<u4"), 0
                    for length in cut_lengths(len(ids), capacity):
                        data = ids[start:start + length].tobytes()
                        done += filler.add((doc_id, start, length, data if keep_ids else None, zlib.crc32(data), len(ids)))
                        start += length
                if len(done) >= _ROWS_AT_ONCE:
                    yield from _batches(done)
                    done = []
            yield from _batches(done)
        yield from _batches(filler.left_over())

    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = _Filler(capacity, _first_id(1))
        for batch in batches:
            yield from _batches([p for row in _tuples(batch) for p in filler.add(row)])
        yield from _batches(filler.left_over())

    def join_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = sorted((row for batch in batches for row in _tuples(batch)), key=lambda p: (-p[2], p[4]))
        yield from _batches(_first_fit(rest, capacity, _first_id(2)))

    first = _stored(docs.select("doc_id", "text").mapInArrow(tokenise, PIECE), run_dir(spark, "packing"))
    second = _stored(first.where("sequence_id IS NULL").repartition("length").mapInArrow(refill, PIECE),
                     run_dir(spark, "packing"))
    # less than one sequence of each class is left: at most about 20,000 pieces of any corpus
    third = second.where("sequence_id IS NULL").repartition(1).mapInArrow(join_rest, PIECE)
    return first.where("sequence_id IS NOT NULL").union(second.where("sequence_id IS NOT NULL")).union(third)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written once, since each task's sequences must not be filled anew for every reader."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(PIECE).parquet(path)


def _tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _first_fit(rest: list[tuple], capacity: int, first_id: int) -> list[tuple]:
    """Pack pieces, longest first, each into the first sequence with room."""
    used, out = [], []
    for piece in rest:
        at = next((k for k, u in enumerate(used) if u + piece[2] <= capacity), len(used))
        if at == len(used):
            used.append(0)
        out.append((*piece[:6], first_id + at, used[at]))
        used[at] += piece[2]
    return out


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in packed sequences, with checksums in place of the ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, folder, "documents"), path, keep_ids=False).drop("ids")
