"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next letter given the three before it.  The models are trained
on a bounded sample of labelled texts and kept in sorted arrays of n-gram hashes, one column of
log-probabilities for each language.  A text gets the language whose model needs the fewest nats a
letter, and it is rejected if even that one needs far more than it did for texts of its language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.sources.tables import read_table

ORDER = 4
#: Bounds of the training sample, for each language.  A quarter of it calibrates the rejection.
SAMPLE_TEXTS = 2000
SAMPLE_CHARS = 3_000_000
UNKNOWN = "und"
#: How far beyond the worst calibration text a text may be before it is rejected.
MARGIN = 2.0
_LETTERS_AT_ONCE = 1 << 18
_UNSEEN = 1 / 5000  # a letter that no training text has
_SPACE = 32


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters(text: str) -> np.ndarray:
    """Lower-case code points of a text, each run of anything but letters as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, codes, _SPACE)[keep]


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each letter, one row each; spaces precede the text."""
    padded = np.concatenate([np.full(order - 1, _SPACE), codes])
    return np.lib.stride_tricks.sliding_window_view(padded, order)


def _hashes(grams: np.ndarray) -> np.ndarray:
    out = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class _Table:
    """Rows of values by sorted hash."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == hashes if len(self.keys) else np.zeros(len(hashes), bool)


class Models:
    """Models of several languages over shared hash arrays."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language its distinct n-grams of the highest order and how often each occurs."""
        self.languages = sorted(counts)
        self.limits = np.zeros((len(self.languages), 2))
        self.order = next(iter(counts.values()))[0].shape[1] if counts else 0
        levels = [[counts[name] for name in self.languages]]
        for _ in range(self.order - 1):  # lower orders count in how many contexts an n-gram occurs
            levels.append([np.unique(grams[:, 1:], axis=0, return_counts=True) for grams, _ in levels[-1]])
        self.seen: list[_Table] = []
        self.backoff: list[_Table] = []
        for level in reversed(levels) if counts else ():
            self._add(level)

    def _add(self, level: list[tuple[np.ndarray, np.ndarray]]) -> None:
        grams = np.unique(np.concatenate([g for g, _ in level]), axis=0)
        order = np.argsort(_hashes(grams))
        grams = grams[order]
        keys = _hashes(grams)
        contexts = np.unique(_hashes(grams[:, :-1]))
        own = np.zeros((len(keys), len(level)))
        rest = np.ones((len(contexts), len(level)))
        for column, (some, counts) in enumerate(level):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context = np.searchsorted(contexts, _hashes(some[:, :-1]))
            total = np.bincount(context, counts, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            own[np.searchsorted(keys, _hashes(some)), column] = (counts - discount) / total[context]
            rest[total > 0, column] = (discount * kinds / np.maximum(total, 1))[total > 0]
        lower = np.exp(self.log_probabilities(grams[:, 1:])) if self.seen else np.full(own.shape, _UNSEEN)
        chance = own + rest[np.searchsorted(contexts, _hashes(grams[:, :-1]))] * lower
        self.seen.append(_Table(keys, np.log(chance)))
        self.backoff.append(_Table(contexts, np.log(rest)))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, its last letter's log-probability in every language."""
        order = grams.shape[1]
        if not order:
            return np.full((len(grams), len(self.languages)), np.log(_UNSEEN))
        at, known = self.seen[order - 1].find(_hashes(grams))
        out = self.seen[order - 1].values[at]
        missed = np.flatnonzero(~known)
        if len(missed):
            rare = grams[missed]
            context, found = self.backoff[order - 1].find(_hashes(rare[:, :-1]))
            out[missed] = self.log_probabilities(rare[:, 1:]) + np.where(
                found[:, None], self.backoff[order - 1].values[context], 0)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a letter of every text in every language, and the texts' letters (0: no letter)."""
        parts = [letters(text or "") for text in texts]
        sizes = np.array([len(p) if (p != _SPACE).any() else 0 for p in parts])
        sums = np.zeros((len(texts), len(self.languages)))
        held: list[tuple[int, np.ndarray]] = []
        waiting = 0
        for number, part in enumerate(parts):
            for first in range(0, len(part) if sizes[number] else 0, _LETTERS_AT_ONCE):
                held.append((number, _grams(part[first:first + _LETTERS_AT_ONCE], self.order)))
                waiting += len(held[-1][1])
                if waiting >= _LETTERS_AT_ONCE:
                    self._sum(held, sums)
                    held, waiting = [], 0
        self._sum(held, sums)
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def _sum(self, held: list[tuple[int, np.ndarray]], sums: np.ndarray) -> None:
        if held:
            starts = np.cumsum([0, *(len(g) for _, g in held[:-1])])
            totals = np.add.reduceat(self.log_probabilities(np.concatenate([g for _, g in held])), starts)
            np.add.at(sums, [number for number, _ in held], totals)

    def excess(self, entropy: np.ndarray, best: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How far texts are above their language's usual entropy; short texts vary more."""
        return (entropy - self.limits[best, 0]) * np.sqrt(np.minimum(sizes, 400))

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Set each language's usual entropy and the most that a text may exceed it."""
        entropy, sizes = self.entropies(texts)
        own = np.searchsorted(self.languages, languages)
        entropy = entropy[np.arange(len(texts)), own]
        for column in range(len(self.languages)):
            mine = (own == column) & (sizes > 0)
            if mine.any():
                self.limits[column, 0] = np.average(entropy[mine], weights=sizes[mine])
                worst = self.excess(entropy[mine], own[mine], sizes[mine]).max()
                self.limits[column, 1] = MARGIN * max(worst, np.sqrt(400) * 0.5)
            else:
                self.limits[column] = 0, np.inf

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability among the languages, and whether the text is accepted."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropy, sizes = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp(-(entropy - least[:, None]) * sizes[:, None]).sum(axis=1)
        accepted = (sizes > 0) & (self.excess(least, best, sizes) <= self.limits[best, 1])
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)]
        return names, np.where(sizes > 0, score, 0), accepted


def _count(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([_grams(letters(t), ORDER) for t in texts]), axis=0, return_counts=True)


def train(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> Models:
    """Models of the languages in ``labelled (doc_id, text, lang)``.

    At most ``texts`` texts and about ``chars`` characters of each language are used, chosen by a
    hash of their ids, so the sample and the models stay as small for any corpus.  Rows without a
    language or a letter are left out.
    """
    first = (F.xxhash64("doc_id", F.lit(9)), "doc_id")
    order = Window.partitionBy("lang").orderBy(*first)
    # the first of a language are among the first of its parts, so no task ranks all its texts
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(256))).orderBy(*first)
    sample = (labelled.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").select("doc_id", "lang", F.length("text").alias("n"))
              .withColumn("place", F.row_number().over(within)).where(F.col("place") <= texts)
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
              .withColumn("before", F.sum("n").over(order) - F.col("n")).where(F.col("before") < chars)
              .select(F.col("doc_id").alias("_id"), "place"))
    rows = labelled.where("lang IS NOT NULL").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select(
        "lang", "place", F.substring("text", 1, chars).alias("text")).collect()
    by: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"], r["text"])):
        by.setdefault(row["lang"], []).append(row["text"])
    held = {name: own[::4] if len(own) > 3 else own for name, own in by.items()}
    kept = {name: [t for i, t in enumerate(own) if i % 4] if len(own) > 3 else own for name, own in by.items()}
    models = Models({name: _count(own) for name, own in kept.items()})
    if by:
        models.calibrate([t for name in models.languages for t in held[name]],
                         [name for name in models.languages for _ in held[name]])
    return models


def identify(docs: DataFrame, models: Models, prefix: str = "lang_") -> DataFrame:
    """``docs`` with the language of each whole text: ``pred``, ``score`` (0 to 1) and ``accepted``, after ``prefix``.

    A null text, or one without a letter, is ``und`` and rejected.  Columns of ``docs`` with
    these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(models)
    added = StructType().add(f"{prefix}pred", "string").add(f"{prefix}score", "double").add(f"{prefix}accepted", "boolean")
    docs = docs.drop(*added.names)
    place, schema = docs.columns.index("text"), StructType(docs.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, scores, accepted = known.value.predict(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)], schema.names)

    return docs.mapInArrow(run, schema)


def held_out() -> Column:
    """A quarter of all documents, by a checksum of their ids, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text has no letter or fits no learned language."""
    found = identify(docs, train(docs.where(~held_out())), "_found_")
    return found.where("_found_accepted").drop("_found_pred", "_found_score", "_found_accepted")
