"""Toxic passages and document scores from a linear-chain conditional random field.

The field reads a text word by word and tells toxic words from others.  Its training tokens take
their labels from labelled documents: a word of a toxic document is toxic if it, or its beginning, stands
in far more different surroundings there than in harmless documents.  Surroundings are counted rather than
places, so a passage that many documents copy weighs as one.

Forward and backward passes give each word its probability of being toxic.  A document's score is a
calibrated function of how many toxic words are to be expected in it, and runs of words that are
toxic more likely than not are its offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.tables import read_table

#: About how many characters of each label's texts the models learn from, and the longest text among them.
SAMPLE_CHARS = 2_500_000
SAMPLE_TEXT = 100_000
#: At most about so many texts of each label are learned from.
SAMPLE_TEXTS = 20_000
#: Evidence (a likelihood ratio test's statistic) and excess that mark a word as toxic.
LEAST_EVIDENCE = 27.0
LEAST_RATIO = 10.0

_WORD = re.compile(r"[^\W\d_]+")
_FEATURES = 1 << 18
_WORDS_AT_ONCE = 1 << 18
_REMEMBERED = 2_000_000


def _parts(word: str) -> list[str]:
    """What a word is recognised by: the whole of it and its beginnings, which inflected forms share."""
    low = word.lower()
    return ["=" + low, *(low[:n] for n in range(3, 8) if len(low) >= n)]


def _features(word: str) -> list[int]:
    """Numbers of a word's parts; those that a short word lacks have the number of no part."""
    found = [xxhash.xxh3_64_intdigest(part) % (_FEATURES - 1) for part in _parts(word)]
    return found + [_FEATURES - 1] * (6 - len(found))


def _odds_of(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.clip(weights[features].sum(axis=1), -30, 30)


@dataclass
class Chain:
    """A chain with two states, harmless (0) and toxic (1), over the words of many texts.

    ``weights`` holds what each feature adds to a word's log-odds of being toxic, ``step`` the
    log-potentials from state to state and ``start`` those of a text's first word.
    """

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_FEATURES))
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    start: np.ndarray = field(default_factory=lambda: np.zeros(2))

    def passes(self, odds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward values before each word, its matrix of potentials, and backward values after it.

        The texts form one chain, in which a text's first word forgets the state before it.  The
        chain is cut into about as many blocks as a block has words.  All blocks advance together:
        once to find what each makes of any state, then from the states that enter it.
        """
        count = len(odds)
        size = int(np.ceil(np.sqrt(count)))
        blocks = -(-count // size)
        moves = np.zeros((2, 2, blocks * size))
        moves[0, 0] = moves[1, 1] = 1
        toxic = np.exp(odds)
        for i in (0, 1):
            moves[i, 0, :count] = np.where(first, np.exp(self.start[0]), np.exp(self.step[i, 0]))
            moves[i, 1, :count] = np.where(first, np.exp(self.start[1]), np.exp(self.step[i, 1])) * toxic
        cut = np.ascontiguousarray(moves.reshape(2, 2, blocks, size).transpose(3, 0, 1, 2))
        whole = np.ones((2, 2, blocks)) * np.eye(2)[:, :, None]
        for move in cut:
            whole = whole[:, 0, None] * move[0] + whole[:, 1, None] * move[1]
            whole /= whole.sum(axis=(0, 1))
        ahead, behind = np.full((2, blocks + 1), 0.5), np.full((2, blocks + 1), 0.5)
        for k in range(blocks):
            value = ahead[:, k] @ whole[:, :, k]
            ahead[:, k + 1] = value / value.sum()
        for k in range(blocks - 1, -1, -1):
            value = whole[:, :, k] @ behind[:, k + 1]
            behind[:, k] = value / value.sum()
        forward, backward = np.empty((size, 2, blocks)), np.empty((size, 2, blocks))
        value = ahead[:, :-1]
        for at in range(size):
            forward[at] = value
            value = value[0] * cut[at, 0] + value[1] * cut[at, 1]
            value = value / value.sum(axis=0)
        value = behind[:, 1:]
        for at in range(size - 1, -1, -1):
            backward[at] = value
            value = cut[at, :, 0] * value[0] + cut[at, :, 1] * value[1]
            value = value / value.sum(axis=0)
        chained = lambda x: x.transpose(1, 2, 0).reshape(2, -1)[:, :count]
        return chained(forward), moves[:, :, :count], chained(backward)

    def marginals(self, odds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each word's probability of being toxic."""
        if not len(odds):
            return np.zeros(0)
        before, moves, after = self.passes(odds, first)
        harmless, toxic = (before[0] * moves[0] + before[1] * moves[1]) * after
        return toxic / (harmless + toxic)

    def learn(self, features: np.ndarray, labels: np.ndarray, first: np.ndarray, rounds: int = 8,
              rate: float = 1.0, decay: float = 0.01) -> None:
        """Fit to labelled words by stochastic gradient ascent of their likelihood, with a rate for each weight."""
        before = np.append(0, labels[:-1])
        for state in (0, 1):
            seen = np.bincount(labels[~first & (before == state)], minlength=2) + 0.5
            self.step[state] = np.log(seen / seen.sum())
        seen = np.bincount(labels[first], minlength=2) + 0.5
        self.start = np.log(seen / seen.sum())
        squares = np.full(_FEATURES, 1e-6)
        edges = np.linspace(0, len(labels), max(2, len(labels) // 50_000 + 2)).astype(int)
        for _ in range(rounds):
            for a, b in zip(edges[:-1], edges[1:]):
                own = features[a:b]
                if len(own):
                    opens = first[a:b].copy()
                    opens[0] = True
                    gap = labels[a:b] - self.marginals(_odds_of(self.weights, own), opens)
                    gradient = np.bincount(own.ravel(), np.repeat(gap, own.shape[1]), _FEATURES) - decay * self.weights
                    squares += gradient ** 2
                    self.weights += rate * gradient / np.sqrt(squares)


class Scorer:
    """A trained chain with the calibration of document scores."""

    def __init__(self, chain: Chain, slope: np.ndarray):
        self.chain, self.slope = chain, slope
        self.known: dict[str, int] = {}
        self.odds = np.zeros(0)

    def __getstate__(self) -> tuple:
        return self.chain, self.slope

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _odds(self, words: list[str]) -> np.ndarray:
        """Log-odds of every word by itself; each distinct word is looked up once and remembered."""
        if len(self.known) > _REMEMBERED:
            self.known, self.odds = {}, np.zeros(0)
        new = [w for w in set(words) if w not in self.known]
        if new:
            own = np.array([_features(w) for w in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.odds = np.append(self.odds, _odds_of(self.chain.weights, own))
        return self.odds[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def words(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, its words' probabilities of being toxic."""
        parts = [_WORD.findall(text or "") for text in texts]
        sizes = np.array([len(p) for p in parts])
        first = np.zeros(sizes.sum(), bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        toxic = self.chain.marginals(self._odds([w for p in parts for w in p]), first)
        return np.split(toxic, np.cumsum(sizes)[:-1])

    def score(self, toxic: np.ndarray) -> float:
        """A document's score from its words' probabilities."""
        return float(1 / (1 + np.exp(-self.slope @ _evidence(toxic))))


def _evidence(toxic: np.ndarray) -> np.ndarray:
    expected = toxic.sum()
    return np.array([1.0, np.log1p(expected), min(expected, 1.0)])


def spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Code point ranges of runs of words that are toxic more likely than not."""
    found: list[dict] = []
    last = -2
    for number, word in enumerate(_WORD.finditer(text)):
        if toxic[number] > 0.5:
            if number == last + 1:
                found[-1]["end"] = word.end()
            else:
                found.append({"start": word.start(), "end": word.end()})
            last = number
    return found


def toxic_parts(texts: list[list[str]], labels: list[int]) -> set[str]:
    """Parts of words that stand in far more different surroundings in toxic texts than in harmless ones."""
    seen: tuple[dict[str, set], dict[str, set]] = ({}, {})
    for words, label in zip(texts, labels):
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            seen[label].setdefault(word, set()).add(hash((before, after)))
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for kind, count in zip(seen, counts):
        for word, places in kind.items():
            for part in _parts(word):
                count[part] += len(places)
    totals = [max(1, sum(map(len, kind.values()))) for kind in seen]
    share = totals[1] / sum(totals)
    found = set()
    for part, bad in counts[1].items():
        good = counts[0][part]
        rate = bad / (bad + good)
        evidence = 2 * (bad * np.log(rate / share) + (good * np.log((1 - rate) / (1 - share)) if good else 0))
        if evidence > LEAST_EVIDENCE and bad * totals[0] > LEAST_RATIO * (good + 0.5) * totals[1]:
            found.add(part)
    return found


def _calibrated(evidence: np.ndarray, labels: np.ndarray, share: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression of labels on evidence by Newton's method; rows count by ``share``, and a weak prior holds back."""
    slope = np.zeros(evidence.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-evidence @ slope))
        curve = (evidence * (share * chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(len(slope))
        slope += np.linalg.solve(curve, evidence.T @ (share * (labels - chance)) - 0.1 * slope)
    return slope


def learn(texts: list[str], labels: list[int], weights: tuple[float, float] = (1.0, 1.0)) -> Scorer:
    """A scorer from labelled texts (1: toxic); ``weights`` are how many texts one of each label stands for."""
    words = [[w.lower() for w in _WORD.findall(text)] for text in texts]
    toxic = toxic_parts(words, labels)
    taught = [(own, label) for own, label in zip(words, labels) if own]
    rows = [w for own, _ in taught for w in own]
    number = {w: i for i, w in enumerate(dict.fromkeys(rows))}
    chain = Chain()
    if rows:
        features = np.array([_features(w) for w in number])[[number[w] for w in rows]]
        marked = {w for w in number if not toxic.isdisjoint(_parts(w))}
        truth = np.array([label and w in marked for own, label in taught for w in own], np.int64)
        first = np.concatenate([np.arange(len(own)) == 0 for own, _ in taught])
        chain.learn(features, truth, first)
    scorer = Scorer(chain, np.zeros(3))
    evidence = np.array([_evidence(t) for t in scorer.words(texts)]) if texts else np.zeros((0, 3))
    truth = np.array(labels, float)
    scorer.slope = _calibrated(evidence, truth, np.where(truth == 1, weights[1], weights[0]) / max(weights))
    return scorer


def train(docs: DataFrame, labels: DataFrame) -> Scorer:
    """A scorer from the documents of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks with 0 or 1.

    Of each label, texts are drawn by a hash of their ids, about :data:`SAMPLE_CHARS` characters in
    at most about :data:`SAMPLE_TEXTS` texts, so the sample stays as small for any corpus.  Texts
    beyond :data:`SAMPLE_TEXT` characters are scored but not learned from.  A document with
    several labels is toxic if one of them says so.
    """
    marks = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    sizes = docs.select("doc_id", F.length("text").alias("n")).where(f"n > 0 AND n <= {SAMPLE_TEXT}")
    totals = {r["toxic"]: r for r in sizes.join(marks, F.col("doc_id") == F.col("_id")).groupBy("toxic").agg(
        F.count("*").alias("texts"), F.sum("n").alias("chars")).collect()}
    share = {label: min(1.0, SAMPLE_CHARS / r["chars"], SAMPLE_TEXTS / r["texts"]) for label, r in totals.items()}
    if not share:
        return learn([], [])
    drawn = F.pmod(F.xxhash64("_id", F.lit(11)), F.lit(1 << 20)) < F.when(
        F.col("toxic") == 1, share.get(1, 0) * (1 << 20)).otherwise(share.get(0, 0) * (1 << 20))
    # as many rows as texts are drawn
    rows = docs.where(f"length(text) BETWEEN 1 AND {SAMPLE_TEXT}").join(
        F.broadcast(marks.where(drawn)), F.col("doc_id") == F.col("_id")).select("doc_id", "toxic", "text").collect()
    rows.sort(key=lambda r: (xxhash.xxh3_64_intdigest(str(r["doc_id"])), r["text"]))
    return learn([r["text"] for r in rows], [int(r["toxic"]) for r in rows],
                 (1 / share.get(0, 1), 1 / share.get(1, 1)))


def toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``(doc_id, score, spans)`` for every row of ``docs (doc_id, text)``.

    ``score`` (0 to 1) is how likely the whole text is toxic, and ``spans`` are the code point
    ranges of its toxic words.  A null text, or one without words, gets the score of a text without
    toxic words.  Repeated rows are scored each by itself.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            scores: list[float] = []
            found: list[list[dict]] = []
            for part in _portions(texts):
                for text, toxic in zip(part, known.words(part)):
                    scores.append(known.score(toxic))
                    found.append(spans(text, toxic) if (toxic > 0.5).any() else [])
            yield pa.RecordBatch.from_arrays([ids, pa.array(scores, pa.float64()), pa.array(found, span)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, score double, spans array<struct<start:bigint,end:bigint>>")


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of a few million characters, so that memory does not grow with the batch."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size > 8 * _WORDS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def held_out() -> Column:
    """A fifth of all documents, by a checksum of their ids, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learned from the labels not held out."""
    docs = read_table(spark, folder, "documents")
    scorer = train(docs.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()))
    return toxicity(docs, scorer).select("doc_id", held_out().alias("held_out"), "score",
                                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
