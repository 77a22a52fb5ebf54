"""Fast exact encoding with a tokenizer that never joins text across white space."""

from __future__ import annotations

import functools
import json

import numpy as np
from tokenizers import Tokenizer


class _Numbers(dict):
    """Numbers runs of text in the order in which they are first asked for; ``new`` are those not encoded yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, run: bytes) -> int:
        self.new.append(run)
        self[run] = number = len(self)
        return number


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, one for each Python worker, so that tasks share what it remembers."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts with a BPE tokenizer file that drops white space.

    The ids of a run of other characters do not depend on its neighbours, so each distinct run
    is encoded once and remembered.  Texts with one of the file's special tokens are encoded as
    a whole; those tokens mark the borders when many new runs are encoded at once.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        steps = settings["pre_tokenizer"]["pretokenizers"]
        self.specials = {t["content"]: t["id"] for t in settings["added_tokens"] if t["special"]}
        if not self.specials or not any(s["type"] == "Split" and s["behavior"] == "Removed" for s in steps):
            raise ValueError(f"{path} has no special token or keeps white space")
        self.border, self.border_id = next(iter(self.specials.items()))
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.number = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text, without special tokens added; none for null and empty texts."""
        if len(self.number) > self.remembered:
            self._forget()
        split = [None if text and "<|" in text and any(s in text for s in self.specials) else _runs(text or "")
                 for text in texts]
        numbers = [None if runs is None else np.fromiter(map(self.number.__getitem__, runs), np.int64, len(runs)) for runs in split]
        self._learn()
        return [self._whole(text) if own is None else self._joined(own) for text, own in zip(texts, numbers)]

    def _learn(self) -> None:
        """Encode the runs that were numbered since the last time."""
        new, self.number.new = self.number.new, []
        parts, counts = [self.ids], []
        for at in range(0, len(new), 5000):
            some = new[at:at + 5000]
            ids = self._whole(self.border.join(run.decode() for run in some))
            borders = np.append(np.flatnonzero(ids == self.border_id), len(ids))
            parts.append(ids[ids != self.border_id])
            counts.append(np.diff(borders, prepend=-1) - 1)
        if new:
            self.ids = np.concatenate(parts)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _joined(self, number: np.ndarray) -> np.ndarray:
        if not len(number):
            return np.zeros(0, np.uint32)
        first = self.starts[number]
        counts = self.starts[number + 1] - first
        ends = np.cumsum(counts)
        return self.ids[np.arange(ends[-1]) + np.repeat(first - ends + counts, counts)]


def _runs(text: str) -> list[bytes]:
    """The text's runs between ASCII white space; other white space stays inside a run.

    A text of ASCII alone is put in lower case, as the tokenizer would do, to remember fewer runs.
    """
    raw = text.encode("utf-8", "replace")
    return (raw.lower() if text.isascii() else raw).split()
