"""Content-chosen sample positions of byte strings, so that equal windows pick equal samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = 24
#: Window starts handled at once, to bound memory for very long texts.
AT_ONCE = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, AT_ONCE + 4096), _powers(_INVERSE, AT_ONCE + 4096)
_LETTERS = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each ``length`` bytes in a row of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _UP[:len(data)], out=sums[1:])
    hashes = (sums[length:] - sums[:-length]) * _DOWN[:len(data) - length + 1]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row, from minima that run to and from block ends."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def samples(data: bytes, window: int, core: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of window starts that pick the same sample: core hash, sample, first and last start.

    Each window of ``window`` bytes picks, among the ``core``-byte strings within it, the one
    with the smallest hash, the first of equals.  The choice depends on the window's bytes alone.
    """
    whole = np.frombuffer(data, np.uint8)
    for first in range(0, len(whole) - window + 1, AT_ONCE):
        part = whole[first:first + AT_ONCE + window - 1]
        hashes = rolling_hashes(part, core)
        places = np.arange(len(hashes), dtype=np.uint64)
        ranked = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places
        picked = (_window_minima(ranked, window - core + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(picked[1:] != picked[:-1]) + 1])
        ends = np.append(starts[1:], len(picked)) - 1
        yield hashes[picked[starts]], picked[starts] + first, starts + first, ends + first
