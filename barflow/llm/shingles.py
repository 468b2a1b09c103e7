"""Hashes of words and of word runs for whole batches of texts, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WORDS = 5
#: Bytes of text hashed together; they bound the memory of a task. A longer text is hashed alone.
PART_BYTES = 1_900_000
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64, for texts of up to 2**bits bytes."""
    def up(x: int) -> np.ndarray:
        steps = np.full(1 << bits, x, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return up(BASE), up(pow(BASE, -1, 1 << 64))


def parts(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as bytes, in runs of about PART_BYTES, each with the number of its first text."""
    first, size, run = 0, 0, []
    for k, text in enumerate(texts):
        run.append((text or "").encode())
        size += len(run[-1])
        if size >= PART_BYTES:
            yield first, run
            first, size, run = k + 1, 0, []
    if run:
        yield first, run


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one run of bytes, each after a line break, and where words start and end and whose they are."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    firsts = np.cumsum([1] + [len(x) + 1 for x in texts])
    return data, starts, ends, np.searchsorted(firsts, starts, "right") - 1


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, the same wherever it stands."""
    up, down = powers(max(16, int(len(data)).bit_length()))
    sums = np.cumsum((data + np.uint64(1)) * up[:len(data)], dtype=np.uint64)
    return mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])


def word_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of five words, and whose it is; a text of fewer words has one run, of all it has."""
    n = len(words)
    runs = np.zeros(n, np.uint64)
    for k in range(min(WORDS, n)):
        same = owner[k:] == owner[:n - k]
        runs[:n - k] += np.where(same, words[k:] * np.uint64(2 * k + 3) + np.uint64(k + 1), np.uint64(0))
    whole = np.zeros(n, bool)
    whole[:max(n - WORDS + 1, 0)] = owner[WORDS - 1:] == owner[:max(n - WORDS + 1, 0)]
    whole |= np.r_[True, owner[1:] != owner[:-1]][:n]
    return mixed(runs[whole]), owner[whole]


def weighted_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different runs of five words, sorted by hash, how often each occurs, and where a text's begin.

    A text of fewer words has one run, of all it has; one without words has none.
    """
    data, starts, ends, owner = word_spans(texts)
    runs, owner = word_runs(hashed_spans(data, starts, ends), owner)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])][:len(runs)])
    times = np.diff(np.r_[new, len(runs)])
    return runs[new], times, np.searchsorted(owner[new], np.arange(len(texts) + 1))
