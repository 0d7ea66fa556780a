"""Texts as flat numpy arrays of code points."""

from __future__ import annotations

import numpy as np


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each text followed by a line break, and where each text starts.

    The array begins and ends with one more line break, so every character has two neighbours.
    """
    joined = "\n" + "\n".join(t or "" for t in texts) + "\n\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    return codes, 1 + np.cumsum(sizes) - sizes


def lower(text: str | None) -> str:
    """Lower case that keeps the number of characters."""
    low = (text or "").lower()
    return low if len(low) == len(text or "") else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (what white space separates, in lower case), and each text's number of words."""
    words = [lower(t).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    joined = " ".join([w for some in words for w in some])
    if not joined:
        return np.zeros(0, np.uint64), counts
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = np.append(0, np.flatnonzero(codes == 32) + 1)
    sizes = np.diff(np.append(first, len(codes) + 1))
    place = np.arange(len(codes) + 1) - np.repeat(first, sizes)
    return mix(np.add.reduceat(mix(codes | (place[:-1].astype(np.uint64) << np.uint64(32))), first)), counts
