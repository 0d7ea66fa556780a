"""Lossless compression of token ids by mixed predictions and range coding.

A frame of ids is cut into many blocks of equal length.  Every block starts with an
empty model, has a checksum and can be decoded alone, so numpy codes one id of every
block at a time.  Three predictions are mixed for each id: how often ids occur in the
frame (order 0), the id that last followed the previous one (order 1), and the one that
last followed the previous two (order 2).  How much weight the last two get depends on
how often such predictions came true in the block so far.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Ids in a block at least, and blocks that are coded side by side at most.
BLOCK_IDS, LANES = 1024, 2048
FRAME_IDS = BLOCK_IDS * LANES
LARGEST_ID = (1 << 29) - 1
# Weights are multiples of 2 ** -WEIGHT_BITS, frequencies of 2 ** -COUNT_BITS.
WEIGHT_BITS, COUNT_BITS = 12, 18
ONE = 1 << WEIGHT_BITS
# A block remembers what followed in so many contexts of each order.
SLOT_BITS = 8
# Weight of a prediction that came true 0, 1, 2 or more times in a row, before the block has learned better.
FIRST_RATES = [400, 1200, 2400, 3400]
WORD, SPAN, COUNT = np.uint64(32), np.uint64(WEIGHT_BITS + COUNT_BITS), np.uint64(COUNT_BITS)
LOW_WORD = np.uint64(0xFFFFFFFF)
# Magic number, ids, ids of a block, distinct ids, bytes of the frequency table, 32-bit words of all blocks.
HEADER = struct.Struct("<4sIIIII")
MAGIC = b"IDS1"


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole numbers in proportion to ``counts``, at least 1 each, that add up to 2 ** COUNT_BITS."""
    total = 1 << COUNT_BITS
    share = 1 + counts * (total - len(counts)) // counts.sum()
    share[counts.argmax()] += total - share.sum()
    return share


class Mixer:
    """The predictions of all blocks for their next id, and how they learn from it.

    Arrays hold order 1 of all blocks, then order 2 of all blocks.
    """

    def __init__(self, lanes: int):
        self.table = np.zeros(2 * lanes << SLOT_BITS, np.int32)  # predicted id * 4 + how often in a row it came true
        self.rates = np.tile(np.array(FIRST_RATES, np.int32), 2 * lanes)
        self.table_base, self.rate_base = np.arange(2 * lanes) << SLOT_BITS, np.arange(0, 8 * lanes, 4)
        self.before = self.further = np.zeros(lanes, np.uint32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of order 1 and 2, and where the spans of order 2 and order 1 end."""
        slots = np.concatenate([self.before, self.before * np.uint32(3) + self.further])
        self.at = (slots >> np.uint32(32 - SLOT_BITS)) + self.table_base
        known = self.table.take(self.at, mode="clip")
        self.often = known & 3
        self.rate_at = self.often + self.rate_base
        self.rate = self.rates.take(self.rate_at, mode="clip")
        guess, (first, second) = (known >> 2).reshape(2, -1), self.rate.reshape(2, -1)
        both = (((ONE - second) * first) >> WEIGHT_BITS) + second + 1
        return guess, second + (both - second) * (guess[0] == guess[1]), both

    def learn(self, ids: np.ndarray, true: np.ndarray) -> None:
        """``true`` tells which of the predictions were ``ids``."""
        true = true.ravel().astype(np.int32)
        # Rates stay between 32 and 4000, so every id keeps a share.
        self.rates[self.rate_at] = self.rate + ((true * 3968 - self.rate + 32) >> 4)
        self.table[self.at] = np.tile(ids << 2, 2) + (self.often + (self.often < 3)) * true
        self.before, self.further = ids.astype(np.uint32) * np.uint32(0x9E3779B1), self.before


def narrow(low: np.ndarray, span: np.ndarray, true: np.ndarray, end2: np.ndarray, end1: np.ndarray,
           start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Narrow every block's range, whose span is already divided, to the part that stands for its id.

    Returns the blocks whose range has become so small that its upper word is settled.
    """
    rest = (ONE - end1).astype(np.uint64)
    first, wide = (end1.astype(np.uint64) << COUNT) + rest * start, rest * width
    hit = np.flatnonzero(true[0] | true[1])
    second, end2, end1 = true[1][hit], end2[hit], end1[hit]
    first[hit] = np.where(second, 0, end2).astype(np.uint64) << COUNT
    wide[hit] = np.where(second, end2, end1 - end2).astype(np.uint64) << COUNT
    low += first * span
    span *= wide
    full = np.flatnonzero(span <= LOW_WORD)
    bottom, left = low[full], span[full]
    # A range across two upper words is cut at the border between them.
    span[full] = np.where((bottom ^ (bottom + left)) > LOW_WORD, ~bottom + np.uint64(1) & LOW_WORD, left) << WORD
    return full


def encode_frame(ids: np.ndarray) -> bytes:
    """One frame of at most FRAME_IDS ids from 0 to LARGEST_ID."""
    if not len(ids):
        return HEADER.pack(MAGIC, 0, 0, 0, 0, 0)
    ids = np.asarray(ids, np.int32)
    names, number, counts = np.unique(ids, return_inverse=True, return_counts=True) if ids.max() > 1 << 22 else _numbered(ids)
    share = frequencies(counts)
    length = min(len(ids), BLOCK_IDS)
    lanes = -(-len(ids) // length)
    blocks, number = (np.pad(a, (0, lanes * length - len(ids)), mode="edge").reshape(lanes, length) for a in (ids, number))
    width, start = share.astype(np.uint64)[number.T], (np.cumsum(share) - share).astype(np.uint64)[number.T]

    mixer = Mixer(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, used = np.zeros((lanes, length + 1), np.uint32), np.zeros(lanes, np.int64)
    for t, now in enumerate(blocks.T.copy()):
        guess, end2, end1 = mixer.predict()
        true = guess == now
        mixer.learn(now, true)
        span >>= SPAN
        full = narrow(low, span, true, end2, end1, start[t], width[t])
        words[full, used[full]] = low[full] >> WORD
        used[full] += 1
        low[full] <<= WORD
    words[np.arange(lanes), used] = (low + LOW_WORD) >> WORD
    used += 1
    table = zlib.compress(np.stack([np.diff(names, prepend=0), share]).astype("<u4").tobytes(), 1)
    sums = np.array([zlib.crc32(block) for block in blocks.astype("<u4")], "<u4")
    return b"".join([HEADER.pack(MAGIC, len(ids), length, len(names), len(table), used.sum()), table, used.astype("<u4").tobytes(),
                     sums.tobytes(), words[np.arange(length + 1) < used[:, None]].astype("<u4").tobytes()])


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, the number of each id among them, and their counts, as np.unique gives them."""
    counts = np.bincount(ids)
    names = np.flatnonzero(counts)
    numbers = np.zeros(len(counts), np.int64)
    numbers[names] = np.arange(len(names))
    return names, numbers[ids], counts[names]


def read_frame(source) -> np.ndarray | None:
    """The ids of the next frame of a binary file, or None at its end.  A damaged block raises ValueError."""
    head = source.read(HEADER.size)
    if not head:
        return None
    magic, count, length, distinct, table_bytes, total = HEADER.unpack(head)
    if magic != MAGIC:
        raise ValueError("this is no frame of token ids")
    if not count:
        return np.zeros(0, np.int32)
    lanes = -(-count // length)
    steps, share = np.frombuffer(zlib.decompress(source.read(table_bytes)), "<u4").reshape(2, distinct)
    names = np.cumsum(steps).astype(np.int32)
    width, start = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    number_at = np.repeat(np.arange(distinct), share)
    used, sums = np.frombuffer(source.read(8 * lanes), "<u4").reshape(2, lanes)
    words = np.append(np.frombuffer(source.read(4 * total), "<u4"), np.zeros(2, np.uint32)).astype(np.uint64)
    at = np.cumsum(used, dtype=np.int64) - used

    mixer, ends = Mixer(lanes), at + used
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    code = (words[at] << WORD) | np.where(used > 1, words[at + 1], 0)
    at += 2
    blocks = np.zeros((length, lanes), np.int32)
    for t in range(length):
        guess, end2, end1 = mixer.predict()
        span >>= SPAN
        place = ((code - low) // span).astype(np.int64)
        other = np.maximum(0, place - (end1.astype(np.int64) << COUNT_BITS)) / (ONE - end1)
        number = number_at.take(other.astype(np.int64), mode="clip")
        place >>= COUNT_BITS
        now = names[number]
        hit = np.flatnonzero(place < end1)
        now[hit] = np.where(place[hit] < end2[hit], guess[1, hit], guess[0, hit])
        true = guess == now
        mixer.learn(now, true)
        full = narrow(low, span, true, end2, end1, start[number], width[number])
        low[full] <<= WORD
        code[full] = (code[full] << WORD) | np.where(at[full] < ends[full], words.take(at[full], mode="clip"), 0)
        at[full] += 1
        blocks[t] = now
    blocks = blocks.T.copy()
    if any(zlib.crc32(block) != s for block, s in zip(blocks.astype("<u4"), sums.tolist(), strict=True)):
        raise ValueError("a block of token ids is damaged")
    return blocks.ravel()[:count]
