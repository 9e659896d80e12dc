"""Sequence helpers for comparing texts: word hashes and banded alignment."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

from runlake.llm.common import SPACES

_SPACES = re.compile(SPACES)


def split_words(text: str | None) -> list[str]:
    """The words of a text, as ``common.words`` gives them."""
    return [w for w in _SPACES.split(text or "") if w]


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def shingles(items: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` items; of all items together where there are fewer."""
    h = items.astype(np.uint64)
    size = min(size, len(h))
    if not size:
        return h
    total = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - size + k + 1]
    return total ^ (total >> np.uint64(32))


def word_codes(hashes: np.ndarray, kind: type = np.uint16) -> np.ndarray:
    """The upper bits of word hashes: enough to align two texts, where a chance match moves little."""
    bits = np.dtype(kind).itemsize * 8
    return (hashes >> np.uint64(64 - bits)).astype(kind)


def aligned(a: Sequence, b: Sequence, band: int) -> int:
    """How many items an alignment of two sequences matches, places apart by at most ``band``.

    The longest common subsequence. Equal beginnings and ends are matched first; that loses nothing.
    A narrow band is tried first and doubled until it holds every alignment as good as the one
    found, so near copies take little time however long they are.
    """
    first, last = 0, 0
    most = min(len(a), len(b))
    while first < most and a[first] == b[first]:
        first += 1
    while last < most - first and a[-1 - last] == b[-1 - last]:
        last += 1
    a, b = a[first : len(a) - last], b[first : len(b) - last]
    if not a or not b:
        return first + last
    width = 32
    while True:
        width = min(width, band)
        same = _matched(a, b, width)
        if width == band or len(a) + len(b) - 2 * same <= width:
            return first + last + same
        width *= 2


#: Bits that the places of words may take at once, 64 MB.
_PLACES = 1 << 29


def _matched(a: Sequence, b: Sequence, band: int) -> int:
    """The longest common subsequence within a band, a row of its table held as the bits of one integer.

    Only the columns that a block of rows can reach are held, and the places of the words in that block.
    """
    block = max(min(max(band, 256), _PLACES // (2 * band + 1)), 1)
    near = (1 << 2 * band + 1) - 1
    low = high = same = row = 0
    for start in range(0, len(a), block):
        items = a[start : start + block]
        left, right = min(max(start - band, 0), len(b)), min(start + len(items) + band, len(b))
        gone = left - low
        same += gone - (row & ((1 << gone) - 1)).bit_count()
        row = row >> gone | ((1 << right - high) - 1) << (high - left)
        low, high = left, right
        full = (1 << high - low) - 1
        places = dict.fromkeys(items, 0)
        for k, item in enumerate(b[low:high]):
            if item in places:
                places[item] |= 1 << k
        for k, item in enumerate(items, start - low):
            found = places[item]
            if found:
                found &= near << (k - band) if k >= band else near >> (band - k)
                hits = row & found
                row = ((row + hits) | (row - hits)) & full
    return same + high - low - row.bit_count()
