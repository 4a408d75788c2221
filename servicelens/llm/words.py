"""Word positions and word hashes of many texts at once, computed on their UTF-8 bytes with numpy.

A word is a longest run of characters other than the six ASCII white-space characters.  All functions
take the texts of one Arrow batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Multiplier of the polynomial hash; any odd number is invertible modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def text_slices(texts: list[str | None], limit: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive groups of texts as UTF-8, each of about ``limit`` bytes or one longer text.

    Yields the index of a group's first text with the group; a null text counts as empty.
    """
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if text else b""
        if group and size + len(data) > limit:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield first, group


def joined_bytes(group: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts with a line break after each, and where each text starts; ``lower`` turns A-Z into a-z."""
    data = np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8).copy()
    if lower:
        data[(data >= 65) & (data <= 90)] += 32
    starts = np.zeros(len(group) + 1, dtype=np.int64)
    np.cumsum([len(g) + 1 for g in group], out=starts[1:])
    return data, starts


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    space = np.ones(len(data) + 1, dtype=bool)
    space[1:] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that depends only on the word's bytes."""
    n = len(data)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(n + 1, _BASE_INVERSE, dtype=np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))
