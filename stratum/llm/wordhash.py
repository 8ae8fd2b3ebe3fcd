"""64-bit hashes of the words of a text, computed over its UTF-8 bytes at once."""

from __future__ import annotations

import numpy as np

#: Base of the polynomial that hashes a word's bytes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes hashed at a time; a longer text is cut between words.
SEGMENT = 1 << 20

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def byte_codes(is_word) -> np.ndarray:
    """A table from byte to its code within words, with A-Z lower-cased; 0 for bytes that end a word."""
    return np.array([(b + 32 if 65 <= b <= 90 else b) + 1 if is_word(b) else 0 for b in range(256)], np.uint64)


#: Words are runs of anything but ASCII white space.
SPACED = byte_codes(lambda b: b not in b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_codes(lambda b: b >= 128 or chr(b).isalnum())


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    found = _powers[base]
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), 1 << 64))])
        _powers[base] = found
    return found[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None, codes: np.ndarray = SPACED) -> np.ndarray:
    """One hash per word, in order; none for a null text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    parts, start = [], 0
    while start < len(data):
        end = min(start + SEGMENT, len(data))
        while end < len(data) and codes[data[end]]:
            end += 1
        values = codes[data[start:end]]
        inside = np.concatenate([[False], values > 0])
        firsts = np.flatnonzero(inside[1:] & ~inside[:-1])
        if len(firsts):
            sums = np.add.reduceat(values * _power(BASE, len(values)), firsts)
            parts.append(mix(sums * _power(INVERSE, len(values))[firsts]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingles_in_order(words: np.ndarray, n: int = 5) -> np.ndarray:
    """One hash per run of ``n`` words, in order; a shorter text is one run, and no words give none."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i:len(words) - n + 1 + i] * np.uint64(pow(BASE, i + 1, 1 << 64))
    return mix(total)


def shingles(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words."""
    return np.unique(shingles_in_order(words, n))
