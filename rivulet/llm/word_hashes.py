"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; the letters A to Z count as lower case.
Texts are read in pieces of at most ``PIECE`` bytes cut at white space, so
memory does not grow with the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, kind: str = "up") -> np.ndarray:
    """The first ``n`` powers of the hash base (``down``: of its inverse)."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, PIECE), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes; a null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"") if texts.null_count else texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def word_spans(raw: np.ndarray, firsts: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``raw``; ``firsts`` are the places
    where a text begins, which a word never crosses."""
    inside = ~spaces[raw]
    before = np.empty(len(raw) + 1, bool)
    before[0], before[1:] = False, inside
    before[firsts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(raw), bool)
    after[-1:], after[:-1] = False, inside[1:]
    inner = firsts[(firsts > 0) & (firsts < len(raw))]
    after[inner - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever the span lies."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(len(raw)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(raw) + 1, "down")[starts])


def pieces(offsets: np.ndarray, data: np.ndarray, spaces: np.ndarray = SPACES) -> Iterator[tuple[int, int, np.ndarray, bool]]:
    """``(first text, text after the last, bytes, whole)``: several whole
    texts, or a part of one long text that ends at white space; ``whole`` is
    false while more parts of that text follow."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE, "right")) - 1)
        at, end = int(offsets[i]), int(offsets[j])
        while end - at > PIECE:
            cut = at + PIECE
            while cut < end:
                found = np.flatnonzero(spaces[data[cut:cut + PIECE]])
                if len(found):
                    cut += int(found[0]) + 1
                    break
                cut += PIECE
            cut = min(cut, end)
            if cut == end:
                break
            yield i, j, data[at:cut], False
            at = cut
        yield i, j, data[at:end], True
        i = j


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, bounds, hashes)``: text ``first + k`` has the word
    hashes ``hashes[bounds[k]:bounds[k + 1]]``."""
    offsets, data = text_buffer(texts)
    held: list[np.ndarray] = []
    for i, j, raw, whole in pieces(offsets, data):
        raw = ASCII_LOWER[raw]
        firsts = offsets[i:j] - offsets[i] if j > i + 1 else np.zeros(1, np.int64)
        starts, ends = word_spans(raw, firsts)
        held.append(span_hashes(raw, starts, ends))
        if whole:
            words = held[0] if len(held) == 1 else np.concatenate(held)
            held = []
            bounds = np.searchsorted(starts, firsts) if j > i + 1 else [0]
            yield i, np.append(bounds, len(words)), words


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; with fewer words
    the whole sequence is the only one, without words there is none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    runs = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        runs = runs * _BASE + words[k:len(words) - size + 1 + k]
    return np.unique(mix(runs))
