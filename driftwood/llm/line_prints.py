"""Hashes and wide SimHash fingerprints of all lines of many texts, computed side by side.

A line is its words in lower case. Two 64-bit hashes identify it. Its fingerprint has a bit for each of many hash
functions on words, set if most words of the line have it set. An edited line keeps most bits, and the share of
bits that differ grows with the angle between the lines' bags of words. Short words, which nearly all lines have
in common, don't count, unless there are few others.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A fingerprint's 64-bit integers.
PRINTS = 4
# Bytes worked on at a time; a longer line is one piece.
PIECE = 1 << 20
# Letters or digits of a short word, and how many longer ones a line needs to do without short ones.
SHORT, ENOUGH = 3, 8

_PRIME = 0x100000001B3
_LANES = np.uint64(0x0101010101010101)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.array([i > 127 or chr(i).isalnum() for i in range(256)])


@dataclass
class Lines:
    """The lines of a piece that have words: the number of their text, their own number in it, hashes, fingerprints."""

    text: np.ndarray
    line: np.ndarray
    hashes: np.ndarray  # two columns
    prints: np.ndarray  # PRINTS columns
    printed: np.ndarray  # whether the line is long enough for a fingerprint


def _mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _many_powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``count`` - 1, modulo 2**64."""
    return _powers(base, 1 << max(21, count.bit_length()))[:count]


def _pieces(texts: list[str | None]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Texts in lower case joined by line breaks, the number of each line's text, and its number there."""
    parts, owners, numbers, size = [], [], [], 0
    for i, text in enumerate(texts):
        rest, line = (text or "").lower().encode("utf-8", "surrogatepass"), 0
        while rest:
            stop = len(rest)
            if stop > PIECE:
                stop = rest.rfind(b"\n", 0, PIECE) + 1 or rest.find(b"\n", PIECE) + 1 or stop
            part, rest = rest[:stop], rest[stop:]
            part = part.removesuffix(b"\n") if rest else part
            count = part.count(b"\n") + 1
            parts.append(part)
            owners += [i] * count
            numbers += range(line, line + count)
            line, size = line + count, size + len(part)
            if size >= PIECE:
                yield b"\n".join(parts), owners, numbers
                parts, owners, numbers, size = [], [], [], 0
    if parts:
        yield b"\n".join(parts), owners, numbers


def read_lines(texts: list[str | None], least_words: int | None) -> Iterator[Lines]:
    """All lines with words; those of ``least_words`` or more have a fingerprint, the others (or all, if None) zeros."""
    for joined, owners, numbers in _pieces(texts):
        data = np.frombuffer(joined + b"\n", np.uint8)
        space = _SPACE[data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, stops = edges[::2], edges[1::2]
        if not len(starts):
            continue
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _many_powers(_PRIME, len(data)))])
        inverse = pow(_PRIME, -1, 1 << 64)
        words = _mix((running[stops] - running[starts]) * _many_powers(inverse, len(data))[starts])
        line = np.cumsum(data == 10)[starts]
        first = np.flatnonzero(np.diff(line, prepend=-1))
        count = np.diff(first, append=len(line))
        place = np.arange(len(words)) - np.repeat(first, count)
        powers = _many_powers(_PRIME, int(count.max()))[place]
        hashes = [_mix(np.add.reduceat(w * powers, first)) for w in (words, _mix(words + np.uint64(1)))]
        printed = count >= least_words if least_words is not None else np.zeros(len(count), bool)
        prints = np.zeros((len(first), PRINTS), np.uint64)
        if printed.any():
            letters = np.cumsum(_LETTER[data])
            longer = letters[stops] - letters[starts] + _LETTER[data[starts]] > SHORT
            counts = np.add.reduceat(longer, first, dtype=np.int64)
            counted = np.repeat(printed, count) & (longer | np.repeat(counts < ENOUGH, count))
            prints[printed] = _prints(words[counted], np.where(counts < ENOUGH, count, counts)[printed])
        own = line[first]
        yield Lines(np.array(owners)[own], np.array(numbers)[own], np.stack(hashes, axis=1), prints, printed)


def _prints(words: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each run of words whose lengths are ``count``, the bits that most of them have set."""
    # Set bits are counted in eight lanes of an integer at once, which hold up to 255 words.
    parts = -(-count // 255)
    part_of = np.repeat(np.arange(len(count)), parts)
    nth = np.arange(len(part_of)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = (np.cumsum(count) - count)[part_of] + 255 * nth
    first = np.cumsum(parts) - parts
    found = np.empty((len(count), PRINTS), np.uint64)
    for i in range(PRINTS):
        bits = _mix(words + np.uint64(i + 2))
        lanes = np.stack([np.add.reduceat((bits >> np.uint64(s)) & _LANES, starts) for s in range(8)], axis=1)
        totals = np.add.reduceat(lanes.view(np.uint8).astype(np.int64), first, axis=0)
        found[:, i] = np.packbits(2 * totals > count[:, None], axis=1).view(np.uint64).ravel()
    return found
