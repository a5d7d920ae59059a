"""Splitting text into the pieces of a byte-level BPE vocabulary, without regular expressions.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

Every code point becomes a symbol: its class, with one to three characters of look-ahead folded in.
A small automaton reads the symbols, and a piece begins wherever its state says so. A symbol is a
function from states to states, and composing such functions is associative, so the states at all
positions come from a prefix scan over arrays instead of a loop over characters. The functions that
can arise are few; each has a number, and composing two is one table lookup.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

# Symbols. WHITE goes on to more white space or the end of the text; LAST and LEAD are the last white
# space before something else, LEAD being U+0020, which joins what follows. SHORT and LONG are
# apostrophes that can open 's 't 'm 'd and 're 've 'll. BREAK stands between two texts.
LETTER, NUMBER, OTHER, WHITE, LAST, LEAD, SHORT, LONG, BREAK = range(9)

# States after a symbol: inside a piece of one class, after a joining space, after a finished piece,
# or with one or two letters of a contraction still to come.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, JOINING, CLOSED, ONE_MORE, TWO_MORE = range(8)

# Letters and digits that Unicode 16 added after the version of Python's own tables.
ADDED_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0),
)
ADDED_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
)
# Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)


@functools.cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    for ranges, kind in ((ADDED_LETTERS, LETTER), (ADDED_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[list(WHITE_SPACE)] = WHITE
    return table


def _next_state(state: int, symbol: int) -> int:
    if symbol == LETTER:
        return {TWO_MORE: ONE_MORE, ONE_MORE: CLOSED}.get(state, IN_LETTERS)
    if symbol in (SHORT, LONG) and state not in (IN_OTHER, JOINING):
        return ONE_MORE if symbol == SHORT else TWO_MORE
    return {NUMBER: IN_NUMBERS, WHITE: IN_WHITE, LEAD: JOINING, LAST: CLOSED, BREAK: CLOSED}.get(symbol, IN_OTHER)


def _begins(state: int, symbol: int) -> bool:
    """Whether a piece begins at a symbol that is read in this state."""
    goes_on = {
        LETTER: (IN_LETTERS, JOINING, ONE_MORE, TWO_MORE),
        NUMBER: (IN_NUMBERS, JOINING),
        WHITE: (IN_WHITE,),
        LAST: (),
        LEAD: (),
        BREAK: (),
    }
    return state not in goes_on.get(symbol, (IN_OTHER, JOINING))


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The numbered functions: of each symbol, after one another, applied to a state; and where pieces begin."""
    known = [tuple(_next_state(s, symbol) for s in range(8)) for symbol in range(9)]
    number = {f: i for i, f in enumerate(dict.fromkeys(known))}
    of_symbol = np.array([number[f] for f in known], np.uint8)
    functions = list(number)
    steps = list(number)
    for f in functions:  # grows until nothing new arises
        for g in steps:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
    then = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    begins = np.array([[_begins(s, symbol) for symbol in range(9)] for s in range(8)])
    return of_symbol, then, np.array(functions, np.uint8), begins


def _scan(steps: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The composition of all functions up to and with each position."""
    n = len(steps)
    if n <= 64:
        out = steps.copy()
        for i in range(1, n):
            out[i] = then[out[i - 1], steps[i]]
        return out
    rows = int(n**0.5) // 4 + 8
    columns = -(-n // rows)
    grid = np.zeros(rows * columns, np.uint8)
    grid[:n] = steps
    grid = np.ascontiguousarray(grid.reshape(columns, rows).T)  # a column is a stretch of the text
    for i in range(1, rows):
        grid[i] = then[grid[i - 1], grid[i]]
    before = _scan(grid[-1], then)[:-1]
    grid[:, 1:] = then[before, grid[:, 1:]]
    return np.ascontiguousarray(grid.T).reshape(-1)[:n]


def _symbols(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    symbols = _classes()[points]
    symbols[breaks] = BREAK
    following = np.append(symbols[1:], BREAK)
    last = (symbols == WHITE) & (following != WHITE) & (following != BREAK)
    symbols[last] = np.where(points[last] == 0x20, LEAD, LAST)
    quotes = np.flatnonzero((points == ord("'")) & (following == LETTER))
    if len(quotes):
        first = points[quotes + 1]
        symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
        second = points[np.minimum(quotes + 2, len(points) - 1)]
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        symbols[quotes[np.logical_or.reduce([(first == a) & (second == b) for a, b in pairs])]] = LONG
    return symbols


def split_texts(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The pieces of all texts in order, as UTF-8, and for each text the number of pieces up to its end."""
    if not texts:
        return [], np.zeros(0, np.int64)
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = _symbols(points, breaks)
    of_symbol, then, functions, begins = _tables()
    after = functions[_scan(of_symbol[symbols], then), CLOSED]
    before = np.concatenate(([CLOSED], after[:-1]))
    starts = np.flatnonzero(begins[before, symbols])
    ends = np.append(starts[1:], len(points))
    kept = symbols[starts] != BREAK
    widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    offsets = np.concatenate(([0], np.cumsum(widths)))
    encoded = joined.encode("utf-8", "surrogatepass")
    pieces = [encoded[a:b] for a, b in zip(offsets[starts[kept]].tolist(), offsets[ends[kept]].tolist())]
    return pieces, np.searchsorted(starts[kept], breaks)
