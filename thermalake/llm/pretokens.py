"""Split texts into the pre-tokens of byte-level BPE vocabularies, a whole batch at a time.

The rule is the published split pattern of these vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Stated by boundaries: a run of one class (letters, numbers, other signs) is a piece and takes one space
before it; of white space before a further piece the last character stands apart from the rest; an
apostrophe that starts a piece forms a contraction with the letters listed.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

OTHER, LETTER, NUMBER, SPACE, UNASSIGNED = range(5)
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point, from the general categories of Unicode.

    Code points that this Python's Unicode version leaves unassigned may be letters in a newer one, so they
    have a class of their own and their texts are left to the tokenizer library.
    """
    kinds = {"L": LETTER, "N": NUMBER}
    names = (unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1))
    table = np.fromiter((UNASSIGNED if k == "Cn" else kinds.get(k[0], OTHER) for k in names), np.uint8)
    table[_WHITE] = SPACE
    return table


def pretoken_starts(points: np.ndarray, kind: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Offsets at which a pre-token starts in texts laid end to end as code points.

    ``kind`` holds the class of each code point and ``text_starts`` the offsets of the texts; no piece spans
    two texts.
    """
    n = len(points)
    first = np.zeros(n + 1, dtype=bool)
    first[text_starts] = True
    first[n] = True
    starts = first[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    white = kind == SPACE
    # The last white-space character before another piece stands apart, and a plain space joins that piece.
    last_white = white.copy()
    last_white[:-1] &= ~white[1:]
    last_white &= ~first[1:]
    at = np.flatnonzero(last_white)
    starts[at] = True
    joined = at[points[at] == 0x20] + 1
    starts[joined] = False
    # Contractions: the apostrophe must itself start a piece.
    quote = np.flatnonzero(points == 0x27)
    quote = quote[starts[quote]]
    if len(quote):
        ends_at = np.flatnonzero(first)
        room = ends_at[np.searchsorted(ends_at, quote, side="right")] - quote
        one = points[np.minimum(quote + 1, n - 1)]
        two = points[np.minimum(quote + 2, n - 1)]
        short = (room > 1) & np.isin(one, [ord(c) for c in "stmd"])
        long = (room > 2) & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        for found, length in ((quote[short], 2), (quote[long], 3)):
            starts[found + 1] = False
            after = found + length
            starts[after[after < n]] = True
    return np.flatnonzero(starts)
