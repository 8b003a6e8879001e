"""Cutting texts where byte-level tokenizers cut them anyway.

Their split patterns never join a character that is not white space to white space
after it, and look no further ahead than to the end of a run of white space. A text cut
before a blank that follows such a character therefore has the same tokens in pieces as
in one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Characters that some library or Unicode version may take for white space.
_MAYBE_BLANK = r"\s\x1c-\x1f\x85\xa0\u180e\u200b-\u200f\u2060\ufeff"
_CUT = re.compile(rf"[^{_MAYBE_BLANK}](?=[ \n])")
_UNSAFE_BLANK = re.compile(rf"[{_MAYBE_BLANK}] ")


def long_pieces(text: str, size: int) -> Iterator[str]:
    """The text in pieces of at least ``size`` characters, cut at the first safe place
    after each; one piece where there is none."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size - 1)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def word_pieces(text: str) -> list[str]:
    """The text cut at every safe blank. Each piece but the first begins with its blank."""
    first, *rest = text.split(" ")
    if _UNSAFE_BLANK.search(text) or text.startswith(" "):
        pieces, start = [], 0
        for cut in _CUT.finditer(text):
            pieces.append(text[start:cut.end()])
            start = cut.end()
        pieces.append(text[start:])
        return pieces
    return [first, *[" " + word for word in rest]]
