"""Long texts in parts of bounded size, cut between words."""

from __future__ import annotations

import re
from collections.abc import Iterator

PART_BYTES = 1 << 20


def text_parts(text: bytes, word: re.Pattern[bytes], overlap: int = 0, size: int = PART_BYTES) -> Iterator[tuple[bytes, int]]:
    """Parts of ``text`` of about ``size`` bytes, each led by the last ``overlap`` words before it, and how many these are.

    ``word`` matches a run of word bytes. Only a word longer than ``size`` makes a longer part.
    A text has one part at least.
    """
    at, before = 0, []
    while True:
        inside = word.match(text, at + size)
        end = inside.end() if inside else min(at + size, len(text))
        part = text[at:end]
        yield b" ".join([*before, part]) if before else part, len(before)
        if end == len(text):
            return
        if overlap:
            before = [*before, *word.findall(part)][-overlap:]
        at = end
