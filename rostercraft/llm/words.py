"""Split text into the words that byte-level BPE encodes one by one."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import regex

#: The split pattern of the byte-level tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The same for Python's faster ``re``, which has no ``\p``.  It differs in the characters
#: of ``special_characters`` alone.
PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


@cache
def exact_pattern() -> regex.Pattern[str]:
    """The split pattern with white space as Unicode defines it."""
    space = r"\p{White_Space}"
    return regex.compile(PATTERN.replace(r"[^\s", f"[^{space}").replace(r"\s", space).replace(r"\S", rf"[^{space}]"))


@cache
def special_characters() -> re.Pattern[str]:
    """Finds numbers that are not digits, and separators that only Python takes for space.

    Characters above U+FFFF all count, since a set of single ones is slow to search for.
    """
    numbers = [c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c) in ("Nl", "No")]
    return re.compile(f"[\x1c-\x1f{''.join(numbers)}\U00010000-\U0010ffff]")


def split_words(text: str) -> list[str]:
    """All words of a text in order; together they are the text."""
    return (exact_pattern() if special_characters().search(text) else PLAIN).findall(text)
