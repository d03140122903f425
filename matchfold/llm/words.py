"""Splitting texts of any length into words with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of text whose words are held at once.
PART_BYTES = 4 << 20


def word_lists(plain: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, in lists of at most about ``PART_BYTES`` bytes; empty lists are left out."""
    at = 0
    while at < len(plain):
        end = at + PART_BYTES
        while end < len(plain) and plain[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        if words := plain[at:end].split():
            yield words
        at = end
