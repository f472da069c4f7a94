"""Words of a text as lower-case bytes, cut at ASCII marks and white space."""

from __future__ import annotations

#: Letters, digits and everything beyond ASCII stay, A-Z in lower case; other bytes separate words.
_KEPT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for null."""
    return text.translate(_KEPT).split() if text else []
