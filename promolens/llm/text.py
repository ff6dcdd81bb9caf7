"""Words and word shingles of a text, as the per-document helpers inside tasks see them."""

from __future__ import annotations

# Bytes that part words once a text is lower-cased: everything ASCII but letters and digits.
_PARTS = bytes(b for b in range(128) if not chr(b).isalnum())
_BLANK = bytes.maketrans(_PARTS, b" " * len(_PARTS))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; none for a null or empty text."""
    return (text or "").lower().encode("utf-8", "replace").translate(_BLANK).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, with A-Z lower-cased and nothing else changed."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(words: list[bytes], length: int) -> list[bytes]:
    """Every run of ``length`` words joined by single spaces, repeats included.

    Fewer words give no shingle.  All of them are slices of one joined text, which costs far
    less than joining each run anew.
    """
    if len(words) < length:
        return []
    joined = b" ".join(words)
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = starts[length:] + [at]
    return [joined[a:b - 1] for a, b in zip(starts, ends)]
