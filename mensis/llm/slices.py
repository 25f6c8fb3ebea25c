"""Bounded portions of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

SLICE_CHARS = 4_000_000


def text_slices(texts: list[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists that end once they hold ``chars`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held
