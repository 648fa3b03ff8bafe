"""Bounded pieces of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def text_slices(texts: Sequence[str | None], characters: int = 4_000_000) -> Iterator[slice]:
    """Consecutive slices of about ``characters`` each, at least one text in every one.

    Arrow batches hold a fixed number of rows, whatever their length; working
    through them in slices bounds the memory of what is derived from the texts.
    """
    start, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield slice(start, k + 1)
            start, held = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
