"""Per-chunk results for text that tokenises independently between white space.

Natural text repeats its words, so a tokeniser that never looks across white
space, nor from a letter to the marks after it, needs to see each distinct word
once. :class:`ChunkResults` keeps what it gave for recent chunks, within a
bound, and asks for the missing ones in batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

#: Characters of text whose chunks are held at a time.
GROUP_CHARS = 2_000_000
#: Marks that are looked up apart from the word they close.
CLOSING = ".,;:!?)%&$*#"


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: $TOKENIZER_DIR), read on the driver."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def text_groups(texts: Iterable[str | None], limit: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts (null: empty) in groups of about ``limit`` characters; a longer text stands alone."""
    group: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class Known(dict):
    """Results by chunk; looking up an unknown one gives the chunk itself, noted in ``missed``."""

    def __init__(self):
        self.missed: list[str] = []

    def __missing__(self, chunk: str) -> str:
        self.missed.append(chunk)
        return chunk


class ChunkResults:
    """Results of ``compute`` by chunk, forgotten when chunks of more than ``limit`` characters are held."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 25_000_000):
        self.compute, self.limit = compute, limit
        self.known, self.size = Known(), 0

    def of(self, texts: list[str], empty: object) -> list[list]:
        """For each text, the results of its chunks in order."""
        if self.size > self.limit:
            self.known, self.size = Known(), 0
        known = self.known
        known[""] = empty
        found, waiting = [], []
        for i, text in enumerate(texts):
            before = len(known.missed)
            found.append(list(map(known.__getitem__, text.replace("\n", " ").split(" "))))
            if len(known.missed) > before:
                waiting.append(i)
        if waiting:
            missing = set(known.missed)
            known.missed.clear()
            parts = {}
            for chunk in missing:
                word = chunk.rstrip(CLOSING)
                if word and word != chunk and word[-1].lower().isalpha():  # not İ, whose dot becomes a mark
                    parts[chunk] = word, chunk[len(word) :]
            asked = list({part for pair in parts.values() for part in pair}.union(missing - parts.keys()) - known.keys())
            known.update(zip(asked, self.compute(asked), strict=True))
            known.update({chunk: known[word] + known[marks] for chunk, (word, marks) in parts.items()})
            self.size += sum(map(len, missing)) + sum(map(len, asked))
            for i in waiting:
                found[i] = [known[result] if result.__class__ is str else result for result in found[i]]
        return found
