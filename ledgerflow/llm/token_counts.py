"""Token counts for BPE vocabularies with word ends, by merging many words at once.

Counting needs no token ids in text order, only how many symbols of each word
survive the merges. A batch of distinct words is held as one flat array of
symbols with word boundaries. In each round every word merges all its copies
of its own lowest-ranked pair; words without a mergeable pair leave the batch.
This equals merging one pair at a time because a symbol is made by merges that
rank before every merge which uses it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .chunks import ChunkResults, text_groups

_UNMERGEABLE = np.int64(1) << 60


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordCounter:
    """Counts tokens of white-space-free chunks under a tokenizer file's rules."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.normalize = Tokenizer.from_str(tokenizer_json.decode()).normalizer.normalize_str
        self.find = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet], np.int64)
        self.last = np.array([vocab[c + end] for c in alphabet], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _pair_ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Rank of each symbol with the next one."""
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _UNMERGEABLE)

    def merged_lengths(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols that each non-empty word ends with."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[data[ends - 1]]
        result = lengths.copy()
        word = np.repeat(np.arange(len(words)), lengths)
        kept = lengths[word] > 1
        symbols, word = symbols[kept], word[kept]
        while len(word):
            ranks = np.append(self._pair_ranks(symbols), _UNMERGEABLE)
            ranks[np.append(word[1:] != word[:-1], True)] = _UNMERGEABLE
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            chosen = (ranks == np.repeat(lowest, sizes)) & (ranks != _UNMERGEABLE)
            # In a run such as "aaa" the chosen pairs overlap: from the left, every other one merges.
            index = np.arange(len(chosen))
            first = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), index, 0))
            chosen &= (index - first) % 2 == 0
            symbols = symbols.copy()
            symbols[chosen] = self.made[ranks[chosen]]
            kept = ~np.append(False, chosen[:-1])
            # A word without a mergeable pair is done.
            result[word[starts]] = np.add.reduceat(kept.astype(np.int64), starts)
            kept &= np.repeat(lowest != _UNMERGEABLE, sizes)
            symbols, word = symbols[kept], word[kept]
        return result

    def count(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each chunk. The strings of added tokens count one each."""
        words: list[bytes] = []
        owner: list[int] = []
        totals = np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            parts = [chunk]
            if self.special and "<" in chunk:
                parts = self.special.split(chunk)
                totals[i] = len(parts) - 1
            for part in parts:
                found = self.find(part.lower() if part.isascii() else self.normalize(part))
                words += [w.encode() for w in found]
                owner += [i] * len(found)
        if words:
            np.add.at(totals, np.array(owner), self.merged_lengths(words))
        return totals


def count_column(spark: SparkSession, text: Column | str, tokenizer_json: bytes) -> Column:
    """Number of tokens of every whole text, as the tokenizer file defines them.

    Null and empty texts count 0. No begin or end tokens are added and nothing
    is truncated.
    """
    shared = spark.sparkContext.broadcast({"file": tokenizer_json})

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value
        if "counts" not in kept:
            counter = WordCounter(kept["file"])
            kept["counts"] = ChunkResults(lambda chunks: counter.count(chunks).tolist())
        for texts in batches:
            yield pd.Series([sum(c) for group in text_groups(texts) for c in kept["counts"].of(group, 0)], dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)
