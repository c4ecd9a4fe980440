"""Byte-level BPE as a finite-state transducer, and its inverse.

An encoder reads bytes left to right. After each byte exactly one token
sequence encodes what was read, and a later byte can only change it back to a
boundary from which some vocabulary token is still growing. A state of the
transducer is therefore the set of growing tokens with the tokens pending
before each of them; what all of them share is final and is emitted. The
lookahead is bounded by the longest token, and memory by the states, which are
made only when a text first leads to them.

Two neighbouring tokens may stand side by side if and only if merging their
joined bytes gives the two back, so a state needs no more than the last token
to judge the next one.

Before it is made deterministic, the machine has a state for each last token,
and an arc for each token that may follow. One path reads any given bytes.
Short strings are mostly new words, for which new states would cost more than
they save: they take this path directly, and long ones the deterministic form.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Split pattern that belongs to the rank files of this vocabulary family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space with the word after it. No match of the split pattern
#: goes from a word into the white space behind it. Python counts U+001C to
#: U+001F as white space; the pattern does not.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

#: Marks that end a word in every place; an apostrophe may begin a piece with letters.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the lines of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


#: Longest string, in bytes, that is read token by token.
_SHORT = 64


class Transducer:
    """Encodes byte strings by merge ranks; states are built on first use.

    Tables are keyed by integers that pack (trie node, byte), (left token,
    right token) or (state, byte).
    """

    #: The root of the trie of tokens, and what stands for "no token before".
    ROOT, START = 0, 1 << 30

    def __init__(self, ranks: dict[bytes, int], max_states: int = 300_000):
        self.ranks, self.max_states = ranks, max_states
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.child: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        self.grows: set[int] = {self.ROOT}
        for token, rank in ranks.items():
            node = self.ROOT
            for byte in token:
                self.grows.add(node)
                following = self.child.get(node << 8 | byte)
                if following is None:
                    following = self.child[node << 8 | byte] = len(self.token_at)
                    self.token_at.append(None)
                node = following
            self.token_at[node] = rank
        #: Length of the longest token that begins with these four bytes.
        self._longest: dict[bytes, int] = {}
        for token in ranks:
            if len(token) > 3:
                self._longest[token[:4]] = max(len(token), self._longest.get(token[:4], 0))
        self._pairs: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._restart((self.START, ((self.ROOT, ()),)))

    def _restart(self, state: tuple) -> int:
        """Forget all states but this one and the first."""
        #: A state: the last emitted token, and (trie node, pending tokens) of each growing token.
        self._states = [(self.START, ((self.ROOT, ()),))]
        self._numbers = {self._states[0]: 0}
        self._next: dict[int, tuple[int, tuple[int, ...]]] = {}
        return self._number(state)

    def _number(self, state: tuple) -> int:
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
        return number

    def _merged(self, data: bytes, until: int = 1) -> list[int]:
        """Merge by rank, one pair at a time, to this many parts: the definition, for short strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one, or a single byte twice.

        None unless both, and all that they are made of, rank before it.
        """
        if token not in self._halves:
            halves = self._merged(self.spelling[token], 2)
            if halves != [token]:
                made = len(halves) == 2 and max(halves) < token and all(map(self._split, halves))
                self._halves[token] = tuple(halves) if made else None
            else:
                self._halves[token] = token, token
        return self._halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge reaches over the border of two tokens.

        Their merges are taken back, latest first. At each point the parts at
        the border must not form a token that would have been merged earlier.
        """
        ranks, spelling = self.ranks, self.spelling
        latest = 1 << 60
        while True:
            if ranks.get(spelling[left] + spelling[right], latest) < latest:
                return False
            inner_left, inner_right = self._split(left)[1], self._split(right)[0]
            if inner_left == left and inner_right == right:
                return True
            # Of merges of one rank, the left one comes first.
            if inner_right == right or (inner_left != left and left > right):
                latest, left = left, inner_left
            else:
                latest, right = right + 1, inner_right

    def _may_follow(self, left: int, right: int) -> bool:
        known = self._pairs.get(left << 32 | right)
        if known is None:
            if len(self._pairs) > self.max_states:
                self._pairs.clear()
            if self._split(right) and (left == self.START or self._split(left)):
                known = left == self.START or self._stay_apart(left, right)
            else:
                tokens = [right] if left == self.START else [left, right]
                known = self._merged(b"".join([self.spelling[t] for t in tokens])) == tokens
            self._pairs[left << 32 | right] = known
        return known

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        before, growing = self._states[state]
        still: list[tuple[int, tuple[int, ...]]] = []
        whole = None
        for node, pending in growing:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if whole is None:
                token = self.token_at[node]
                if token is not None and self._may_follow(pending[-1] if pending else before, token):
                    whole = (*pending, token)
            if node in self.grows:
                still.append((node, pending))
        if whole is None:
            raise ValueError("the vocabulary lacks single bytes")
        shared = len(whole)
        for _, pending in still:
            shared = min(shared, len(pending))
            while pending[:shared] != whole[:shared]:
                shared -= 1
        emitted = whole[:shared]
        if shared:
            before = emitted[-1]
            still = [(node, pending[shared:]) for node, pending in still]
            whole = whole[shared:]
        still.append((self.ROOT, whole))
        result = self._next[state << 8 | byte] = (self._number((before, tuple(still))), emitted)
        return result

    def _path(self, piece: bytes) -> list[int]:
        """The one sequence of tokens that spells these bytes and in which all neighbours may follow each other.

        Longer tokens are tried first. A place that leads nowhere is given up
        for good, since only one sequence leads to it.
        """
        ranks, pairs, end = self.ranks, self._pairs, len(piece)
        start, before = 0, self.START
        path, places, given_up = [], [], set()
        stop = min(end, self._longest.get(piece[:4], 3))
        while start < end:
            while stop > start:
                token = ranks.get(piece[start:stop])
                if token is not None and stop not in given_up:
                    follows = pairs.get(before << 32 | token)
                    if follows or (follows is None and self._may_follow(before, token)):
                        break
                stop -= 1
            else:
                if not path:
                    raise ValueError("the vocabulary lacks single bytes")
                given_up.add(start)
                path.pop()
                stop, start = start - 1, places.pop()
                before = path[-1] if path else self.START
                continue
            path.append(token)
            places.append(start)
            start, before = stop, token
            stop = min(end, start + self._longest.get(piece[start : start + 4], 3))
        return path

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= _SHORT:
            return self._path(piece)
        out: list[int] = []
        state, known = 0, self._next
        for byte in piece:
            step = known.get(state << 8 | byte)
            if step is None:
                if len(self._states) > self.max_states:
                    state = self._restart(self._states[state])
                    known = self._next
                step = self._step(state, byte)
            state, emitted = step
            if emitted:
                out += emitted
        out += self._states[state][1][-1][1]
        return out


class _EncodedChunks(dict):
    """Packed ids by chunk; a chunk that is missing is encoded, and kept if it is short."""

    def __init__(self, transducer: Transducer, pattern: str):
        super().__init__()
        self.transducer, self.find = transducer, regex.compile(pattern).findall

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(_MARKS)
        if len(word) < len(chunk) and word[-1:].isalpha():
            # A word and the marks behind it never share a token; the word alone is likely known.
            packed = self[word] + self[chunk[len(word) :]]
        else:
            ids = [i for piece in self.find(chunk) for i in self.transducer.encode(piece.encode())]
            packed = pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= 64:
            self[chunk] = packed
        return packed


class Encoder:
    """Whole texts to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_chunks: int = 300_000):
        self.chunks, self.max_chunks = _EncodedChunks(Transducer(ranks), pattern), max_chunks

    def encode(self, text: str | None) -> bytes:
        if len(self.chunks) > self.max_chunks:
            self.chunks.clear()
        return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text or "")))


class StreamDecoder:
    """Ids to text as they arrive.

    A token may end inside a character. The incremental UTF-8 decoder keeps
    the state of the open character, so every call returns whole characters
    and :meth:`finish` what a cut stream left behind (as U+FFFD).
    """

    def __init__(self, spelling: dict[int, bytes]):
        self.spelling = spelling
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.machine.decode(b"".join(map(self.spelling.__getitem__, ids)))

    def finish(self) -> str:
        return self.machine.decode(b"", final=True)


#: Ids that are decoded at a time.
_DECODE_BLOCK = 65_536


def decode_packed(packed: bytes | None, spelling: dict[int, bytes]) -> str:
    ids = np.frombuffer(packed or b"", "<u4")
    decoder = StreamDecoder(spelling)
    parts = [decoder.feed(ids[i : i + _DECODE_BLOCK].tolist()) for i in range(0, len(ids), _DECODE_BLOCK)]
    return "".join([*parts, decoder.finish()])


#: Texts whose ids are held at a time, however many arrive together.
_PART_ROWS = 1_000


def parts(batches: Iterable[pd.Series]) -> Iterator[pd.Series]:
    """The same texts in the same order, at most 1,000 together."""
    for texts in batches:
        for start in range(0, len(texts), _PART_ROWS):
            yield texts.iloc[start : start + _PART_ROWS]


def encode_column(spark: SparkSession, text: Column | str, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of every text, as binary (four bytes an id); null and empty texts have no ids.

    The vocabulary is broadcast (it is as large as its file), and each worker
    keeps its transducer from task to task.
    """
    shared = spark.sparkContext.broadcast({"file": ranks_file})

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value
        if pattern not in kept:
            kept[pattern] = Encoder(read_ranks(kept["file"]), pattern)
        gc.disable()  # the tables hold many tuples and no cycles; looking for some takes a third of the time
        try:
            for texts in parts(batches):
                yield pd.Series([kept[pattern].encode(t) for t in texts], dtype=object)
        finally:
            gc.enable()

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(encode, "binary")(text)


def round_trip_column(spark: SparkSession, text: Column | str, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of a text's packed ``ids`` and the ``text`` they decode to, to check a vocabulary in one pass."""
    shared = spark.sparkContext.broadcast({"file": ranks_file})

    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept = shared.value
        if pattern not in kept:
            kept[pattern] = Encoder(read_ranks(kept["file"]), pattern)
        encoder = kept[pattern]
        gc.disable()  # as in encode_column
        try:
            for texts in parts(batches):
                packed = [encoder.encode(t) for t in texts]
                yield pd.DataFrame({"ids": packed, "text": [decode_packed(p, encoder.chunks.transducer.spelling) for p in packed]})
        finally:
            gc.enable()

    convert.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(convert, "ids binary, text string")(text)


def decode_column(spark: SparkSession, ids: Column | str, ranks_file: bytes) -> Column:
    """Text of packed token ids; null gives the empty text, ids outside the vocabulary fail the task."""
    shared = spark.sparkContext.broadcast({"file": ranks_file})

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value
        if "spelling" not in kept:
            kept["spelling"] = {rank: token for token, rank in read_ranks(kept["file"]).items()}
        for packed in batches:
            yield pd.Series([decode_packed(p, kept["spelling"]) for p in packed], dtype=object)

    decode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(decode, "string")(ids)
