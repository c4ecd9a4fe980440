"""Repeated strings in a byte buffer, by suffix sorting with a difference cover.

Suffixes that agree for long are expensive to compare. So the suffixes at a
fixed pattern of positions, the difference cover, are ranked first. From any
two positions a short common step leads to covered positions, where their
ranks decide. Only the cover's ranks are held for the whole buffer; the other
suffixes are sorted one bucket of equal leading bytes at a time.
"""

from __future__ import annotations

import numpy as np

#: Residues modulo PERIOD whose differences take every value, so any two
#: positions meet the pattern after a common step shorter than PERIOD.
PERIOD, COVER = 7, (1, 2, 4)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    return np.lib.stride_tricks.as_strided(data.view(">u8")[:1], (len(data) - 8,), (1,)).astype(np.uint64)


def _cover_ranks(words: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ranks of the covered positions by ``length`` bytes or more, and coarser ones with their depth.

    Depth doubles in each round: a covered position's successor one depth on is
    covered too. The coarser ranks never look past ``length`` bytes from where
    the step to the covered position began.
    """
    covered = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(size) % PERIOD])
    ranks = np.zeros(len(words) + 2 * length, np.int64)
    ranks[covered] = np.unique(words[covered] >> np.uint64(8), return_inverse=True)[1] + 1
    depth, coarse, coarse_depth = PERIOD, ranks, PERIOD
    while depth < length:
        finer = np.zeros_like(ranks)
        finer[covered] = np.unique(ranks[covered] << 32 | ranks[covered + depth], return_inverse=True)[1] + 1
        ranks, depth = finer, 2 * depth
        if depth <= length - PERIOD + 1:
            coarse, coarse_depth = ranks, depth
    return ranks, coarse, coarse_depth


def repeated_starts(buffer: bytes, starts: np.ndarray, length: int, bucket: int = 1_000_000) -> np.ndarray:
    """Whether the ``length`` bytes from each start also stand at another of the starts.

    Every start needs ``length`` bytes behind it in the buffer, and ``length``
    is 16 at least. About ``bucket`` suffixes are sorted at a time.
    """
    found = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return found
    size = len(buffer)
    data = np.zeros(-(-(size + 16) // 8) * 8, np.uint8)
    data[:size] = np.frombuffer(buffer, np.uint8)
    words = _words(data)
    ranks, coarse, depth = _cover_ranks(words, size, length)
    # Two coarse ranks and the last two words cover the string behind the step exactly.
    second = (length - PERIOD + 1 - depth) // PERIOD * PERIOD

    leading = words[starts] >> np.uint64(48)
    order = np.argsort(leading, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(leading[order]) != 0))
    cuts = [0]
    for edge in edges[1:].tolist():
        if edge - cuts[-1] >= bucket:
            cuts.append(edge)
    for begin, end in zip(cuts, [*cuts[1:], len(starts)], strict=True):
        mine = order[begin:end]
        for step in range(PERIOD):
            own = mine[np.isin((starts[mine] + step) % PERIOD, COVER)]
            at = starts[own]
            before = words[at] >> np.uint64(8 * (8 - step)) if step else np.zeros(len(at), np.uint64)
            ranked = np.lexsort((ranks[at + step], before))
            own, at, before = own[ranked], at[ranked], before[ranked]
            same = before[1:] == before[:-1]
            for values in (coarse[at + step], coarse[at + step + second], words[at + length - 8], words[at + length - 16]):
                same &= values[1:] == values[:-1]
            found[own[1:][same]] = True
            found[own[:-1][same]] = True
    return found
