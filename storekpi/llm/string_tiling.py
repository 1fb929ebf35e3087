"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from storekpi.llm.ragged import karp_rabin


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to length `min_match`.

    Tokens are uint64 values, and each belongs to at most one tile. Length ties are broken by the
    earliest start in the pattern, then in the text.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(len(pattern), min_match + 1)
    while search_length > min_match and pattern_unmarked.sum() >= min_match:
        search_length = max(search_length // 2, min_match)
        matches = _maximal_matches(
            pattern, pattern_unmarked, text, text_unmarked, search_length
        )
        queue = sorted((-length, p, t) for p, t, length in matches)
        while queue:
            length, p, t = -queue[0][0], *heapq.heappop(queue)[1:]
            unmarked = pattern_unmarked[p : p + length] & text_unmarked[t : t + length]
            if unmarked.all():
                pattern_unmarked[p : p + length] = text_unmarked[t : t + length] = False
                tiles.append(Tile(p, t, length))
            # Earlier tiles are at least as long, so they can only overlap the ends of this match.
            elif (remaining := int(unmarked.sum())) >= search_length:
                offset = int(unmarked.argmax())
                heapq.heappush(queue, (-remaining, p + offset, t + offset))
    return tiles


def _maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    min_length: int,
) -> Iterator[Tile]:
    """Yield common runs of at least `min_length` unmarked tokens that cannot be extended."""
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    pattern_hashes = karp_rabin(pattern, min_length)
    for p, window_hash, prev_token in _unmarked_windows(
        pattern, pattern_unmarked, min_length, pattern_hashes
    ):
        starts_by_hash[window_hash][prev_token].append(p)
    for t, window_hash, prev_token in _unmarked_windows(
        text, text_unmarked, min_length, pattern_hashes
    ):
        for pattern_prev_token, starts in starts_by_hash.get(window_hash, {}).items():
            if prev_token is not None and prev_token == pattern_prev_token:
                continue
            for p in starts:
                max_length = min(len(pattern) - p, len(text) - t)
                p_slice = slice(p, p + max_length)
                t_slice = slice(t, t + max_length)
                is_match = (
                    (pattern[p_slice] == text[t_slice])
                    & pattern_unmarked[p_slice]
                    & text_unmarked[t_slice]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= min_length:
                    yield Tile(p, t, length)


def _unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int, target_hashes: np.ndarray
) -> Iterator[tuple[int, int, int | None]]:
    """Yield (start, hash, previous token) for each unmarked window with a hash in `target_hashes`.

    The previous token is None if it is marked or the window starts at index 0.
    """
    hashes = karp_rabin(tokens, width)
    marked_prefix_sum = np.concatenate([[0], np.cumsum(~unmarked)])
    window_unmarked = marked_prefix_sum[width:] == marked_prefix_sum[:-width]
    for start in np.flatnonzero(
        window_unmarked & np.isin(hashes, target_hashes)
    ).tolist():
        prev_token = int(tokens[start - 1]) if start and unmarked[start - 1] else None
        yield start, int(hashes[start]), prev_token
