"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A run of `length` matching tokens, with its start positions in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Tile two token sequences with their longest non-overlapping common substrings.

    Ties are broken by earliest position in the pattern, then in the text. The search length starts
    at the longest possible match and is halved until it reaches `min_match`.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match and not all(sequences[0].marked):
        tiles += _mark_tiles(
            *sequences,
            list(_find_maximal_matches(*sequences, search_length)),
            search_length,
        )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


class _TokenSequence:
    """A token sequence that tracks which tokens are marked as part of a tile."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        self.marked = bytearray(len(tokens))

    def free_token(self, index: int) -> int | None:
        is_unmarked = 0 <= index < len(self.tokens) and not self.marked[index]
        return self.tokens[index] if is_unmarked else None

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and rolling hash of each unmarked window of `length` tokens."""
        outgoing_weight = pow(_BASE, length, _MODULUS)
        run_length = rolling_hash = 0
        for index, token in enumerate(self.tokens):
            if self.marked[index]:
                run_length = rolling_hash = 0
                continue
            run_length += 1
            outgoing_token = self.tokens[index - length] if run_length > length else 0
            rolling_hash = (
                rolling_hash * _BASE + token - outgoing_token * outgoing_weight
            ) % _MODULUS
            if run_length >= length:
                yield index - length + 1, rolling_hash


def _find_maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, search_length: int
) -> Iterator[Tile]:
    """Yield the unmarked matches of at least `search_length` tokens that cannot be extended."""

    def tokens_match(pattern_index: int, text_index: int) -> bool:
        token = pattern.free_token(pattern_index)
        return token is not None and token == text.free_token(text_index)

    starts_by_hash = defaultdict(list)
    for start, window_hash in pattern.free_windows(search_length):
        starts_by_hash[window_hash].append(start)
    for text_start, window_hash in (
        text.free_windows(search_length) if starts_by_hash else ()
    ):
        for start in starts_by_hash.get(window_hash, ()):
            if tokens_match(start - 1, text_start - 1):
                continue
            length = 0
            while tokens_match(start + length, text_start + length):
                length += 1
            if length >= search_length:
                yield Tile(start, text_start, length)


def _mark_tiles(
    pattern: _TokenSequence,
    text: _TokenSequence,
    matches: list[Tile],
    search_length: int,
) -> Iterator[Tile]:
    """Mark matches as tiles, longest first, and requeue the unmarked parts of overlapping matches."""
    queue = [(-match.length, match) for match in matches]
    heapq.heapify(queue)
    while queue and pattern.marked.count(0) >= search_length:
        start, text_start, length = match = heapq.heappop(queue)[1]
        pattern_slice, text_slice = slice(start, start + length), slice(
            text_start, text_start + length
        )
        overlap_mask = [
            a | b
            for a, b in zip(pattern.marked[pattern_slice], text.marked[text_slice])
        ]
        if not any(overlap_mask):
            pattern.marked[pattern_slice] = text.marked[text_slice] = b"\1" * length
            yield match
            continue
        for is_marked, run in groupby(range(length), overlap_mask.__getitem__):
            first, *rest = run
            if not is_marked and (size := len(rest) + 1) >= search_length:
                heapq.heappush(
                    queue, (-size, Tile(start + first, text_start + first, size))
                )
