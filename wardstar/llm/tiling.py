"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1

# None represents a token that is already marked or is known to have no match.
Tokens = Sequence[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: Tokens, text: Tokens, min_length: int) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens, down to ``min_length``.

    Ties are broken by earliest position in the pattern, then in the text. Each pass halves the
    search length, so short matches are only enumerated where no longer tile covers the tokens.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = len(pattern)
    while True:
        search_length = max(search_length // 2, min_length)
        queue = sorted(_find_maximal_matches(pattern, text, search_length))
        while queue:
            negated_length, pattern_pos, text_pos = heapq.heappop(queue)
            length = -negated_length
            unmarked = [
                None not in (pattern[pattern_pos + i], text[text_pos + i])
                for i in range(length)
            ]
            if all(unmarked):
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                tiles.append(Tile(pattern_pos, text_pos, length))
                continue
            for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
                offsets = list(run)
                if is_unmarked and len(offsets) >= search_length:
                    heapq.heappush(
                        queue,
                        (
                            -len(offsets),
                            pattern_pos + offsets[0],
                            text_pos + offsets[0],
                        ),
                    )
        if search_length == min_length:
            return tiles


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_pos, text_pos)`` for maximal matches of ``width`` or more."""
    starts_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _rolling_hashes(pattern, width):
        starts_by_hash[window_hash].append(pattern_pos)

    def tokens_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] is not None
            and pattern[pattern_pos] == text[text_pos]
        )

    for text_pos, window_hash in _rolling_hashes(text, width) if starts_by_hash else ():
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if not tokens_match(pattern_pos - 1, text_pos - 1):
                length = 0
                while tokens_match(pattern_pos + length, text_pos + length):
                    length += 1
                if length >= width:
                    yield -length, pattern_pos, text_pos


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``width`` unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - width] * outgoing_weight if run_length > width else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= width:
            yield position - width + 1, window_hash
