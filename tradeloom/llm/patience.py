"""Patience diff over indexed lines, so that the cost of aligning two texts scales with the shorter one."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import cached_property
from itertools import pairwise


class IndexedLines:
    """A text's ``lines`` with an inverted index from each line to its positions."""

    def __init__(self, lines: Sequence[Hashable]):
        self.lines = lines
        self._places = defaultdict(list)
        for pos, line in enumerate(lines):
            self._places[line].append(pos)

    def single_place(self, line: Hashable, span: range) -> int | None:
        """Return the line's position if it occurs exactly once in ``span``, otherwise None."""
        positions = self._places.get(line, ())
        lo = bisect_left(positions, span.start)
        hi = bisect_left(positions, span.stop)
        return positions[lo] if hi - lo == 1 else None

    def first_place(self, line: Hashable, span: range) -> int | None:
        """Return the line's first position in ``span``, or None if it does not occur there."""
        positions = self._places.get(line, ())
        lo = bisect_left(positions, span.start)
        return (
            positions[lo] if lo < len(positions) and positions[lo] < span.stop else None
        )

    def spell(self, lines: Sequence[Hashable]) -> str:
        """Encode each line as two characters from disjoint ranges, so substring searches match only whole lines."""
        codes = (self._places.get(line, (len(self.lines),))[0] for line in lines)
        return "".join(
            chr(0x10000 + (code >> 16)) + chr(code & 0xFFFF) for code in codes
        )

    @cached_property
    def spelling(self) -> str:
        return self.spell(self.lines)


def align(a: IndexedLines, b: IndexedLines) -> list[tuple[int, int]]:
    """Return the position pairs matched by patience diff, in ascending order on both sides.

    Matches the common prefix and suffix, then the longest increasing subsequence of lines that occur exactly once on
    each side, and repeats this in every gap. A gap without such lines is anchored on its longest common runs instead.
    """
    matches = []
    gaps = [(range(len(a.lines)), range(len(b.lines)))]
    while gaps:
        a_span, b_span = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while a_span and b_span and a.lines[a_span[end]] == b.lines[b_span[end]]:
                matches.append((a_span[end], b_span[end]))
                a_span, b_span = a_span[rest], b_span[rest]
        shorter = (
            a.lines[a_span.start : a_span.stop]
            if len(a_span) < len(b_span)
            else b.lines[b_span.start : b_span.stop]
        )
        unique_pairs = (
            (a.single_place(line, a_span), b.single_place(line, b_span))
            for line in shorter
        )
        unique_anchors = _longest_increasing_subsequence(
            sorted(pair for pair in unique_pairs if None not in pair)
        )
        if anchors := unique_anchors or _find_longest_common_runs(a, a_span, b, b_span):
            matches.extend(anchors)
            bounds = [
                (a_span.start - 1, b_span.start - 1),
                *anchors,
                (a_span.stop, b_span.stop),
            ]
            gaps.extend(
                (range(i + 1, next_i), range(j + 1, next_j))
                for (i, j), (next_i, next_j) in pairwise(bounds)
            )
    return sorted(matches)


def _find_longest_common_runs(
    a: IndexedLines, a_span: range, b: IndexedLines, b_span: range
) -> list[tuple[int, int]]:
    """Return the start positions of the longest contiguous runs common to both sides, as ascending pairs.

    Searches for whole runs because a line's first occurrence may lie outside the passage it belongs to.
    """
    if len(a_span) > len(b_span):
        return [pair[::-1] for pair in _find_longest_common_runs(b, b_span, a, a_span)]
    common_positions = [
        pos for pos in a_span if b.first_place(a.lines[pos], b_span) is not None
    ]
    if not common_positions:
        return []
    encoded = b.spell(a.lines[a_span.start : a_span.stop])
    max_lengths = {}
    for pos in reversed(common_positions):
        max_lengths[pos] = max_lengths.get(pos + 1, 0) + 1

    def find_run(pos: int, length: int, start: int = b_span.start) -> int | None:
        if (
            length > max_lengths[pos]
            or (first_pos := b.first_place(a.lines[pos], range(start, b_span.stop)))
            is None
        ):
            return None
        offset = 2 * (pos - a_span.start)
        match_offset = b.spelling.find(
            encoded[offset : offset + 2 * length], 2 * first_pos, 2 * b_span.stop
        )
        return match_offset // 2 if match_offset >= 0 else None

    longest = 1
    for pos in common_positions:
        if find_run(pos, longest + 1) is not None:
            longest = bisect_left(
                range(1, max_lengths[pos] + 1),
                True,
                key=lambda length: find_run(pos, length) is None,
            )

    # Repeated runs must be matched sequentially, but then a moved run would exclude every run it skips, so try both.
    first_matches = []
    sequential_matches = []
    next_a = a_span.start
    next_b = b_span.start
    for pos in common_positions:
        if pos >= next_a and (first_match := find_run(pos, longest)) is not None:
            first_matches.append((pos, first_match))
            next_a = pos + longest
            if (next_match := find_run(pos, longest, next_b)) is not None:
                sequential_matches.append((pos, next_match))
                next_b = next_match + longest
    return max(
        sequential_matches, _longest_increasing_subsequence(first_matches), key=len
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        nodes[pile : pile + 1] = [(pair, nodes[pile - 1] if pile else None)]
    longest, node = [], nodes[-1] if nodes else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]
