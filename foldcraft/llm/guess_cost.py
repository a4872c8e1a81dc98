"""Estimate password strength as the number of guesses needed by an attacker who knows common password patterns.

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans so that the product of their
guess counts is minimal (Wheeler, "zxcvbn: Low-Budget Password Strength Estimation", 2016). Costs are log10 guess
counts, so they are additive and a single dynamic programming pass finds the minimum in linear time. Matches are
generated lazily, so scoring a multi-megabyte value takes little more memory than the value itself.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

# Common passwords and placeholder values, most likely first.
COMMON_PASSWORDS = tuple(
    "password changeme secret example test admin none null true false default redacted hidden required placeholder "
    "your here dummy sample token key api user root pass passwd todo foo bar letmein welcome login guest".split()
)

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    character: complex(indent + 2 * column, row)
    for row, (plain, shifted, indent) in enumerate(_KEYBOARD_ROWS)
    for keys in (plain, shifted)
    for column, character in enumerate(keys)
}
_SHIFTED_CHARS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD_ROWS))
_ADJACENT_KEY_OFFSETS = frozenset({-2, 2, -1 - 1j, 1 - 1j, -1 + 1j, 1 + 1j})

# Maps leetspeak substitutions back to the letters they replace.
_LEET_TABLE = str.maketrans("4@310$57", "aaeiosst")

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_N_YEARS, _N_DAYS = 120, 366

_MIN_MATCH, _MAX_PERIOD = 3, 16
_BRUTE_FORCE_COST = 1.0
_SEGMENT_COST = math.log10(5)


def _compile_date_patterns() -> list[tuple[re.Pattern, float]]:
    """Return (regex, cost) pairs for years and dates. The regexes use a lookahead to find overlapping matches."""
    patterns = [(_YEAR, _N_YEARS)]
    for year in (_YEAR, r"\d\d"):
        for order in ((_DAY, _MONTH, year), (_MONTH, _DAY, year), (year, _MONTH, _DAY)):
            patterns += [
                ("".join(order), _N_YEARS * _N_DAYS),
                ("[-/._]".join(order), 4 * _N_YEARS * _N_DAYS),
            ]
    return [
        (re.compile(f"(?=({pattern}))", re.ASCII), math.log10(guesses))
        for pattern, guesses in patterns
    ]


_DATE_PATTERNS = _compile_date_patterns()


class Segment(NamedTuple):
    """A span of a value, with the kind of pattern it matches and its log10 guess count."""

    kind: str
    start: int
    end: int
    cost: float


@dataclass(frozen=True)
class GuessModel:
    """The attacker's dictionary: the cost of each word and the maximum word length per three-letter prefix."""

    word_costs: dict[str, float]
    longest_from: dict[str, int]

    @classmethod
    def of(cls, ranked_words: Iterable[str] = ()) -> GuessModel:
        """Build a model that ranks ``COMMON_PASSWORDS`` first, followed by ``ranked_words`` in order."""
        words = dict.fromkeys(
            word.lower() for word in chain(COMMON_PASSWORDS, ranked_words)
        )
        max_length_by_prefix = {
            word[:_MIN_MATCH]: len(word) for word in sorted(words, key=len)
        }
        return cls(
            {word: math.log10(rank) for rank, word in enumerate(words, 1)},
            max_length_by_prefix,
        )

    def cost(self, value: str) -> float:
        """Return the log10 guess count for a value. Each segment adds a fixed cost for guessing its kind."""
        return next(
            (
                min_cost
                for min_cost, segment in self._cheapest_beginnings(value)
                if segment.end == len(value)
            ),
            0.0,
        )

    def cheapest_segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation."""
        last_segments = [segment for _, segment in self._cheapest_beginnings(value)]
        segments = []
        end = len(value)
        while end:
            segments.append(last_segments[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield every pattern match that may cost less than brute force, ordered by start offset."""
        lowered = "".join(character.lower()[0] for character in value)
        variants = dict.fromkeys([lowered, lowered.translate(_LEET_TABLE)])
        return heapq.merge(
            *(self._words(value, lowered, variant) for variant in variants),
            *(_find_dates(value, pattern, cost) for pattern, cost in _DATE_PATTERNS),
            *(
                self._repeats(value, period)
                for period in range(1, min(_MAX_PERIOD, len(value) // 2) + 1)
            ),
            _find_keyboard_walks(value),
            key=attrgetter("start"),
        )

    def _cheapest_beginnings(self, value: str) -> Iterator[tuple[float, Segment]]:
        """For each non-empty prefix, yield its minimum cost and the last segment of its optimal segmentation."""
        matches, best_by_end = self.matches(value), {}
        match = next(matches, None)
        min_cost = 0.0
        brute_start = 0
        cost_before_brute = 0.0
        for start in range(len(value)):
            while match and match.start == start:
                candidate = min_cost + match.cost, match
                best_by_end[match.end] = min(
                    best_by_end.get(match.end, candidate), candidate
                )
                match = next(matches, None)
            # Brute force has a constant cost per character, so only its best start offset so far needs to be tracked.
            if min_cost < cost_before_brute + (start - brute_start) * _BRUTE_FORCE_COST:
                brute_start, cost_before_brute = start, min_cost
            brute_segment = Segment(
                "brute_force",
                brute_start,
                start + 1,
                (start + 1 - brute_start) * _BRUTE_FORCE_COST,
            )
            candidate = cost_before_brute + brute_segment.cost, brute_segment
            total_cost, last_segment = min(
                best_by_end.pop(start + 1, candidate), candidate
            )
            min_cost = total_cost + _SEGMENT_COST
            yield min_cost, last_segment

    def _words(self, value: str, lowered: str, variant: str) -> Iterator[Segment]:
        for start in range(len(value)):
            max_length = self.longest_from.get(variant[start : start + _MIN_MATCH], 0)
            for end in range(
                start + _MIN_MATCH, min(start + max_length, len(value)) + 1
            ):
                if (cost := self.word_costs.get(variant[start:end])) is not None:
                    n_substitutions = sum(
                        a != b
                        for a, b in zip(
                            lowered[start:end], variant[start:end], strict=True
                        )
                    )
                    case_cost = _variant_cost(
                        [character.isupper() for character in value[start:end]]
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        cost + n_substitutions * math.log10(2) + case_cost,
                    )

    def _repeats(self, value: str, period: int) -> Iterator[Segment]:
        for match in re.finditer(rf"(.{{{period}}})\1++", value, re.DOTALL):
            unit = match[1]
            n_repeats = len(match[0]) // period
            if unit not in (unit + unit)[1:-1]:
                unit_cost = (
                    _BRUTE_FORCE_COST
                    if period == 1
                    else self.cost(unit) - _SEGMENT_COST
                )
                yield Segment(
                    "repeat", *match.span(), unit_cost + math.log10(n_repeats)
                )


def _find_dates(value: str, pattern: re.Pattern, cost: float) -> Iterator[Segment]:
    return (Segment("date", *match.span(1), cost) for match in pattern.finditer(value))


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield maximal runs of adjacent keys, scored by start key, length, and the direction and position of each turn."""
    positions = (_KEY_POSITIONS.get(character, math.nan) for character in value)
    start = 0
    for is_walk, steps in groupby(
        (b - a for a, b in pairwise(positions)), _ADJACENT_KEY_OFFSETS.__contains__
    ):
        run_lengths = [sum(1 for _ in run) for _, run in groupby(steps)]
        n_steps = sum(run_lengths)
        n_turns = len(run_lengths) - 1
        end = start + n_steps + 1
        if is_walk and end - start >= _MIN_MATCH:
            path_cost = (n_turns + 1) * math.log10(
                len(_ADJACENT_KEY_OFFSETS)
            ) + _log10_binomial(n_steps - 1, n_turns)
            shift_cost = _variant_cost(
                [character in _SHIFTED_CHARS for character in value[start:end]]
            )
            yield Segment(
                "keyboard_walk",
                start,
                end,
                math.log10(len(_SHIFTED_CHARS) * n_steps) + path_cost + shift_cost,
            )
        start = end - 1


def _variant_cost(mask: list[bool]) -> float:
    """Return the cost of guessing which characters are uppercase or shifted. None, all and first-only are cheap."""
    if not any(mask):
        return 0.0
    return (
        math.log10(2)
        if all(mask) or not any(mask[1:])
        else _log10_binomial(len(mask), sum(mask))
    )


def _log10_binomial(n: int, k: int) -> float:
    return (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    ) / math.log(10)
