"""Bin packing by a grouping genetic algorithm, for any number of items of bounded integer length.

Items of one length are interchangeable, so an instance is a count for each
length, and a packing is a list of patterns: the lengths in a bin, and how
many bins are filled that way.  Both stay small however many items there are.
"""

from __future__ import annotations

from collections import Counter
from random import Random

# The lengths in a bin, longest first, each with how often it occurs.
Pattern = tuple[tuple[int, int], ...]
Packing = dict[Pattern, int]


def fill(pattern: Pattern) -> int:
    """How much of a bin a pattern takes."""
    return sum(length * n for length, n in pattern)


def best_fit(left: Counter[int], capacity: int, random: Random, loose: float) -> Packing:
    """Pack items by filling bins with the longest item that still fits.

    A filled bin is repeated as often as the counts allow, which uses up a
    length, so there are no more patterns than lengths.  With probability
    ``loose`` a step takes the next shorter length instead, which gives a
    population its variety.
    """
    lengths, out = sorted(left, reverse=True), Counter()
    lengths = [x for x in lengths if left[x] > 0]
    while lengths:
        room, inside, at = capacity, [], 0
        while at < len(lengths):
            length = lengths[at]
            n = min(room // length, left[length])
            if n and not (inside and at + 1 < len(lengths) and random.random() < loose):
                n = n if len(inside) else 1
                inside.append((length, n))
                room -= n * length
                if len(inside) == 1 and left[length] > 1 and room >= length:
                    more = min(room // length, left[length] - 1)
                    inside[0] = (length, 1 + more)
                    room -= more * length
            at = max(at + 1, _first_at_most(lengths, room)) if room else len(lengths)
        pattern = tuple(inside)
        times = min(left[length] // n for length, n in pattern)
        out[pattern] += times
        for length, n in pattern:
            left[length] -= n * times
        lengths = [x for x in lengths if left[x] > 0]
    return dict(out)


def _first_at_most(lengths: list[int], room: int) -> int:
    lo, hi = 0, len(lengths)
    while lo < hi:
        mid = (lo + hi) // 2
        lo, hi = (mid + 1, hi) if lengths[mid] > room else (lo, mid)
    return lo


def cross(one: Packing, other: Packing, counts: Counter[int], capacity: int, random: Random) -> Packing:
    """Inject well-filled bins of one packing into another.

    Bins of ``other`` that hold items now packed twice give way, and what they
    held besides is displaced and packed again by best fit.
    """
    left, out = Counter(counts), Counter()

    def take(pattern: Pattern, times: int) -> None:
        times = min(times, *(left[length] // n for length, n in pattern))
        if times > 0:
            out[pattern] += times
            for length, n in pattern:
                left[length] -= n * times

    best = sorted(one, key=fill, reverse=True)
    for pattern in best[:max(1, len(best) // 2)]:
        if random.random() < 0.5:
            take(pattern, one[pattern])
    for pattern in sorted(other, key=fill, reverse=True):
        if fill(pattern) >= capacity * 0.98 or random.random() < 0.5:
            take(pattern, other[pattern])
    out.update(best_fit(left, capacity, random, 0.02))
    return dict(out)


def fewest(counts: Counter[int], capacity: int) -> int:
    """A number of bins that no packing can beat."""
    total = sum(length * n for length, n in counts.items())
    return max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))


def cost(packing: Packing, capacity: int) -> tuple[int, float]:
    """Number of bins, then how evenly they are filled: uneven is better, as it leaves room in one place."""
    return sum(packing.values()), -sum(n * (fill(p) / capacity) ** 2 for p, n in packing.items())


def evolve(counts: Counter[int], capacity: int, seed: int, elites: list[Packing], size: int = 4, steps: int = 8) -> Packing:
    """The best packing that one island finds, starting from elites and new best-fit packings."""
    random, goal = Random(seed), fewest(counts, capacity)
    people = [*elites]
    while len(people) < size and (not people or min(cost(p, capacity)[0] for p in people) > goal):
        people.append(best_fit(Counter(counts), capacity, random, 0.0 if not people else 0.05))
    people.sort(key=lambda p: cost(p, capacity))
    for _ in range(steps):
        if cost(people[0], capacity)[0] <= goal:
            break
        one, other = random.sample(people, 2)
        people.append(cross(one, other, counts, capacity, random))
        people = sorted(people, key=lambda p: cost(p, capacity))[:size]
    return people[0]
