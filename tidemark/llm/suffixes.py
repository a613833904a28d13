"""Suffix sorting by grouping."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order, in linear time.

    ``text`` ends with a symbol smaller than all others. Suffixes are first
    grouped by their longest prefix that is a Lyndon word. Groups are finished
    from the highest down. What follows a suffix up to the next smaller one is
    then known: each suffix of a finished group extends the nearest earlier suffix of a
    lower group, and the extended ones leave their group for a new one right
    above it. Then one pass from the smallest suffix up puts every suffix at the
    next free place of its group.
    """
    size = len(text)
    members: list[list[int]] = []
    numbers = {symbol: i for i, symbol in enumerate(sorted(set(text)))}
    members = [[] for _ in numbers]
    group = [numbers[symbol] for symbol in text]
    for start, own in enumerate(group):
        members[own].append(start)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    above[-1] = -1
    finished = bytearray(size)
    smaller = [-1] * size
    filled: list[tuple[int, int]] = []
    current = len(members) - 1
    while current >= 0:
        own = [start for start in members[current] if group[start] == current]
        members[current] = []
        filled.append((current, len(own)))
        extended: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for start in own:
            finished[start] = 1
            before = start - 1
            while before >= 0 and finished[before]:
                before = smaller[before]
            smaller[start] = before
            if before != last:
                if last >= 0:
                    extended.setdefault((times, group[last]), []).append(last)
                last, times = before, 0
            times += 1
        if last >= 0:
            extended.setdefault((times, group[last]), []).append(last)
        for times, old in sorted(extended, reverse=True) if len(extended) > 1 else list(extended):
            moved, new = extended[times, old], len(members)
            members.append(moved)
            over = above[old]
            above[old] = new
            below.append(old)
            above.append(over)
            if over >= 0:
                below[over] = new
            for start in moved:
                group[start] = new
        current = below[current]

    free, place = [0] * len(members), 0
    for number, count in reversed(filled):
        free[number] = place
        place += count
    order, placed = [size - 1] * size, bytearray(size)
    for i in range(size):
        start = order[i] - 1
        while start >= 0 and not placed[start]:
            own = group[start]
            order[free[own]] = start
            free[own] += 1
            placed[start] = 1
            start = smaller[start]
    return order
