"""Suffix arrays in linear time by grouping, without recursion.

First, suffixes are grouped by the Lyndon word that they start with. The groups are
taken from the highest to the lowest. Each suffix in a group points to the nearest one
before it in a lower group; what is pointed at moves to a new group right above its
old one, the higher the more often it is pointed at. Then the order is emitted: each
suffix, as it gets its place, puts the one before it, and those that it points to in
turn, at the next free places of their groups.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of the suffixes of ``text`` in lexicographic order."""
    n = len(text)
    counts = [0] * 257
    for c in text:
        counts[c + 1] += 1
    for c in range(256):
        counts[c + 1] += counts[c]
    # A group is named by the place where it begins; ``size`` is kept at that place.
    group, size = [counts[c] for c in text], [0] * (n + 1)
    order, place = [0] * n, [0] * n
    for i, g in enumerate(group):
        place[i] = g + size[g]
        order[place[i]] = i
        size[g] += 1

    before = [-1] * n
    end = n
    while end > 0:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else (order[start],):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        end = start
        by_count: dict[int, list[int]] = {}
        for p, times in pointed.items():
            by_count.setdefault(times, []).append(p)
        for times in sorted(by_count, reverse=True):
            moved = by_count[times]
            for p in moved:
                g = group[p]
                size[g] -= 1
                last = g + size[g]
                other, at = order[last], place[p]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
            for p in moved:
                g = group[p]
                new = group[p] = g + size[g]
                if new == place[p]:
                    size[new] = 0
            for p in moved:
                size[group[p]] += 1

    free = list(range(n))  # next free place of each group
    placed = [False] * n
    result = [0] * n
    i = -1
    while i < n:
        p = (n if i < 0 else result[i]) - 1
        while p >= 0 and not placed[p]:
            placed[p] = True
            g = group[p]
            result[free[g]] = p
            free[g] += 1
            p = before[p]
        i += 1
    return result
