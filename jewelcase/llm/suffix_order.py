"""Suffix arrays in linear time, by grouping suffixes by their Lyndon prefix.

The Lyndon prefix of a suffix reaches up to the next smaller suffix. Suffixes
start in groups by their first symbol. Groups are taken in descending order:
each suffix of a group extends the prefix of the nearest suffix before it that
lies in a lower group, its previous smaller one, and those extended most move to
the end of their group as groups of their own. At the end each group shares one
Lyndon prefix, and the groups are in order. Their members follow from what comes
after that prefix, which is a smaller suffix: going through the order from its
start, each suffix places those whose prefix ends where it begins.
"""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order; a suffix comes before those it begins."""
    before, group = _lyndon_groups(symbols)
    return _order(before, group)


def _lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix its previous smaller one, -1 if there is none, and the place where its group begins.

    Both lists end with an entry for -1, which stands before every suffix.
    """
    n = len(symbols)
    members = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n
    group = [0] * n + [-1]
    end = [0] * n  # of the group that begins there
    start = 0
    for at, i in enumerate(members):
        if symbols[i] != symbols[members[start]]:
            start = at
        place[i] = at
        group[i] = start
        end[start] = at + 1
    before = [-1] * (n + 1)
    stop = n
    while stop:
        low = group[members[stop - 1]]
        now = members[low:stop]
        stop = low
        for i in now:
            p = i - 1
            while group[p] > low:
                p = before[p]
            before[i] = p
        extended: dict[int, int] = {}
        for i in now:
            # Repeats of one prefix in a row all extend the suffix before the first.
            p = before[i]
            if group[p] == low:
                row = [i]
                while group[p] == low:
                    row.append(p)
                    p = before[p]
                for j in row:
                    before[j] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        if len(extended) > 1:
            by_count: dict[int, list[int]] = {}
            for p, count in extended.items():
                by_count.setdefault(count, []).append(p)
            turns = [by_count[count] for count in sorted(by_count, reverse=True)]
        else:
            turns = [list(extended)]
        for turn in turns:
            moved = []
            for p in turn:
                old = group[p]
                last = end[old] - 1
                end[old] = last
                other, at = members[last], place[p]
                members[at], place[other] = other, at
                members[last], place[p] = p, last
                moved.append((old, p))
            for old, p in moved:
                group[p] = end[old]
            for old, p in moved:
                # A group that lost all its members begins where the new one does.
                end[group[p]] = max(end[group[p]], place[p] + 1)
    return before, group


def _order(before: list[int], group: list[int]) -> list[int]:
    n = len(group) - 1
    order = [0] * n
    free = list(range(n))  # next free place of the group that begins there
    placed = [False] * n + [True]
    # The end of the text is smaller than every suffix.
    i = n - 1
    for at in range(n + 1):
        while not placed[i]:
            start = group[i]
            order[free[start]] = i
            free[start] += 1
            placed[i] = True
            i = before[i]
        if at < n:
            i = order[at] - 1
    return order
