"""A suffix array in linear time, by grouping suffixes on their Lyndon prefixes.

The longest Lyndon word that starts a suffix ends where the next smaller suffix starts.
Suffixes that share this word stand together in the suffix array, and their order is that of
the smaller suffixes which follow the word. So one pass finds the groups, from the largest to
the smallest, and a second one fills them from the smallest suffix on. No part of the text is
renamed and sorted anew.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(text: np.ndarray) -> tuple[list[list[int]], list[int]]:
    """Suffixes grouped by longest Lyndon prefix, largest group first, and the next smaller suffix of each.

    Groups start as the suffixes with one first symbol. When the largest open group is closed, the
    word of each of its suffixes is appended to that of the previous smaller suffix. This one
    thereby moves above those of its group that did not grow, and further for more words.
    """
    n = len(text)
    order, cuts = np.argsort(text, kind="stable").tolist(), [0, *np.cumsum(np.bincount(text)).tolist()]
    members = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group_of = text.tolist()
    # Open suffixes are linked by place; n stands before the first and after the last.
    before, after = [n, *range(n)], [*range(1, n + 1), 0]
    closed, group = [], len(members) - 1
    while group >= 0:
        suffixes = [i for i in members[group] if group_of[i] == group]
        members[group] = []
        words: dict[int, int] = {}
        for i in suffixes:
            left, right = before[i], after[i]
            after[left], before[right] = right, left
            words[left] = words.get(left, 0) + 1
        words.pop(n, None)
        grown: dict[tuple[int, int], list[int]] = {}
        for i, count in words.items():
            if len(members[group_of[i]]) > 1:  # a lone suffix has none to rise above
                grown.setdefault((group_of[i], count), []).append(i)
        for old, count in sorted(grown, reverse=True):
            new, higher = len(members), above[old]
            members.append(grown[old, count])
            below.append(old)
            above.append(higher)
            below[higher], above[old] = new, new
            for i in grown[old, count]:
                group_of[i] = new
        if suffixes:
            closed.append(suffixes)
        group = below[group]
    return closed, after[:n]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The places of all suffixes in ascending order; a suffix that ends sorts before its extensions.

    Symbols are small integers from 0 on.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    groups, smaller = lyndon_groups(text)
    groups.reverse()
    sizes = [len(group) for group in groups]
    group_of = np.empty(n, np.int64)
    group_of[[i for group in groups for i in group]] = np.repeat(np.arange(len(groups)), sizes)
    group_of, free = group_of.tolist(), np.concatenate([[0], np.cumsum(sizes)]).tolist()
    # The suffixes that each one is the next smaller suffix of, as linked lists.
    head, further = [-1] * (n + 1), [-1] * n
    for i, end in enumerate(smaller):
        further[i], head[end] = head[end], i
    order = [-1] * n
    at = n
    for rank in range(n + 1):
        i = head[at]
        while i >= 0:
            group = group_of[i]
            order[free[group]] = i
            free[group] += 1
            i = further[i]
        if rank < n:
            at = order[rank]
    return np.array(order)
