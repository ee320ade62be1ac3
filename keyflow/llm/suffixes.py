"""Suffix arrays in linear time, by groups of suffixes that begin with the same Lyndon word."""

from __future__ import annotations

from itertools import groupby

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (integers) in lexicographic order.

    The longest Lyndon word that a suffix begins with ends where the next smaller suffix
    starts. Groups are taken from the highest to the lowest; by then a group holds all
    suffixes with one such word. Each member lengthens the word of the nearest suffix
    before it that lies in a lower group; that suffix moves to a new group right above its
    old one. In the end every suffix takes the next free place of its group, in the order
    of the suffixes that follow the words, so no group is ever sorted or named again.
    """
    values, ranks = np.unique(text, return_inverse=True)
    group = [*(ranks + 1).tolist(), 0]  # the empty suffix is the lowest
    members: list[list[int]] = [[] for _ in range(len(values) + 1)]
    for suffix, own in enumerate(group):
        members[own].append(suffix)
    below, above = [*range(-1, len(values))], [*range(1, len(values) + 2)]
    above[-1] = -1
    lower = _split_groups(group, members, below, above)
    return np.array(_emit(group, above, lower)[1:], np.int64)


def _split_groups(group: list[int], members: list[list[int]], below: list[int], above: list[int]) -> list[int]:
    """Split the groups until each stands for one Lyndon word. Returns for each suffix the
    nearest one before it in a lower group, or -1."""
    lower, done = [-1] * len(group), [False] * len(group)
    current = len(members) - 1
    while current > 0:
        extended = []
        for i in members[current]:
            if group[i] == current:  # else it has moved on
                j = i - 1
                while done[j]:  # place -1 is the empty suffix, which is never done
                    j = lower[j]
                lower[i], done[i] = j, True
                if j >= 0:
                    extended.append(j)
        moves: dict[tuple[int, int], list[int]] = {}
        for j, same in groupby(extended):
            moves.setdefault((len(list(same)), group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):  # the most lengthened end up highest
            new, high = len(members), above[old]
            members.append(moves[times, old])
            for j in members[new]:
                group[j] = new
            below.append(old)
            above.append(high)
            above[old] = below[high] = new
        current = below[current]
    return lower


def _emit(group: list[int], above: list[int], lower: list[int]) -> list[int]:
    sizes, place = np.bincount(group, minlength=len(above)).tolist(), [0] * len(above)
    current = filled = 0
    while current >= 0:
        place[current] = filled
        filled += sizes[current]
        current = above[current]
    order = [len(group) - 1] * len(group)
    for suffix in order:  # filled ahead of the loop
        j, stop = suffix - 1, lower[suffix]
        while j != stop:
            own = group[j]
            order[place[own]] = j
            place[own] += 1
            j = lower[j]
    return order
