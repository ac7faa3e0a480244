"""Suffix arrays by linear grouping.

Every suffix belongs to the group of its Lyndon prefix, the longest prefix smaller than
all its own suffixes. Groups are found in descending order: a finished group extends the
prefixes of those suffixes that stand right before its members, skipping greater ones by
pointers to the previous smaller group. The groups then fill the array from the front,
each placed suffix putting the ones before it at the head of their groups. Every suffix is
handled a constant number of times on average, and nothing is renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in ascending order.

    ``text`` has non-negative integers; its end counts as smaller than any of them.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(text, kind="stable")
    values = text[order]
    heads = np.flatnonzero(np.diff(values, prepend=-1))
    sizes = np.diff(np.append(heads, n))
    group = np.empty(n, dtype=np.int64)
    group[order] = np.repeat(heads, sizes)
    group = group.tolist() + [-1]  # the place before the first suffix, index -1, is below every group
    size, members, below = [0] * (n + 1), {}, {}
    listed = order.tolist()
    for head, count in zip(heads.tolist(), sizes.tolist()):
        size[head] = count
        members[head] = listed[head : head + count]
        below[head + count] = head  # a group is found by the place behind it

    smaller = [-1] * n
    end = n
    while end > 0:
        head = below[end]
        reached, times = [], []
        last = -2
        for i in members.pop(head):
            if group[i] != head:
                continue
            j = i - 1
            while group[j] >= head:
                j = smaller[j]
            smaller[i] = j
            if j == last:
                times[-1] += 1
            elif j >= 0:
                reached.append(j)
                times.append(1)
                last = j
        if len(reached) == 1:
            _split(group, size, members, below, group[reached[0]], reached)
        elif reached:
            parts: dict[tuple[int, int], list[int]] = {}
            for j, count in zip(reached, times):
                parts.setdefault((-count, group[j]), []).append(j)
            for key in sorted(parts) if len(parts) > 1 else parts:
                _split(group, size, members, below, key[1], parts[key])
        end = head

    out, free = [-1] * n, list(range(n))
    placed = bytearray(n + 1)
    placed[n] = 1  # stands for the place before the first suffix
    at, i = -1, n
    while True:
        j = i - 1
        while not placed[j]:
            head = group[j]
            out[free[head]] = j
            free[head] += 1
            placed[j] = 1
            j = smaller[j]
        at += 1
        if at == n:
            return np.array(out, dtype=np.int64)
        i = out[at]


def _split(group: list[int], size: list[int], members: dict, below: dict, old: int, moved: list[int]) -> None:
    """Move suffixes to a new group right behind what is left of their old one."""
    rest = size[old] - len(moved)
    if not rest:
        return
    new = old + rest
    size[old], size[new] = rest, len(moved)
    below[new + len(moved)], below[new] = new, old
    members[new] = moved
    for j in moved:
        group[j] = new
