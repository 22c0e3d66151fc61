"""A plain repair of one conversation: the cheapest edits by uniform-cost search over whole edit strings."""

from __future__ import annotations

import hashlib
import heapq
import re

LEGAL = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    found, seen = [], set()
    for _, role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not ink else "duplicate" if (role, text) in seen
                     else None if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def report(rows):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of sorted (turn, role, text) rows."""
    found = faults(rows)
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, kept = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(2, "I", 0, w, (NAMES[w], "")) for w in "ua"]
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, kept))
            _, role, text = rows[at]
            if found[at] in (None, "truncated"):
                extra = int(found[at] == "truncated")
                steps += [(2 + extra, "R", 1, w, (NAMES[w], text)) for w in "ua"] + [(extra, "K", 1, role[:1], (role, text))]
        for price, letter, taken, initial, turn in steps:
            if state in LEGAL.get(initial, {}):
                heapq.heappush(heap, (cost + price, audit + letter, at + taken, LEGAL[initial][state], kept + (turn,)))
    turns = [t for t, _, _ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *[found.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())
