"""The cheapest edits that turn a run of chat rows into a well-formed conversation.

A well-formed conversation is empty, or an optional system row followed by pairs
of a user and an assistant row.  What has been built so far is in one of four
states; an edit leads from one to another.  Runs of rows are items of a deduction
system: "rows i to k can lead from state p to state q at this cost, by these edits"
follows from such items for i to j and for j to k.  An agenda pops items in the
order of cost, rows covered and edits, so the first item popped for a run and its
states is the lightest there is (Knuth's generalisation of Dijkstra's method).

Edits are written as initials in row order: K keep, R change the role, D delete, I
insert an empty row.  Of two ways with the same cost, the one with the smaller
initials in ASCII order wins.
"""

from __future__ import annotations

import heapq
from functools import cache

#: After nothing, a system row, a user row and an assistant row; a conversation may end in the first and last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5  # a truncated row that stays

#: Lightest ways through a run: {(state before, state after): (cost, edits)}.
Links = dict[tuple[int, int], tuple[int, str]]

_TURN = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}


@cache
def row_links(role: str, fault: str) -> Links:
    """The edits of one row: ``role`` is its role's initial, ``fault`` b(lank), d(uplicate), t(runcated) or -."""
    links = {(state, state): (COSTS["D"], "D") for state in range(4)}
    if fault in "bd":
        return links
    stays = TRUNCATED if fault == "t" else 0
    for before, after in _TURN.items():
        kept = role == "ua"[after == ASSISTANT]
        links[before, after] = (COSTS["K"] + stays, "K") if kept else (COSTS["R"] + stays, "R")
    if role == "s":
        links[NOTHING, SYSTEM] = (COSTS["K"] + stays, "K")
    return links


def lightest(parts: list[Links], before: tuple[int, ...] = tuple(range(4))) -> Links:
    """The lightest ways through all ``parts`` in turn from each state in ``before``, inserting rows anywhere."""
    found: Links = {}
    ways = [[[(q, *way) for (p, q), way in part.items() if p == state] for state in range(4)] for part in parts]
    for start in before:
        agenda, popped = [(0, 0, "", start)], set()
        while agenda:
            cost, done, edits, state = heapq.heappop(agenda)
            if (done, state) in popped:
                continue
            popped.add((done, state))
            if done < len(parts):
                for after, more, way in ways[done][state]:
                    heapq.heappush(agenda, (cost + more, done + 1, edits + way, after))
            else:
                found[start, state] = (cost, edits)
            heapq.heappush(agenda, (cost + COSTS["I"], done, edits + "I", _TURN[state]))
    return found


def whole(links: Links) -> tuple[int, str]:
    """Cost and edits of the cheapest well-formed conversation among the ways through all its rows."""
    return min(links[NOTHING, state] for state in (NOTHING, ASSISTANT) if (NOTHING, state) in links)
