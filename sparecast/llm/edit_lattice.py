"""Find the minimum-cost edits that make a conversation's roles alternate, using bidirectional Dijkstra.

The lattice has one column per turn, each with one node per state of the grammar ``(system? (user assistant)+)?``.
Keeping a turn, changing its role or deleting it advances to the next column; inserting a turn stays in the same column.
A path's audit is the concatenation of its edge letters.

A pattern encodes each turn as one character: ``s``, ``u`` or ``a`` for system, user or assistant and ``o`` for any other
role, in upper case if the turn is truncated, or ``x`` if it must be deleted. A final ``$`` ends the conversation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from heapq import heappop, heappush
from itertools import product
from typing import NamedTuple

# Grammar states, which track the role of the most recent turn.
STATES = START, SYSTEM, USER, ASSISTANT, END = range(5)
N_STATES = len(STATES)
NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

OTHER_ROLE, DOOMED, CLOSING = "o", "x", "$"
KEEP, REROLE, DELETE, INSERT = "KRDI"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; ``truncated`` is a penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "costs must not be negative, and inserting must not be free"
            )


class Edge(NamedTuple):
    """A state transition into the next column, or within the same column when ``advance`` is 0."""

    source: int
    target: int
    cost: int
    letter: str
    advance: int = 1


class Path(NamedTuple):
    """A lattice path, ordered by cost and then by audit."""

    cost: float
    audit: str


NO_PATH = Path(math.inf, "")


class Lattice:
    """A weighted directed graph built from columns of edges. A node's id is ``column * N_STATES + state``."""

    def __init__(self, columns: Sequence[Sequence[Edge]]):
        self.n_columns = len(columns)
        self._leaving = defaultdict(list)
        self._entering = defaultdict(list)
        for column, edges in enumerate(columns):
            for source, target, cost, letter, advance in edges:
                tail = column * N_STATES + source
                head = (column + advance) * N_STATES + target
                self._leaving[tail].append((head, cost, letter))
                self._entering[head].append((tail, cost, letter))

    @classmethod
    def of_pattern(cls, pattern: str, costs: EditCosts) -> Lattice:
        return cls([_build_edit_edges(kind, costs) for kind in pattern])

    @classmethod
    def of_crossings(cls, columns: Sequence[Sequence[Sequence[int]]]) -> Lattice:
        """Build a coarser lattice whose columns are the ``crossings`` of finer ones. Edge letters preserve audit order."""
        return cls(
            [
                [Edge(*transition, chr(rank)) for rank, transition in enumerate(column)]
                for column in columns
            ]
        )

    def cheapest(self, source: int, target: int) -> Path:
        """Return the shortest path from ``source`` before the first column to ``target`` after the last.

        The forward and backward searches settle nodes in cost order. On ties, each takes the node closer to its own
        origin first, since a zero-cost edge may still improve the audit of a farther one. When an edge reaches a node
        seen by the other search, the two audits are concatenated. The searches continue until the sum of their minimum
        heap costs exceeds the best path's cost, so every equal-cost path is considered.
        """
        target_node = self.n_columns * N_STATES + target
        labels = ({source: (0, "")}, {target_node: (0, "")})
        heaps = ([(0, source)], [(0, -target_node)])
        best = NO_PATH
        while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best.cost:
            reverse = heaps[1][0][0] < heaps[0][0][0]
            active_labels = labels[reverse]
            opposite_labels = labels[not reverse]
            edges = self._entering if reverse else self._leaving
            queued_cost, node = map(abs, heappop(heaps[reverse]))
            node_cost, node_audit = active_labels[node]
            if queued_cost > node_cost:
                continue
            for neighbour, edge_cost, letter in edges[node]:
                cost = node_cost + edge_cost
                audit = letter + node_audit if reverse else node_audit + letter
                current_label = active_labels.get(neighbour, NO_PATH)
                if cost < current_label[0]:
                    heappush(
                        heaps[reverse], (cost, -neighbour if reverse else neighbour)
                    )
                active_labels[neighbour] = min(current_label, (cost, audit))
                if neighbour in opposite_labels:
                    opposite_cost, opposite_audit = opposite_labels[neighbour]
                    best = min(
                        best,
                        Path(
                            cost + opposite_cost,
                            (
                                opposite_audit + audit
                                if reverse
                                else audit + opposite_audit
                            ),
                        ),
                    )
        return best

    def follow(self, source: int, audit: str) -> list[tuple[int, int]]:
        """Replay ``audit`` from ``source`` and return the (column, state) of each node, including both endpoints."""
        nodes = [source]
        for audit_letter in audit:
            nodes.append(
                next(
                    head
                    for head, _, letter in self._leaving[nodes[-1]]
                    if letter == audit_letter
                )
            )
        return [divmod(node, N_STATES) for node in nodes]

    def crossings(self) -> list[tuple[int, int, int]]:
        """Return (source, target, cost) of the shortest path for every connected pair of states, sorted by audit."""
        paths = [
            (self.cheapest(*endpoints), endpoints)
            for endpoints in product(STATES, STATES)
        ]
        return [
            (*endpoints, path.cost)
            for path, endpoints in sorted(paths, key=lambda item: item[0].audit)
            if path != NO_PATH
        ]


@cache
def _build_edit_edges(kind: str, costs: EditCosts) -> list[Edge]:
    """Build the edges of the lattice column for one pattern character."""
    edges = [
        Edge(state, next_state, costs.insert, INSERT, advance=0)
        for state, next_state in NEXT_STATE.items()
    ]
    if kind == CLOSING:
        return [*edges, Edge(START, END, 0, CLOSING), Edge(ASSISTANT, END, 0, CLOSING)]
    edges += [Edge(state, state, costs.delete, DELETE) for state in NEXT_STATE]
    if kind != DOOMED:
        penalty = costs.truncated * kind.isupper()
        role_state = ROLE_STATES.get(kind.lower())
        edges += [
            Edge(state, next_state, costs.rerole + penalty, REROLE)
            for state, next_state in NEXT_STATE.items()
        ]
        edges += [
            Edge(state, next_state, penalty, KEEP)
            for state, next_state in (*NEXT_STATE.items(), (START, SYSTEM))
            if next_state == role_state
        ]
    return edges
