"""A minimum-cost maximum-flow solver for small networks with integer capacities and costs."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Edge(NamedTuple):
    """A directed edge from ``tail`` to ``head`` with a ``capacity`` and a non-negative ``cost`` per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def solve_min_cost_flow(
    edges: Sequence[Edge], source: Hashable, sink: Hashable
) -> list[int]:
    """Return the flow on each edge. Each phase saturates all minimum-cost augmenting paths with the fewest edges."""
    # In the residual graph, arc 2n is edge n and arc 2n + 1 is its reverse.
    heads = [endpoint for edge in edges for endpoint in (edge.head, edge.tail)]
    costs = [cost for edge in edges for cost in (edge.cost, -edge.cost)]
    residual = [capacity for edge in edges for capacity in (edge.capacity, 0)]
    outgoing = defaultdict(list)
    for arc in range(len(heads)):
        outgoing[heads[arc ^ 1]].append(arc)

    def get_distance_via(arc: int) -> tuple[int, int]:
        cost, hops = distances[heads[arc ^ 1]]
        return cost + costs[arc], hops + 1

    while True:
        distances, queue = {source: (0, 0)}, deque([source])
        while queue:
            for arc in outgoing[queue.popleft()]:
                if residual[arc] and get_distance_via(arc) < distances.get(
                    heads[arc], (math.inf,)
                ):
                    distances[heads[arc]] = get_distance_via(arc)
                    queue.append(heads[arc])
        if sink not in distances:
            return residual[1::2]

        admissible = {
            node: [
                a
                for a in outgoing[node]
                if get_distance_via(a) == distances.get(heads[a])
            ]
            for node in distances
        }
        path: list[int] = []
        while admissible[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc], residual[arc ^ 1] = (
                        residual[arc] - bottleneck,
                        residual[arc ^ 1] + bottleneck,
                    )
                path = []
            elif not admissible[node]:
                admissible[heads[path.pop() ^ 1]].pop()
            elif residual[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()
