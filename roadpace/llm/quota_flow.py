"""Compute per-source word quotas and fill them at minimum cost from overlapping document pools.

The flow network has one node per source and per combination of sources (a pattern), regardless of document count.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 8


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's cap to the other sources by weight."""
    targets = dict.fromkeys(caps, 0.0)
    sorted_sources = sorted(
        (source for source in caps if weights.get(source, 0) > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in sorted_sources)
    for source in sorted_sources:
        targets[source] = min(
            float(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, Counter]:
    """Return the number of words each pattern supplies to each of its sources in a min-cost max-flow.

    A pattern supplies its words through one arc per eighth of an epoch, and the n-th arc costs n per word, so the
    cost of repetition is convex. All other arcs have zero cost. The shortest augmenting path therefore always starts
    with the cheapest supply arc that can still reach an unfilled quota, so arcs can be saturated in order of cost.
    """
    graph = _ResidualGraph(quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            graph.push(
                pattern,
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH,
            )
    flows = {pattern: Counter() for pattern in sizes}
    for source, suppliers in graph.inflow.items():
        for pattern, n_words in (+suppliers).items():
            flows[pattern][source] = n_words
    return flows


class _ResidualGraph:
    """Residual graph of the current flow. Rerouting a supplier to another of its sources frees a saturated source."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.open = Counter(quotas)
        self.inflow: dict[Source, Counter] = defaultdict(Counter)
        self._dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, n_words: int) -> None:
        """Push as much flow as possible, up to `n_words`, from `pattern` to unfilled quotas."""
        while n_words and (path := self._path(pattern)):
            reverse_arcs = [
                (source, supplier)
                for (_, source), (supplier, _) in zip(path, path[1:], strict=False)
            ]
            last_source = path[-1][1]
            bottleneck = min(
                n_words,
                self.open[last_source],
                *(self.inflow[source][supplier] for source, supplier in reverse_arcs),
            )
            for supplier, source in path:
                self.inflow[source][supplier] += bottleneck
            for source, supplier in reverse_arcs:
                self.inflow[source][supplier] -= bottleneck
            self.open[last_source] -= bottleneck
            n_words -= bottleneck

    def _path(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of a shortest (BFS) path from `pattern` to an unfilled quota, or [] if none."""
        queue = deque([(pattern, source)] for source in pattern)
        visited = set()
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            if self.open[source] > 0:
                return path
            if source not in visited and source not in self._dead_ends:
                visited.add(source)
                queue.extend(
                    [*path, (supplier, neighbour)]
                    for supplier in +self.inflow[source]
                    for neighbour in supplier
                )
        self._dead_ends |= visited
        return []
