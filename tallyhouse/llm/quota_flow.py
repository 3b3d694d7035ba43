"""Compute source quotas and allocate words to them, using totals rather than documents.

The flow network has one node per membership pattern and one per source. A pattern supplies its
words once per pass, at a cost that increases with each repetition step, and has a zero-cost edge to
each of its sources. Each data source acts as a sink whose capacity is its quota.
"""

from collections import deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

# The repetition cost is piecewise linear, with this many steps per pass.
STEPS_PER_PASS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_passes: int,
) -> dict[Source, Fraction]:
    """Split the budget by weight, redistributing excess over `max_passes` times a source's size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        fair_share = remaining_budget * positive_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_passes * sizes[source]))
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate as many words as possible from patterns to sources, with minimal repetition.

    Uses the successive shortest path algorithm. Only the supply edges have a cost, so the shortest
    paths start at the lowest repetition step that can still reach an unfilled quota. The flow is
    therefore optimal for any convex cost function shared by all patterns.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            supplied = sum(network.flow[pattern].values())
            network.spare[pattern] = size * step // STEPS_PER_PASS - supplied
        unreachable: set[Source] = set()
        for source in quotas:
            while network.lacking[source] and source not in unreachable:
                unreachable |= network.feed(source, unreachable)
    return network.flow


class _FlowNetwork:
    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self.spare = dict.fromkeys(sizes, 0)
        self.lacking = dict(quotas)
        self.patterns_of: dict[Source, list[Pattern]] = {
            source: [] for source in quotas
        }
        for pattern in sizes:
            for source in pattern:
                self.patterns_of[source].append(pattern)

    def feed(self, sink: Source, unreachable: set[Source]) -> set[Source]:
        """Find augmenting paths to `sink` by breadth-first search and push flow along them.

        A path may reroute words from another source if that source receives replacements. If no
        flow is pushed, return the visited sources, none of which can be reached from spare supply.
        Otherwise return an empty set.
        """
        initial_demand = self.lacking[sink]
        paths = {sink: []}
        queue = deque([sink])
        while queue and self.lacking[sink]:
            recipient = queue.popleft()
            for pattern in self.patterns_of[recipient]:
                if self.spare[pattern]:
                    self._send(pattern, recipient, paths[recipient], sink)
                for donor, amount in self.flow[pattern].items():
                    if amount and donor not in paths and donor not in unreachable:
                        paths[donor] = [(pattern, donor, recipient), *paths[recipient]]
                        queue.append(donor)
        return set(paths) if self.lacking[sink] == initial_demand else set()

    def _send(
        self, pattern: Pattern, first_recipient: Source, path: list[tuple], sink: Source
    ) -> None:
        residual_capacities = [
            self.flow[shared_pattern][donor] for shared_pattern, donor, _ in path
        ]
        amount = min(self.spare[pattern], self.lacking[sink], *residual_capacities)
        self.spare[pattern] -= amount
        self.flow[pattern][first_recipient] += amount
        for shared_pattern, donor, recipient in path:
            self.flow[shared_pattern][donor] -= amount
            self.flow[shared_pattern][recipient] += amount
        self.lacking[sink] -= amount
