"""Min-cost flow allocation of document words to source quotas within a group of overlapping sources."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

Source = Hashable


def min_cost_max_flow(
    patterns: Sequence[tuple[Sequence[Source], int]],
    quotas: Mapping[Source, int],
    epochs: int,
    steps: int,
) -> list[dict[Source, int]]:
    """Return the number of words each (sources, word count) pattern sends to each source in a min-cost max flow.

    Each pattern can supply its words `epochs` times, split into `steps` equal-capacity arcs per epoch with
    increasing cost. This makes the cost of repetition convex: unused words are allocated first, and repeats are
    spread evenly. All other arcs have zero cost, so successive shortest paths can process the supply arcs in cost
    order and reroute existing flow for free.
    """
    remaining_quota = dict(quotas)
    flows: list[dict[Source, int]] = [
        dict.fromkeys(sources, 0) for sources, _ in patterns
    ]
    patterns_by_source = defaultdict(list)
    for pattern_idx, (sources, _) in enumerate(patterns):
        for source in sources:
            patterns_by_source[source].append(pattern_idx)
    saturated: set[Source] = set()

    def find_augmenting_path(start: int) -> list[tuple[int, Source]]:
        """Return (pattern, source) edges from a source with remaining quota back to `start`, or [] if none exist."""
        predecessors = {
            source: (start, None) for source in flows[start] if source not in saturated
        }
        queue = deque(predecessors)
        while queue:
            source = queue.popleft()
            if remaining_quota[source] > 0:
                path = []
                while not path or path[-1][0] != start:
                    pattern, prev_source = predecessors[source]
                    path.append((pattern, source))
                    source = prev_source
                return path
            for pattern in patterns_by_source[source]:
                if flows[pattern][source]:
                    unvisited = [
                        neighbour
                        for neighbour in flows[pattern]
                        if neighbour not in predecessors and neighbour not in saturated
                    ]
                    predecessors |= dict.fromkeys(unvisited, (pattern, source))
                    queue += unvisited
        saturated.update(predecessors)
        return []

    for step in range(epochs * steps):
        for pattern_idx, (_, num_words) in enumerate(patterns):
            supply = num_words * (step + 1) // steps - num_words * step // steps
            while supply and (path := find_augmenting_path(pattern_idx)):
                reverse_edges = [
                    (pattern, source)
                    for (pattern, _), (_, source) in zip(path, path[1:])
                ]
                bottleneck = min(
                    supply,
                    remaining_quota[path[0][1]],
                    *(flows[pattern][source] for pattern, source in reverse_edges),
                )
                for pattern, source in path:
                    flows[pattern][source] += bottleneck
                for pattern, source in reverse_edges:
                    flows[pattern][source] -= bottleneck
                remaining_quota[path[0][1]] -= bottleneck
                supply -= bottleneck
    return flows
