"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction


def jaro(left: str, right: str, halve_transpositions: bool = False) -> Fraction:
    if left == right and (halve_transpositions or not left):
        return Fraction(1)
    max_dist = max(len(left), len(right)) // 2 - 1
    matched = []
    for i, char in enumerate(left):
        if char in right:
            matched += [
                j
                for j, c in enumerate(right)
                if c == char and abs(i - j) <= max_dist and j not in matched
            ][:1]
    if not matched:
        return Fraction(0)
    transpositions = sum(
        right[x] != right[y] for x, y in zip(matched, sorted(matched))
    ) // (2 if halve_transpositions else 1)
    m = len(matched)
    return (
        Fraction(m, len(left))
        + Fraction(m, len(right))
        + Fraction(m - transpositions, m)
    ) / 3


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component using breadth-first search."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        if node not in component_by_node:
            component, frontier = set(), {node}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour for member in frontier for neighbour in neighbours[member]
                } - component
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node
