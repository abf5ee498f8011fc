"""Brute-force reference implementations of the library's distributed operations."""

from collections import defaultdict
from collections.abc import Iterable


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def find_components(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
