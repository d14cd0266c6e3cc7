"""Iterative graph traversals for the reference model."""

from collections import defaultdict


def find_path_to_root(parents, node):
    """Return the path from a node to its root, or None if the path enters a cycle."""
    path = {}
    while node is not None:
        if node in path:
            return None
        path[node] = None
        node = parents[node]
    return list(path)


def find_descendants(parents):
    """Map each ancestor to its descendants and their distances from it."""
    descendants = defaultdict(dict)
    for node in parents:
        for distance, ancestor in enumerate(
            (find_path_to_root(parents, node) or [])[1:], 1
        ):
            descendants[ancestor][node] = distance
    return descendants


def find_connected_components(edges):
    neighbours = defaultdict(set)
    component_by_node = {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


def find_longest_paths(edges):
    """Map each node to the (length, start node) of its longest incoming path, omitting nodes reachable from a cycle."""
    predecessors = {endpoint: [] for edge in edges for endpoint in edge}
    for source, target in edges:
        predecessors[target].append(source)
    paths = {}
    while ready := [
        node
        for node, preds in predecessors.items()
        if node not in paths and all(p in paths for p in preds)
    ]:
        for node in ready:
            candidates = [
                (paths[source][0] + 1, paths[source][1])
                for source in predecessors[node]
            ]
            paths[node] = min(
                candidates, key=lambda path: (-path[0], path[1]), default=(0, node)
            )
    return paths
