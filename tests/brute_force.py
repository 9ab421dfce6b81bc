"""Brute-force reference implementations of the similarity and graph algorithms."""

from collections import defaultdict
from itertools import combinations


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def find_edit_distance_pairs(texts):
    """Return ``(a, b, distance)`` for all pairs with an edit distance of at most 2."""
    pairs = (
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    )
    return [
        (a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= 2
    ]


def find_trigram_similar_pairs(texts, threshold):
    """Return the trigram Jaccard similarity of every pair scoring at least ``threshold``."""
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(trigrams), 2)
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(start, adjacency):
    """Return the hop count from ``start`` to every reachable node, including itself."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(nodes, adjacency):
    components, visited = [], set()
    for node in nodes:
        if node not in visited:
            components.append(frozenset(shortest_path_lengths(node, adjacency)))
            visited |= components[-1]
    return components
