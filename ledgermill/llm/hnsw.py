"""A hierarchical navigable small-world graph for inner products (Malkov and Yashunin, 2018).

Nodes are numbered in random order and each layer holds a prefix of them, so a layer is a single
adjacency array with one row per node and needs no other bookkeeping. Searches and insertions run
in batches, so every step is vectorized.
"""

import numpy as np

from ledgermill.llm.arrays import get_parent_indices, get_run_offsets

NO_NODE = -1

_BATCH_SIZE = 512
# Beam entry layout, from high to low bits: negated score, node id, 1-bit "expanded" flag.
_FREE_SLOT = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32, scaled so that their inner products cannot overflow."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True).astype(float)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)


def build_layers(vectors: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Return the layers, bottom first, for pre-shuffled vectors. Layer 0 has twice the degree."""
    layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
    layer_size = len(vectors)
    while layer_size := layer_size // max(degree, 2):
        layers.append(np.full((layer_size, degree), NO_NODE, np.int32))
    n_inserted = 1
    while n_inserted < len(vectors):
        batch = np.arange(
            n_inserted, min(len(vectors), n_inserted + min(n_inserted, _BATCH_SIZE))
        )
        nearest = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(layers):
            new_nodes = batch[batch < len(layer)]
            nearest = _beam_search(
                vectors,
                layer,
                vectors[batch],
                nearest,
                beam_width if len(new_nodes) else 1,
            )
            if len(new_nodes):
                _insert_nodes(
                    vectors, layer, new_nodes, nearest[: len(new_nodes)], degree
                )
        n_inserted += len(batch)
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` nodes found per query, best first, padded with ``NO_NODE``."""
    entry_points = np.zeros((len(queries), 1), np.int64)
    for layer in layers[:0:-1]:
        entry_points = _beam_search(vectors, layer, queries, entry_points, 1)
    return _beam_search(vectors, layers[0], queries, entry_points, beam_width)


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    frontier: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Search one layer, expanding the best unexpanded node of each beam until none remains."""
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, NO_NODE] = True
    beams = np.full((len(queries), beam_width), _FREE_SLOT)
    active = np.arange(len(queries))
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], frontier])
        query_ids = active[rows]
        nodes = frontier[rows, columns]
        visited[query_ids, nodes] = True
        score_bits = (-np.einsum("ij,ij->i", vectors[nodes], queries[query_ids])).view(
            np.int32
        )
        candidates = np.full(frontier.shape, _FREE_SLOT)
        # Flip the magnitude bits of negative floats so that integer order matches float order.
        sort_keys = score_bits ^ (score_bits >> 31) & np.iinfo(np.int32).max
        candidates[rows, columns] = sort_keys.astype(np.int64) << 32 | nodes << 1
        merged = np.sort(np.concatenate([beams[active], candidates], axis=1), axis=1)[
            :, :beam_width
        ]

        best_indices = np.arange(len(active)), np.argmin(merged & 1, axis=1)
        best = merged[best_indices]
        merged[best_indices] |= 1
        beams[active] = merged
        is_unexpanded = best & 1 == 0
        active = active[is_unexpanded]
        frontier = layer[best[is_unexpanded] >> 1 & _NODE_MASK]
    return np.where(beams == _FREE_SLOT, NO_NODE, beams >> 1 & _NODE_MASK)


def _insert_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    nodes: np.ndarray,
    nearest: np.ndarray,
    degree: int,
) -> None:
    """Link new nodes bidirectionally to existing nodes and to earlier nodes in the batch."""
    batch_scores = np.where(
        nodes[:, None] > nodes, vectors[nodes] @ vectors[nodes].T, -np.inf
    )
    batch_neighbours = nodes[np.argsort(-batch_scores, axis=1)[:, :degree]]
    batch_neighbours[batch_neighbours >= nodes[:, None]] = NO_NODE
    neighbours = _select_diverse_neighbours(
        vectors, nodes, np.concatenate([nearest, batch_neighbours], axis=1), degree
    )
    layer[nodes, : neighbours.shape[1]] = neighbours

    rows, columns = np.nonzero(neighbours != NO_NODE)
    sources = nodes[rows]
    targets = neighbours[rows, columns]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", vectors[sources], vectors[targets]), targets)
    )
    offsets = get_run_offsets(targets[order])
    max_degree = layer.shape[1]
    row = get_parent_indices(offsets)
    column = np.arange(len(order)) - offsets[row]
    targets = targets[order[offsets[:-1]]]
    reverse_links = np.full(
        (len(targets), min(max_degree, column.max() + 1)), NO_NODE, np.int32
    )
    reverse_links[row[column < max_degree], column[column < max_degree]] = sources[
        order[column < max_degree]
    ]

    links = -np.sort(-np.concatenate([layer[targets], reverse_links], axis=1), axis=1)
    layer[targets] = links[:, :max_degree]
    counts = np.count_nonzero(links != NO_NODE, axis=1)
    rows_to_prune = np.flatnonzero(counts > max_degree)[
        np.argsort(counts[counts > max_degree], kind="stable")
    ]
    for start in range(0, len(rows_to_prune), _BATCH_SIZE):
        batch = rows_to_prune[start : start + _BATCH_SIZE]
        layer[targets[batch]] = _select_diverse_neighbours(
            vectors, targets[batch], links[batch, : counts[batch[-1]]], max_degree
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select neighbours, preferring those closer to the node than to any already selected."""
    rows = np.arange(len(nodes))[:, None]
    scores = (vectors[candidates] @ vectors[nodes][:, :, None])[:, :, 0]
    scores[candidates == NO_NODE] = -np.inf
    order = np.argsort(-scores, axis=1)
    candidates = candidates[rows, order]
    scores = scores[rows, order]
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_pruned = candidates == NO_NODE
    for i in range(candidates.shape[1] - 1):
        is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
    return candidates[
        rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbours]
    ]
