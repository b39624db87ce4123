"""One vector index shard: a directed proximity graph with robust pruning (Subramanya et al., 2019).

Points are inserted in batches. A greedy search of the current graph finds candidate neighbours,
and pruning drops those occluded by a closer neighbour. The searches in a batch run in lockstep so
that they can be vectorized with numpy.
"""

from dataclasses import dataclass

import numpy as np

from cartload.llm.arrays import ranges, runs

NO_NODE = -1
BATCH_SIZE = 256
NUM_ENTRY_POINTS = 64
EXPANSIONS_PER_STEP = 4

# A beam entry packs the score bits, the node id and an expanded flag into one sortable uint64.
_EMPTY_ENTRY = np.uint64(2**64 - 1)
_EXPANDED_FLAG = np.uint64(1)


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Args:
        degree: The maximum out-degree after pruning. A node may exceed it by 50% between prunes.
        beam: The beam width used to search for candidate neighbours.
        relaxation: An edge is pruned only if a selected neighbour is this many times closer to its
            target. Values above 1 preserve the long-range edges that shorten search paths.
    """

    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build adjacency lists, padded with ``NO_NODE``, for maximum inner product search.

    Pass vectors in descending norm order: high-norm vectors rank first in most searches, and the
    first nodes are the entry points. An extra edge from each node to the next ensures reachability.
    """
    points = _scale_by_max_norm(vectors)
    edges = np.full((len(points), settings.degree * 3 // 2), NO_NODE, np.int32)
    inserted = 1
    while inserted < len(points):
        new_nodes = np.arange(
            inserted, min(inserted + min(inserted, BATCH_SIZE), len(points))
        )
        candidates = _beam_search(
            points[:inserted], edges, points[new_nodes], settings.beam
        )
        edges[new_nodes] = _robust_prune(points, new_nodes, candidates, settings)
        _add_reverse_edges(points, edges, new_nodes, settings)
        inserted += len(new_nodes)
    next_nodes = np.roll(np.arange(len(points), dtype=np.int32), -1)
    return np.column_stack([edges, next_nodes])


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
):
    """Yield each query batch's slice and top ``beam_width`` nodes, padded with ``NO_NODE``."""
    points = _scale_by_max_norm(vectors)
    for start in range(0, len(queries), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        scaled_queries = queries[batch] / np.abs(queries[batch]).max(
            axis=1, keepdims=True
        )
        yield batch, _beam_search(
            points, edges, scaled_queries.astype(np.float32), beam_width
        )


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors so that the largest L2 norm is 1, and cast them to float32."""
    vectors = vectors / np.abs(vectors).max()
    return (vectors / np.linalg.norm(vectors, axis=1).max()).astype(np.float32)


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.vecdot(points, points))[..., None]
    return points / np.maximum(norms, np.finfo(points.dtype).tiny)


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack scores and node ids into beam entries that sort by descending score."""
    bits = scores.view(np.int32)
    sort_keys = (bits ^ (~bits >> 31 & 0x7FFFFFFF)).view(np.uint32)
    return sort_keys.astype(np.uint64) << np.uint64(32) | (2 * nodes).astype(np.uint64)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Expand each query's best unexpanded nodes until its top ``beam_width`` are all expanded."""
    entry_points = np.arange(min(len(points), NUM_ENTRY_POINTS))
    beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    candidates = _encode_beam_entries(queries @ points[entry_points].T, entry_points)
    # The extra column is the slot indexed by the NO_NODE sentinel.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_points] = visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    while len(active):
        beam = np.sort(np.hstack([beams[active], candidates]), axis=1)[:, :beam_width]
        is_unexpanded = beam & _EXPANDED_FLAG == 0
        expansion_rank = np.cumsum(is_unexpanded, axis=1) * is_unexpanded
        candidates = np.full(
            (len(active), EXPANSIONS_PER_STEP, edges.shape[1]), _EMPTY_ENTRY
        )
        for step in range(EXPANSIONS_PER_STEP):
            rows, slots = np.nonzero(expansion_rank == step + 1)
            beam[rows, slots] |= _EXPANDED_FLAG
            neighbours = edges[_decode_node_ids(beam[rows, slots])]
            row_idx, columns = np.nonzero(~visited[active[rows, None], neighbours])
            rows = rows[row_idx]
            nodes = neighbours[row_idx, columns]
            query_ids = active[rows]
            visited[query_ids, nodes] = True
            scores = np.einsum(
                "ij,ij->i", points.take(nodes, 0), queries.take(query_ids, 0)
            )
            candidates[rows, step, columns] = _encode_beam_entries(scores, nodes)
        beams[active] = beam
        is_active = is_unexpanded.any(axis=1)
        active, candidates = (
            active[is_active],
            candidates.reshape(len(active), -1)[is_active],
        )
    return _decode_node_ids(beams)


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours by descending inner product, skipping occluded candidates.

    Occlusion by an already selected neighbour is based on cosine distance. A strict pass selects
    the most diverse edges, and a relaxed pass fills the remaining capacity.
    """
    scores = np.einsum("ijk,ik->ij", points[candidates], points[nodes])
    order = np.argsort(np.where(candidates == NO_NODE, np.inf, -scores), axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    unit_vectors = _l2_normalize(points[candidates])
    distances = 1 - np.einsum("ijk,ik->ij", unit_vectors, _l2_normalize(points[nodes]))
    pairwise_dist = 1 - unit_vectors @ unit_vectors.transpose(0, 2, 1).copy()

    is_selected = np.zeros(candidates.shape, bool)
    degrees = np.zeros(len(nodes), int)
    # For unit vectors, cosine distance is proportional to squared Euclidean distance.
    for factor in (1.0, settings.relaxation**2):
        min_dist = np.full(candidates.shape, np.inf, np.float32)
        for i in range(candidates.shape[1]):
            is_eligible = (degrees < settings.degree) & (candidates[:, i] != NO_NODE)
            is_new = (
                is_eligible
                & ~is_selected[:, i]
                & (factor * min_dist[:, i] > distances[:, i])
            )
            degrees += is_new
            is_selected[:, i] |= is_new
            rows = np.flatnonzero(is_selected[:, i])
            min_dist[rows] = np.minimum(min_dist[rows], pairwise_dist[rows, i])

    edges = np.full((len(nodes), settings.degree * 3 // 2), NO_NODE, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = candidates[is_selected]
    return edges


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges for a batch of new nodes, and prune adjacency lists that overflow."""
    rows, columns = np.nonzero(edges[batch] != NO_NODE)
    targets = edges[batch[rows], columns]
    order = np.argsort(targets, kind="stable")
    run_starts, counts = runs(targets[order])
    nodes = targets[order[run_starts]]
    capacity = edges.shape[1]
    degrees = (edges[nodes] != NO_NODE).sum(axis=1)

    padded = np.pad(edges[nodes], ((0, 0), (0, counts.max())), constant_values=NO_NODE)
    padded[np.repeat(np.arange(len(nodes)), counts), ranges(degrees, counts)] = batch[
        rows[order]
    ]
    edges[nodes] = padded[:, :capacity]
    overflow_rows = np.flatnonzero(degrees + counts > capacity)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        chunk = overflow_rows[start : start + BATCH_SIZE]
        candidates = padded[chunk, : (degrees + counts)[chunk].max()]
        edges[nodes[chunk]] = _robust_prune(points, nodes[chunk], candidates, settings)
