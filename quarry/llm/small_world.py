"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16


def _top(similar: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest values of each row, largest first."""
    n = min(n, similar.shape[1])
    part = np.argpartition(-similar, n - 1, axis=1)[:, :n]
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(similar, part, 1), axis=1, kind="stable"), 1)


class SmallWorld:
    """Layers of nearest-neighbour graphs; each holds a sixteenth of the nodes of the one below.

    ``layers`` has, from the top down, the node numbers of a layer and, for each, its neighbours (-1: none).
    """

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]] | None = None, beam: int = 48):
        """Build the graph of ``vectors``, or take up one whose ``layers`` were built before."""
        self.vectors = vectors.astype(np.float32)
        if layers:
            self.layers = layers
            return
        order = np.random.default_rng(0).permutation(len(vectors))
        sizes = [len(order)]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        self.layers = []
        for size in reversed(sizes):
            self.layers.append((order[:size], np.full((size, 2 * NEIGHBOURS), -1, np.int32)))
            self._link(beam)

    def _link(self, beam: int) -> None:
        """Insert the nodes of the lowest layer in growing batches, each linked to what came before and to itself."""
        nodes, links = self.layers[-1]
        done = 0
        while done < len(nodes):
            new = np.arange(done, min(len(nodes), max(2 * done, 256), done + 1024))
            queries = self.vectors[nodes[new]]
            within = queries @ queries.T
            np.fill_diagonal(within, -2)
            near = _top(within, NEIGHBOURS)
            found, similar = new[near], np.take_along_axis(within, near, 1)
            if done:
                ids, close = self._search(queries, beam, done)
                found, similar = np.hstack([found, ids]), np.hstack([similar, close])
            chosen = self._spread(found, similar, nodes, NEIGHBOURS)
            links[new, :NEIGHBOURS] = chosen
            self._link_back(new, chosen, nodes, links)
            done = int(new[-1]) + 1

    def _spread(self, found: np.ndarray, similar: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates those closer to the row's node than to a candidate chosen before, nearest first."""
        order = np.argsort(-np.where(found < 0, -3, similar), axis=1, kind="stable")
        found, similar = np.take_along_axis(found, order, 1), np.take_along_axis(similar, order, 1)
        points = self.vectors[nodes[np.maximum(found, 0)]]
        between = points @ points.transpose(0, 2, 1)
        keep = np.zeros(found.shape, bool)
        for j in range(found.shape[1]):
            shadowed = (keep[:, :j] & (between[:, j, :j] > similar[:, j, None])).any(axis=1)
            keep[:, j] = ~shadowed & (found[:, j] >= 0) & (keep[:, :j].sum(axis=1) < most)
        out = np.full((len(found), most), -1, np.int64)
        row, column = np.nonzero(keep)
        out[row, (keep.cumsum(axis=1) - 1)[row, column]] = found[row, column]
        return out

    def _link_back(self, new: np.ndarray, chosen: np.ndarray, nodes: np.ndarray, links: np.ndarray) -> None:
        """Give each chosen neighbour a link to the new node, and thin out its links where they are too many."""
        to, back = chosen.ravel(), np.repeat(new, chosen.shape[1])
        to, back = to[to >= 0], back[to >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[nodes[to]], self.vectors[nodes[back]]), to))
        to, back = to[order], back[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        nth = np.arange(len(to)) - np.repeat(first, counts)
        row = np.repeat(np.arange(len(targets)), counts)
        wide = np.full((len(targets), 2 * NEIGHBOURS), -1, np.int64)
        wide[row[nth < wide.shape[1]], nth[nth < wide.shape[1]]] = back[nth < wide.shape[1]]
        for at in range(0, len(targets), 1024):
            t = targets[at:at + 1024]
            found = np.hstack([links[t], wide[at:at + 1024]])
            similar = np.einsum("ijk,ik->ij", self.vectors[nodes[np.maximum(found, 0)]], self.vectors[nodes[t]])
            links[t] = self._spread(found, similar, nodes, 2 * NEIGHBOURS)

    def _descend(self, queries: np.ndarray, layers: int) -> np.ndarray:
        """Entry points for a layer: the nearest nodes of the layer above, as places in its node list."""
        entry = _top(queries @ self.vectors[self.layers[0][0]].T, 4)
        for layer in range(1, layers):
            entry, _ = self._beam(queries, entry, layer, 8, len(self.layers[layer][0]))
            entry = np.maximum(entry[:, :4], 0)
        return entry

    def _search(self, queries: np.ndarray, beam: int, known: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places in the lowest layer's node list and similarities, nearest first; -1 pads."""
        last = len(self.layers) - 1
        known = known or len(self.layers[last][0])
        # Layers share the start of one node order, so a place above is the same place below.
        entry = self._descend(queries, last) if last else np.zeros((len(queries), 1), np.int64)
        return self._beam(queries, np.where(entry < known, entry, 0), last, beam, known)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, layer: int, beam: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        nodes, links = self.layers[layer]
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), known + 1), bool)
        ids = np.full((len(queries), beam), -1, np.int64)
        similar = np.full((len(queries), beam), -2, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        ahead = entry
        live = np.arange(len(queries))
        while len(live):
            at = rows[:len(live)]
            # A node reached twice in one step counts once.
            ahead = np.sort(ahead, axis=1)
            fresh = (ahead >= 0) & ~seen[live[:, None], ahead]
            fresh[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]
            seen[live[:, None], np.where(fresh, ahead, known)] = True
            close = np.where(fresh, np.einsum("ijk,ik->ij", self.vectors[nodes[np.maximum(ahead, 0)]], queries[live]), -2)
            all_ids, all_close = np.hstack([ids[live], np.where(fresh, ahead, -1)]), np.hstack([similar[live], close])
            all_open = np.hstack([open_[live], fresh])
            top = _top(all_close, beam)
            ids[live], similar[live], now = all_ids[at, top], all_close[at, top], all_open[at, top]
            # Expand the four nearest open nodes of each beam.
            next_ = now & (now.cumsum(axis=1) <= 4)
            open_[live] = now & ~next_
            going = next_.any(axis=1)
            order = np.argsort(~next_[going], axis=1, kind="stable")[:, :4]
            live_next = live[going]
            chosen = np.where(np.take_along_axis(next_[going], order, 1), np.take_along_axis(ids[live_next], order, 1), -1)
            ahead = np.where(chosen[:, :, None] >= 0, links[np.maximum(chosen, 0)], -1).reshape(len(live_next), links.shape[1] * chosen.shape[1])
            live = live_next
        return ids, similar

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (query, node) of similarity ``least`` or more, and the queries whose beam may have been too narrow."""
        ids, similar = self._search(queries.astype(np.float32), beam)
        hit = (similar >= least) & (ids >= 0)
        query, column = np.nonzero(hit)
        return query, self.layers[-1][0][ids[query, column]], np.flatnonzero(hit.all(axis=1) & (ids.shape[1] < len(self.vectors)))
