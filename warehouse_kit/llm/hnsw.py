"""Hierarchical navigable small-world graph over the unit vectors of one shard."""

from __future__ import annotations

import heapq

import numpy as np


class SmallWorld:
    """Search graph: few vectors on the upper levels for long steps, all of them on level 0."""

    def __init__(self, vectors: np.ndarray, degree: int = 12, beam: int = 40, seed: int = 7):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        self.degree = degree
        levels = np.random.default_rng(seed).exponential(1 / np.log(degree), len(vectors)).astype(int)
        self.links: list[dict[int, np.ndarray]] = [{} for _ in range(int(levels.max(initial=0)) + 1)]
        self.entry, self.top = -1, -1
        for node, level in enumerate(levels.tolist()):
            self._insert(node, level, beam)

    def _insert(self, node: int, level: int, beam: int) -> None:
        start = [self.entry] if self.entry >= 0 else []
        for at in range(self.top, -1, -1):
            found = self._beam(self.vectors[node], start, 1 if at > level else beam, at)
            start = [n for _, n in found]
            if at <= level:
                near = self._spread(found, self.degree)
                self.links[at][node] = near
                for other in near.tolist():
                    self._connect(other, node, at)
        for at in range(self.top + 1, level + 1):
            self.links[at][node] = np.zeros(0, dtype=np.int64)
        if level > self.top:
            self.entry, self.top = node, level

    def _connect(self, node: int, other: int, level: int) -> None:
        near = np.append(self.links[level][node], other)
        limit = self.degree * (2 if level == 0 else 1)
        if len(near) > limit:
            similar = self.vectors[near] @ self.vectors[node]
            order = np.argsort(-similar)
            near = self._spread(list(zip(similar[order].tolist(), near[order].tolist())), limit)
        self.links[level][node] = near

    def _spread(self, found: list[tuple[float, int]], limit: int) -> np.ndarray:
        """Up to ``limit`` neighbours in different directions first, then the nearest of the others."""
        nodes = np.array([n for _, n in found], dtype=np.int64)
        if len(nodes) <= limit:
            return nodes
        among = self.vectors[nodes] @ self.vectors[nodes].T
        chosen: list[int] = []
        hidden = np.full(len(nodes), -2.0, dtype=np.float32)
        for k, (similar, _) in enumerate(found):
            if len(chosen) == limit:
                break
            if hidden[k] < similar:
                chosen.append(k)
                np.maximum(hidden, among[k], out=hidden)
        rest = [k for k in range(len(nodes)) if k not in set(chosen)]
        return nodes[(chosen + rest)[:limit]]

    def _beam(self, query: np.ndarray, start: list[int], beam: int, level: int) -> list[tuple[float, int]]:
        """The ``beam`` best vectors that a search from ``start`` meets, best first."""
        links, vectors = self.links[level], self.vectors
        seen = set(start)
        best = [(float(vectors[n] @ query), n) for n in start]
        heapq.heapify(best)
        ahead = [(-s, n) for s, n in best]
        heapq.heapify(ahead)
        while ahead:
            similar, node = heapq.heappop(ahead)
            if len(best) >= beam and -similar < best[0][0]:
                break
            fresh = [n for n in links[node].tolist() if n not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, n in zip((vectors[fresh] @ query).tolist(), fresh):
                if len(best) < beam:
                    heapq.heappush(best, (s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                else:
                    continue
                heapq.heappush(ahead, (-s, n))
        return sorted(best, reverse=True)

    def within(self, query: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Vectors with a cosine of at least ``least``; the beam widens until it reaches beyond them.

        A group that would take a beam of over a quarter of all vectors is found by looking at each of them.
        """
        if self.entry < 0:
            return np.zeros(0, dtype=np.int64)
        start = [self.entry]
        for level in range(self.top, 0, -1):
            start = [n for _, n in self._beam(query, start, 1, level)]
        while True:
            found = self._beam(query, start, beam, 0)
            if len(found) < beam or found[-1][0] < least:
                return np.array([n for s, n in found if s >= least], dtype=np.int64)
            beam *= 2
            if beam * 4 > len(self.vectors):
                return np.flatnonzero(self.vectors @ query >= least)
