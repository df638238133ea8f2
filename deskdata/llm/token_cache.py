"""Token ids of recurring text spans, each encoded once while it is remembered."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from deskdata.llm.text import ragged


class TokenCache:
    """Looks spans up by hash and passes the unknown ones to ``encode`` (list of strings to list of id lists).

    It remembers at most ``most`` spans, then starts anew. Hashes are kept
    sorted in an array, so a remembered span takes 16 bytes and 4 for each id.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 600_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.known, self.places = np.empty(0, np.int64), np.empty(0, np.int32)
        self.starts, self.pool = np.zeros(1 << 12, np.int32), np.zeros(1 << 14, np.int32)

    def _add(self, hashes: np.ndarray, encoded: list[list[int]]) -> None:
        """Remember new spans; their places follow those of the spans before."""
        n, used = len(self.known), int(self.starts[len(self.known)])
        ends = used + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        while n + len(hashes) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while ends[-1] > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.starts[n + 1 : n + 1 + len(hashes)] = ends
        self.pool[used : ends[-1]] = [i for ids in encoded for i in ids]
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.places = np.insert(self.places, at, (n + order).astype(np.int32))

    def ids(self, hashes: np.ndarray, strings: Callable[[np.ndarray], pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """All spans' ids in a row, and how many each span has. ``strings`` gives the spans at some positions."""
        if not len(hashes):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        coded = pa.array(hashes.view(np.int64)).dictionary_encode()
        own, index = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        at = np.searchsorted(self.known, own)
        found = np.zeros(len(own), bool)
        found[at < len(self.known)] = self.known[at[at < len(self.known)]] == own[at < len(self.known)]
        if len(self.known) and len(self.known) + np.count_nonzero(~found) > self.most:
            self.forget()
            found[:] = False
        places = np.empty(len(own), np.int64)
        places[found] = self.places[at[found]]
        if len(new := np.flatnonzero(~found)):
            first = np.empty(len(own), np.int64)
            first[index[::-1]] = np.arange(len(index))[::-1]
            places[new] = len(self.known) + np.arange(len(new))
            self._add(own[new], self.encode(strings(first[new]).to_pylist()))
        at = places[index]
        lengths = (self.starts[at + 1] - self.starts[at]).astype(np.int64)
        return self.pool[ragged(self.starts[at].astype(np.int64), lengths)], lengths
