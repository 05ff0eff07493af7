"""A cuckoo filter over 64-bit keys, held in numpy arrays and filled many keys at a time."""

from __future__ import annotations

import numpy as np

from reelhouse.llm.textscan import mix

_SLOTS = 4
_ROUNDS = 500


class CuckooFilter:
    """Answers whether a key may be held: never wrongly no, and wrongly yes about once in 8 000 times.

    Each key leaves a 16-bit tag in one of two buckets.  Tags that find no
    place after many moves go to ``spare``, so none is lost.
    """

    def __init__(self, capacity: int):
        buckets = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / (_SLOTS * 0.7)))))
        self.tags = np.zeros((buckets, _SLOTS), np.uint16)
        self.spare = np.zeros((0, 2), np.int64)

    @classmethod
    def from_bytes(cls, raw: bytes) -> CuckooFilter:
        out, spare = cls(0), int.from_bytes(raw[:8], "little")
        out.spare = np.frombuffer(raw, np.int64, spare * 2, 8).reshape(-1, 2).copy()
        out.tags = np.frombuffer(raw, np.uint16, offset=8 + spare * 16).reshape(-1, _SLOTS).copy()
        return out

    def to_bytes(self) -> bytes:
        return len(self.spare).to_bytes(8, "little") + self.spare.tobytes() + self.tags.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scattered = mix(keys)
        tags = (scattered >> np.uint64(48)).astype(np.int64) | 1
        return tags, (scattered & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def _other(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(tags.astype(np.uint64)) & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def _lowest(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return np.stack([tags, np.minimum(buckets, self._other(tags, buckets))], axis=1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be held."""
        tags, buckets = self._places(keys)
        found = (self.tags[buckets] == tags[:, None]).any(axis=1)
        found |= (self.tags[self._other(tags, buckets)] == tags[:, None]).any(axis=1)
        if len(self.spare):
            spare = {tuple(x) for x in self.spare.tolist()}
            found |= np.array([tuple(x) in spare for x in self._lowest(tags, buckets).tolist()], bool)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Hold distinct keys that are not held yet."""
        tags, buckets = self._places(keys)
        random = np.random.default_rng(7)
        for _ in range(_ROUNDS):
            if not len(tags):
                return
            order = np.argsort(buckets, kind="stable")
            tags, buckets = tags[order], buckets[order]
            rank = np.arange(len(tags)) - np.searchsorted(buckets, buckets)
            taken = self.tags[buckets] != 0
            fits = rank < _SLOTS - taken.sum(axis=1)
            slot = np.argsort(taken, axis=1, kind="stable")[np.arange(len(tags)), np.minimum(rank, _SLOTS - 1)]
            self.tags[buckets[fits], slot[fits]] = tags[fits]
            tags, buckets, first = tags[~fits], buckets[~fits], np.ones(int((~fits).sum()), bool)
            # The first that found its bucket full takes the place of a tag there; that one and the rest move on.
            first[1:] = buckets[1:] != buckets[:-1]
            at, slot = buckets[first], random.integers(0, _SLOTS, int(first.sum()))
            pushed = self.tags[at, slot].astype(np.int64)
            self.tags[at, slot] = tags[first]
            tags = tags.copy()
            tags[first] = pushed
            buckets = self._other(tags, buckets)
        self.spare = np.concatenate([self.spare, self._lowest(tags, buckets)])

    def remove(self, keys: np.ndarray) -> None:
        """Let go of distinct keys that are held."""
        tags, buckets = self._places(keys)
        for tag, bucket, other in zip(tags.tolist(), buckets.tolist(), self._other(tags, buckets).tolist(), strict=True):
            for at in (bucket, other):
                slots = np.flatnonzero(self.tags[at] == tag)
                if len(slots):
                    self.tags[at, slots[0]] = 0
                    break
            else:
                k = np.flatnonzero((self.spare == (tag, min(bucket, other))).all(axis=1))[:1]
                self.spare = np.delete(self.spare, k, axis=0)
