"""A cuckoo filter over 128-bit keys, vectorised: may a key be in a set?  Keys can be taken out again."""

from __future__ import annotations

import numpy as np

SLOTS = 4


class CuckooFilter:
    """Two-byte marks in buckets of four; a key's mark lies in one of two buckets.

    A key that was put in is always found.  Another key is found by mistake about
    once in 8,000 times, so a hit needs an exact look-up and a miss needs none.
    """

    def __init__(self, marks: np.ndarray):
        self.marks = marks

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter holding ``keys``, an array of shape (n, 2) of unsigned 64-bit numbers."""
        buckets = 1 << max(0, int(np.ceil(np.log2(max(len(keys), 1) / (0.8 * SLOTS)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made._put(keys):
                return made
            buckets *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (keys[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        one = (keys[:, 0] & np.uint64(len(self.marks) - 1)).astype(np.int64)
        return mark, one, self._other(mark, one)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.marks) - 1))

    def _put(self, keys: np.ndarray) -> bool:
        """Put all keys in at once; False if some find no place."""
        mark, at, _ = self._places(keys)
        for turn in range(500):
            if not len(mark):
                return True
            order = np.argsort(at, kind="stable")
            mark, at = mark[order], at[order]
            new = np.ones(len(at), bool)
            new[1:] = at[1:] != at[:-1]
            rank = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
            free = self.marks[at] == 0
            fits = rank < free.sum(1)
            slot = np.argsort(~free, axis=1, kind="stable")[np.arange(len(at)), np.minimum(rank, SLOTS - 1)]
            self.marks[at[fits], slot[fits]] = mark[fits]
            mark, at, new = mark[~fits], at[~fits], new[~fits]
            if turn % 2:  # both buckets are full: one waiting mark per bucket takes another's place
                first = np.ones(len(at), bool)
                first[1:] = at[1:] != at[:-1]
                taken = (at[first], np.full(first.sum(), turn // 2 % SLOTS))
                out = self.marks[taken].copy()
                self.marks[taken] = mark[first]
                mark[first] = out
            at = self._other(mark, at)
        return False

    def has(self, keys: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(keys)
        return ((self.marks[one] == mark[:, None]) | (self.marks[two] == mark[:, None])).any(1)

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were put in before, each once."""
        for mark, one, two in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (one, two):
                hit = np.flatnonzero(self.marks[bucket] == mark)
                if len(hit):
                    self.marks[bucket, hit[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.marks.astype("<u2").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy())
