"""Exact counters for short lists of ids: counting quotient filters over numpy arrays.

A list of ids is packed into one number of fixed length, and an invertible permutation spreads
the numbers evenly. The top bits of a number, its quotient, name the run that it belongs to. The run
keeps all other bits, the remainder, in sorted order with a count. So nothing is lost, and filters of
different shards merge run by run.
"""

from __future__ import annotations

from math import ceil

import numpy as np

ROUNDS = 4
# Ranges of quotients that are merged one after the other.
RANGES = 16
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values + np.uint64(seed)) * ODD
    return (values ^ (values >> np.uint64(32))) * ODD


class Packing:
    """How ``length`` ids of ``width`` bits share a number, and which part of it is the quotient.

    The number lies in limbs of equal size of up to 64 bits. The first one has the highest bits.
    """

    def __init__(self, length: int, width: int, quotient: int):
        self.length, self.width = length, width
        self.limbs = max(2, ceil(length * width / 64))
        self.bits = ceil(length * width / self.limbs)
        self.mask = np.uint64(2 ** self.bits - 1)
        # Two short limbs are sorted as one.
        self.joined = self.limbs == 2 and 2 * self.bits <= 64
        self.top_bits = 2 * self.bits if self.joined else self.bits
        self.quotient = min(quotient, self.top_bits)
        self.shift = np.uint64(self.top_bits - self.quotient)

    def pack(self, ids: list[np.ndarray]) -> list[np.ndarray]:
        """The permuted numbers of the lists whose k-th ids are ``ids[k]``."""
        limbs = [np.zeros(len(ids[0]), np.uint64) for _ in range(self.limbs)]
        for k, column in enumerate(ids):
            limb, at = divmod(k * self.width, self.bits)
            column = column.astype(np.uint64)
            limbs[limb] |= (column << np.uint64(at)) & self.mask
            if at + self.width > self.bits:
                limbs[limb + 1] |= column >> np.uint64(self.bits - at)
        for step in range(ROUNDS * self.limbs):
            self.stir(limbs, step)
        return [(limbs[0] << np.uint64(self.bits)) | limbs[1]] if self.joined else limbs

    def unpack(self, number: list[np.ndarray]) -> list[np.ndarray]:
        limbs = [number[0] >> np.uint64(self.bits), number[0] & self.mask] if self.joined else [n.copy() for n in number]
        for step in reversed(range(ROUNDS * self.limbs)):
            self.stir(limbs, step)
        out = []
        for k in range(self.length):
            limb, at = divmod(k * self.width, self.bits)
            column = limbs[limb] >> np.uint64(at)
            if at + self.width > self.bits:
                column = column | (limbs[limb + 1] << np.uint64(self.bits - at))
            out.append((column & np.uint64(2 ** self.width - 1)).astype(np.int64))
        return out

    def stir(self, limbs: list[np.ndarray], step: int) -> None:
        """Change one limb by a hash of the one before it. Doing so again undoes it."""
        k = step % self.limbs
        limbs[k] = limbs[k] ^ (mixed(limbs[k - 1], step) >> np.uint64(64 - self.bits))

    def runs(self, number: list[np.ndarray], counts: np.ndarray):
        """(quotient, remainders, counts) of every run of sorted numbers."""
        quotients = number[0] >> self.shift
        edges = np.flatnonzero(np.concatenate([[True], quotients[1:] != quotients[:-1], [True]])) if len(quotients) else [0]
        small = compact(counts)
        rest = [number[0] & np.uint64((1 << int(self.shift)) - 1), *number[1:]]
        if len(rest) == 1 and self.shift <= 32:
            rest = [rest[0].astype(np.uint32)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield int(quotients[start]), b"".join(r[start:end].tobytes() for r in rest), small[start:end]

    def merged_runs(self, counters: list[tuple[list[np.ndarray], np.ndarray]]):
        """The runs of several sorted counters together, in groups that follow each other.

        Each counter is sorted, so its share of a range of quotients is a slice. One range at a time is
        merged, which takes little memory beside the counters themselves.
        """
        edges = np.array([(k << self.quotient) // RANGES << int(self.shift) for k in range(1, RANGES)], np.uint64)
        cuts = [[0, *np.searchsorted(number[0], edges), len(counts)] for number, counts in counters]
        for k in range(RANGES):
            part = [slice(c[k], c[k + 1]) for c in cuts]
            limbs = zip(*([n[at] for n in number] for (number, _), at in zip(counters, part, strict=True)), strict=True)
            yield self.runs(*merged([np.concatenate(limb) for limb in limbs],
                                    np.concatenate([counts[at] for (_, counts), at in zip(counters, part, strict=True)])))

    def numbers(self, quotient: int, remainders: bytes) -> list[np.ndarray]:
        """The numbers of one run."""
        count = 1 if self.joined else self.limbs
        kind = np.uint32 if self.joined and self.shift <= 32 else np.uint64
        rest = np.frombuffer(remainders, kind).astype(np.uint64).reshape(count, -1)
        return [rest[0] | (np.uint64(quotient) << self.shift) if self.quotient else rest[0], *rest[1:]]


def compact(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def merged(number: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort numbers and add up the counts of equal ones. Without counts each counts once."""
    if not len(number[0]):
        return number, np.zeros(0, np.int64)
    if len(number) == 1 and counts is None:
        number = [np.sort(number[0])]
    else:
        order = np.argsort(number[0], kind="stable") if len(number) == 1 else np.lexsort(number[::-1])
        number = [n[order] for n in number]
        counts = None if counts is None else counts[order]
    new = np.concatenate([[True], np.any([n[1:] != n[:-1] for n in number], axis=0)])
    starts = np.flatnonzero(new)
    sums = np.diff(np.append(starts, len(new))) if counts is None else np.add.reduceat(counts.astype(np.int64), starts)
    return [n[starts] for n in number], sums
