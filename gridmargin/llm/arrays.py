"""NumPy building blocks for the work inside tasks."""

from functools import lru_cache

import numpy as np

# An odd multiplier, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C13


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class SpanHasher:
    """64-bit polynomial hashes of any spans of a sequence, from one pass over it.

    Equal spans hash alike wherever they stand, in any sequence.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        powers, self._inverse_powers = _build_power_tables(max(20, n.bit_length()))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(powers[:n] * symbols, out=self._sums[1:])

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of `width` symbols, by its start."""
        n = max(0, len(self._sums) - width)
        return self.spans(slice(n), slice(width, width + n))


@lru_cache(maxsize=1)
def _build_power_tables(n_bits: int) -> list[np.ndarray]:
    bases = (_BASE, pow(_BASE, -1, 2**64))
    return [np.cumprod(np.full(2**n_bits, base, np.uint64)) for base in bases]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of `width` values, by its start."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of pieces with these lengths: its piece, and its index in that piece."""
    pieces = np.repeat(np.arange(len(lengths)), lengths)
    return pieces, np.arange(len(pieces)) - lengths_to_offsets(lengths)[pieces]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans that overlap or touch, and return them in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def find_gaps(starts: np.ndarray, ends: np.ndarray, length: int) -> list[slice]:
    """The non-empty slices of a sequence that lie outside ordered, disjoint spans."""
    bounds = zip([0, *ends.tolist()], [*starts.tolist(), length])
    return [slice(start, end) for start, end in bounds if start < end]


def lookup_sorted(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each hash in the sorted hashes `known`, or -1."""
    # Most values are absent, and a table of leading bits rules them out without a search.
    is_possible = np.zeros(2**18, bool)
    is_possible[known >> 46] = True
    suspects = np.flatnonzero(is_possible[values >> 46])
    found = np.searchsorted(known, values[suspects]).clip(max=len(known) - 1)
    positions = np.full(len(values), -1)
    positions[suspects] = np.where(known[found] == values[suspects], found, -1)
    return positions


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of `counts` hashes, the 64 bits that are set in more than half of them."""
    # Eight bits are counted at once in the bytes of one integer, 255 hashes at a time.
    n_parts = -(-counts // 255)
    owners, parts = expand_lengths(n_parts)
    part_starts = lengths_to_offsets(counts)[owners] + 255 * parts
    tallies = np.zeros((len(owners) + 1, 8, 8), np.int32)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> bit) & 0x0101010101010101, part_starts)
        tallies[1:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    totals = np.diff(
        tallies.reshape(-1, 64).cumsum(axis=0)[lengths_to_offsets(n_parts)], axis=0
    )
    return (
        np.packbits(2 * totals > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest: the fewest of the given links that connect the same nodes."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    links = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    chosen = [links[:, :0]]
    # Each tree hooks under the smallest tree that it is linked to, and is then flattened.
    while (links := links[:, root[links[0]] != root[links[1]]]).size:
        low = root[links].min(axis=0)
        high = root[links].max(axis=0)
        order = np.argsort(high * len(nodes) + low)
        hooks = order[find_runs(high[order])[0]]
        root[high[hooks]] = low[hooks]
        chosen.append(links[:, hooks])
        while (root != root[root]).any():
            root = root[root]
    return tuple(nodes[np.hstack(chosen)])
