"""Build one block of an enhanced suffix array and scan its longest common prefix (LCP) intervals."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridmargin.llm.arrays import expand_lengths

# Sentinel for a suffix with no preceding byte, or an interval whose preceding bytes differ.
LEFT_DIVERSE = -1

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


class Suffixes(NamedTuple):
    """Suffixes of a list of segments, in sorted order."""

    segment: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    byte_before: np.ndarray
    shared_with_next: np.ndarray


def sort_suffixes(segments: list[bytes], min_length: int) -> Suffixes:
    """Sort the suffixes of at least `min_length` bytes. LCP lengths below that are set to zero."""
    sizes = np.array([len(segment) for segment in segments])
    width = int(sizes.max())
    padded = b"".join(
        [segment.ljust(2 * width - min_length, _PADDING) for segment in segments]
    )
    byte_matrix = np.frombuffer(padded, np.uint8).reshape(len(segments), -1)

    segment, offset = expand_lengths(sizes - min_length + 1)
    suffixes = sliding_window_view(byte_matrix, width, axis=1)[segment, offset]
    order = np.argsort(suffixes.view(f"S{width}").ravel())
    segment, offset, suffixes = segment[order], offset[order], suffixes[order]

    length = sizes[segment] - offset
    is_mismatch = np.ones((len(order), width + 1), bool)
    np.not_equal(suffixes[:-1], suffixes[1:], out=is_mismatch[:-1, :-1])
    lcp = np.minimum(is_mismatch.argmax(axis=1), length)
    lcp[lcp < min_length] = 0
    prev_byte = np.where(
        offset > 0, byte_matrix[segment, offset - 1].astype(np.int64), LEFT_DIVERSE
    )
    return Suffixes(segment, offset, length, prev_byte, lcp)


def drop_uniform_trees(suffixes: Suffixes) -> Suffixes:
    """Drop interval trees whose suffixes all follow the same byte, as they have no maximal repeats."""
    tree_starts = np.flatnonzero(np.roll(suffixes.shared_with_next, 1) == 0)
    min_prev_byte = np.minimum.reduceat(suffixes.byte_before, tree_starts)
    max_prev_byte = np.maximum.reduceat(suffixes.byte_before, tree_starts)
    is_left_diverse = (min_prev_byte == LEFT_DIVERSE) | (min_prev_byte != max_prev_byte)
    keep_mask = np.repeat(
        is_left_diverse, np.diff(tree_starts, append=len(suffixes.length))
    )
    return Suffixes(*(column[keep_mask] for column in suffixes))


def maximal_intervals(
    suffixes: Suffixes, copy_counts: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[int, int, int, int, int]]:
    """Traverse the LCP interval tree bottom-up with a stack and yield its maximal repeats.

    An interval is right-maximal by construction, and left-maximal if the bytes preceding its
    suffixes differ. For each suffix, `copy_counts` gives the number of occurrences it represents
    and `positions` gives the first one. Yields the repeat's length, the first and last rank of its
    suffixes, its occurrence count and its earliest position.
    """
    stack = []
    leaves = (
        suffixes.length,
        suffixes.byte_before,
        suffixes.shared_with_next,
        copy_counts,
        positions,
    )
    for rank, leaf in enumerate(zip(*(column.tolist() for column in leaves))):
        depth, prev_byte, lcp, count, min_position = leaf
        first_rank = rank
        while depth:
            if stack and stack[-1][0] == depth:
                _, first_rank, other_prev_byte, other_count, other_min_position = (
                    stack.pop()
                )
                prev_byte = prev_byte if prev_byte == other_prev_byte else LEFT_DIVERSE
                count += other_count
                min_position = min(min_position, other_min_position)
            if depth == lcp:
                stack.append((depth, first_rank, prev_byte, count, min_position))
                break
            if prev_byte == LEFT_DIVERSE and count > 1:
                yield depth, first_rank, rank, count, min_position
            depth = max(lcp, stack[-1][0] if stack else 0)
