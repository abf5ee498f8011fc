"""Exact edit similarity checks that scale to very long lines."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridmargin.llm.arrays import lengths_to_offsets, find_runs
from gridmargin.llm.words import to_code_points

_PROBE_CHARS = 16

# Characters processed per pair between early-termination checks.
_STRIDE = 48
# Dynamic programming (DP) diagonals computed per batch, sized to fit in the CPU cache.
_BATCH_DIAGONALS = 2**17
# Equivalent of `_STRIDE` for a single pair; the DP band also shifts at this interval.
_LONG_STRIDE = 512


class TextPairs:
    """Pairs of indices into `texts`, each checked against its own maximum edit distance.

    Common prefixes and suffixes are stripped because they do not affect the distance.
    `differing_chars` is the remaining length of the shorter text.
    """

    def __init__(
        self,
        texts: list[str],
        shorter: np.ndarray,
        longer: np.ndarray,
        max_edits: np.ndarray,
    ):
        padding = "\0" * (int(max_edits.max()) + 2 * _STRIDE + 4)
        codes = to_code_points("".join([padding, *texts, padding]))
        self._codes = codes.astype(np.min_scalar_type(codes.max()))
        self._allowed = max_edits
        offsets = len(padding) + lengths_to_offsets([len(text) for text in texts])
        text_idx = np.stack([shorter, longer])
        starts = offsets[text_idx]
        ends = offsets[text_idx + 1]
        lengths = ends - starts
        n_prefix = _common_prefix_lengths(self._codes, starts, lengths[0])
        n_suffix = _common_prefix_lengths(
            self._codes[::-1].copy(), len(codes) - ends, lengths[0] - n_prefix
        )
        self._starts = starts + n_prefix
        self._excess = lengths[1] - lengths[0]
        self.differing_chars = lengths[0] - n_prefix - n_suffix

    def close_among(self, pairs: np.ndarray) -> np.ndarray:
        """Filter the pair indices in `pairs` to those within their maximum edit distance."""
        pairs = pairs[self._excess[pairs] <= self._allowed[pairs]]
        is_trivial_match = (
            self.differing_chars[pairs] + self._excess[pairs] <= self._allowed[pairs]
        )
        matches, pairs = [pairs[is_trivial_match]], pairs[~is_trivial_match]
        pairs = pairs[np.argsort(self._allowed[pairs])]
        widths = self._allowed[pairs] + 1
        # Each batch is computed at its maximum band width, so group pairs with similar widths.
        batches = widths.cumsum() // _BATCH_DIAGONALS + np.frexp(widths // _STRIDE)[1]
        matches += [
            self._close_in_band(pairs[i : i + size])
            for i, size in zip(*find_runs(batches))
        ]
        return np.concatenate(matches)

    def _close_in_band(self, pairs: np.ndarray) -> np.ndarray:
        """Find matching pairs with banded DP, computing only diagonals within the distance limit.

        Even and odd diagonals are updated alternately, so the cells in each update are independent.
        Distances never decrease along a diagonal, so a pair is rejected as soon as the diagonal
        containing its final cell exceeds the limit.
        """
        cap = int(self._allowed[pairs].max()) + 1
        height, matches, position = cap // 2 + 2, [], 0
        centers = (self._allowed - self._excess + 2) // 4
        diagonals = np.arange(-1, 2 * height + 1)[:, None] - 2 * centers[pairs]
        band = (
            abs(diagonals).clip(max=cap).astype(np.min_scalar_type(cap + _STRIDE + 1))
        )
        band[[0, -1]] = cap
        while len(pairs):
            center = centers[pairs]
            len_diff = self._excess[pairs]
            lengths = self.differing_chars[pairs]
            left, right = self._starts[:, pairs]
            left = self._stretch(left, lengths, position + center - height, height)[
                ::-1
            ].copy()
            right = self._stretch(
                right, lengths + len_diff, position - center, height
            ).copy()
            odd, even = band[0::2].copy(), band[1::2].copy()
            odd_step = (odd[1:], even[:-1], even[1:])
            even_step = (even[:-1], odd[:-1], odd[1:])
            for step in range(_STRIDE):
                chars = right[step : step + height]
                offset = _STRIDE - step
                _update_dp_cells(*odd_step, left[offset : offset + height] != chars)
                _update_dp_cells(
                    *even_step, left[offset - 1 : offset - 1 + height] != chars
                )
            band[0::2], band[1::2], position = odd, even, position + _STRIDE
            distances = band[1 + 2 * center + len_diff, np.arange(len(pairs))]
            in_limit = distances <= self._allowed[pairs]
            is_done = position > lengths + len_diff // 2
            matches.append(pairs[in_limit & is_done])
            is_active = in_limit & ~is_done
            pairs = pairs[is_active]
            band = np.minimum(band.compress(is_active, axis=1), cap)
        return np.concatenate(matches)

    def _stretch(
        self, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, height: int
    ) -> np.ndarray:
        """Return the characters needed for one stride from `offsets`, with one column per text.

        Texts are zero-padded, which acts as a common suffix and does not affect distances.
        """
        chars = sliding_window_view(self._codes, height + _STRIDE)[starts + offsets]
        rows_to_pad = np.flatnonzero(lengths - offsets < chars.shape[1])
        chars[rows_to_pad] *= (
            np.arange(chars.shape[1]) < (lengths - offsets)[rows_to_pad, None]
        )
        return chars.T


def _update_dp_cells(
    cells: np.ndarray, below: np.ndarray, above: np.ndarray, mismatch: np.ndarray
) -> None:
    gap_cost = np.minimum(below, above)
    gap_cost += 1
    cells += mismatch.view(np.uint8)
    np.minimum(cells, gap_cost, out=cells)


def _common_prefix_lengths(
    codes: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, up to `limits`, for each offset pair (`starts` column)."""
    windows = sliding_window_view(codes, 2 * _STRIDE)
    lengths = np.zeros_like(limits)
    active = np.arange(len(limits))
    while len(active):
        mismatch = np.not_equal(*windows[starts[:, active] + lengths[active]])
        mismatch[:, -1] = True
        n_equal = mismatch.argmax(axis=1)
        lengths[active] += n_equal
        active = active[
            (n_equal == mismatch.shape[1] - 1) & (lengths[active] < limits[active])
        ]
    return np.minimum(lengths, limits)


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether `1 - distance / max(len(left), len(right))` is at least `min_similarity`."""
    left, right = sorted((left, right), key=len)
    max_edits = int((1 - min_similarity) * len(right) + 1e-9)
    len_diff = len(right) - len(left)
    if len_diff > max_edits:
        return False
    if _distance_upper_bound(left, right, max_edits) <= max_edits:
        return True
    return edit_distance(left, right, max_edits) <= max_edits


def edit_distance(left: str, right: str, max_edits: int | None = None) -> int:
    """Compute the Levenshtein distance with Myers' (1999) bit-parallel algorithm on big integers.

    Distances above `max_edits` are returned as `max_edits + 1`, so only a band of the DP matrix
    needs to be computed.
    """
    left, right = sorted((left, right), key=len)
    max_edits = len(right) if max_edits is None else max_edits
    len_diff = len(right) - len(left)
    if len_diff > max_edits:
        return max_edits + 1
    codes = to_code_points(left)
    slack = (max_edits - len_diff) // 2
    # Encode the DP column from `top` to `bottom` as bit vectors of +1 and -1 vertical deltas.
    top = bottom = top_distance = v_pos = v_neg = distance = 0
    for start in range(0, len(right), _LONG_STRIDE):
        chars = right[start : start + _LONG_STRIDE]
        shift = max(0, start - len_diff - slack) - top
        end = start + len(chars)
        top_distance += _column_delta(v_pos, v_neg, shift) + len(chars)
        top += shift
        n_overlap, bottom = bottom - top, min(len(left), end + slack)
        row_mask = (1 << bottom - top) - 1
        v_pos = v_pos >> shift | row_mask >> n_overlap << n_overlap
        v_neg = v_neg >> shift
        match_masks = {
            char: _pack_bits(codes[top:bottom] == ord(char)) for char in set(chars)
        }
        for char in chars:
            matches = match_masks[char]
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
            h_pos = (v_neg | (row_mask ^ (diag_zero | v_pos))) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | (row_mask ^ (diag_zero | h_pos))) & row_mask
            v_neg = h_pos & diag_zero & row_mask
        # Distances never decrease along the final diagonal, so most dissimilar texts exit early.
        distance = top_distance + _column_delta(
            v_pos, v_neg, max(0, end - len_diff - top)
        )
        if distance > max_edits:
            return max_edits + 1
    return distance


def _column_delta(v_pos: int, v_neg: int, n_rows: int) -> int:
    """Sum the vertical deltas over the first `n_rows` of a DP column."""
    row_mask = (1 << n_rows) - 1
    return (v_pos & row_mask).bit_count() - (v_neg & row_mask).bit_count()


def edit_distances(text: str, candidates: list[str]) -> np.ndarray:
    """Compute `edit_distance` to all `candidates` at once, with a guard bit between DP columns."""
    codes = to_code_points("".join([f"{candidate} " for candidate in candidates]))
    offsets = lengths_to_offsets([len(candidate) + 1 for candidate in candidates])
    is_row = np.ones(len(codes), bool)
    is_row[offsets[1:] - 1] = False
    match_masks = {
        char: _pack_bits((codes == ord(char)) & is_row) for char in set(text)
    }
    row_mask = _pack_bits(is_row)
    first_row_mask = _pack_bits(~is_row) << 1 | 1
    v_pos, v_neg = row_mask, 0
    for char in text:
        matches = match_masks[char]
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = (v_neg | (row_mask ^ (diag_zero | v_pos))) << 1 | first_row_mask
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | (row_mask ^ (diag_zero | h_pos))) & row_mask
        v_neg = h_pos & diag_zero & row_mask
    deltas = _unpack_bits(v_pos, len(codes)) - _unpack_bits(v_neg, len(codes))
    return len(text) + np.add.reduceat(deltas, offsets[:-1], dtype=np.int64)


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _unpack_bits(bits: int, count: int) -> np.ndarray:
    packed = np.frombuffer(bits.to_bytes(count // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=count, bitorder="little").view(np.int8)


def _distance_upper_bound(left: str, right: str, threshold: int = 0) -> int:
    """Bound the edit distance by splitting at common substrings, unless within `threshold`."""
    left, right = _strip_common_prefix(left, right)
    left, right = _strip_common_prefix(left[::-1], right[::-1])
    if len(left) >= 3 * _PROBE_CHARS and max(len(left), len(right)) > threshold:
        for i in (len(left) // 2, len(left) // 3, 2 * len(left) // 3):
            probe = left[i : i + _PROBE_CHARS]
            match_positions = {
                right.find(probe, i),
                right.rfind(probe, 0, i + _PROBE_CHARS),
            } - {-1}
            if match_positions:
                j = min(match_positions, key=lambda position: abs(position - i))
                return _distance_upper_bound(
                    left[:i], right[:j]
                ) + _distance_upper_bound(left[i:], right[j:])
    return max(len(left), len(right))


def _strip_common_prefix(left: str, right: str) -> tuple[str, str]:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left.startswith(right[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return left[low:], right[low:]
