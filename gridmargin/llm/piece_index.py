"""An inverted index that finds all texts within a given edit similarity of a shorter query text.

For a text that allows `k` edits, `n > k` rare, non-overlapping pieces (segments) are indexed. An
edit affects at most one piece, so by the pigeonhole principle a similar text contains `n - k` of
them unchanged. These can be chosen so that the edits on either side of each do not outnumber the
indexed pieces on that side, which bounds their position shift; see Li et al., "Pass-Join" (2011).
Hash collisions can add candidates, but never cause false negatives.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridmargin.llm.arrays import (
    SpanHasher,
    expand_lengths,
    lengths_to_offsets,
    find_runs,
)
from gridmargin.llm.edit_distance import TextPairs, are_similar, edit_distances
from gridmargin.llm.words import to_code_points

# Number of characters or piece matches processed per batch.
_BATCH_SIZE = 2**16
_NGRAM_CHARS = 4
_MIN_KEY_BITS, _MAX_KEY_BITS = 12, 26
_COUNT_TABLE_BITS = 20

# A window is packed into a single integer, one byte per character.
_MAX_WIDTH = 8

# Pieces per run, candidate shifts per piece, and the cap on a piece's frequency count. A run's
# total count and a shift must fit in 16 bits together.
_RUN_PIECES, _N_SHIFTS, _MAX_TALLY = 16, 32, 127

# Number of equal zones each text is split into. A window only matches pieces in the same zone.
_N_ZONES = 20

# Characters per query batch. A batch probes one zone at a time to keep that zone in the CPU cache.
_SWEEP_CHARS = 2**21

# A slot (posting list) with more entries than this is hot, e.g. due to a near-duplicate cluster.
_CROWDED_SLOT = 32
_N_INITIAL_CANDIDATES = 4

# Full edit distances are cheap up to this length. Above it, the exact shortcuts pay off.
_QUICK_CHECK_CHARS = 2**11

# Candidate pairs are buffered up to this count, then verified in bulk unless there are only a few.
_PAIR_BUFFER_SIZE = 2**12
_SMALL_BATCH_PAIRS = 8


def allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance `are_similar` accepts, given the longer text's length."""
    return ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)


class PieceIndex:
    """A similarity index that tracks connected components of linked texts with union-find.

    `texts` must be non-empty strings sorted by ascending length.
    """

    def __init__(self, texts: list[str], min_similarity: float):
        self._texts = texts
        self._min_similarity = min_similarity
        self._lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._allowed = allowed_edits(self._lengths, min_similarity)
        self._shortest = self._lengths - self._allowed
        # Unrelated texts often share one piece, but rarely two.
        self._widths = np.clip(self._lengths // (self._allowed + 2), 1, _MAX_WIDTH)
        n_spare = self._lengths // self._widths - self._allowed
        self._n_needed = np.minimum(n_spare, 2 + n_spare // 5)
        self._n_pieces = self._allowed + self._n_needed
        self._members_by_width = {
            width: np.flatnonzero(self._widths == width)
            for width in np.unique(self._widths)
        }
        self._parents = np.arange(len(texts))
        self._gram_bits = lru_cache(maxsize=2**14)(_gram_bits)

        n_bits = int(self._n_pieces.sum()).bit_length()
        self._key_bits = min(max(n_bits, _MIN_KEY_BITS), _MAX_KEY_BITS)
        self._file_pieces(*map(np.concatenate, zip(*self._rarest_pieces())))
        # Number of leading entries in each slot known to belong to the same component.
        self._n_inside = np.zeros(len(self._bounds), np.int32)

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Yield enough similar pairs of indexed texts to preserve the connected components."""
        return self._links(self._texts, np.arange(len(self._texts)))

    def links_from(self, queries: list[str]) -> Iterator[tuple[int, int]]:
        """Like `inner_links`, but pair each query with indexed texts that are at least as long."""
        return self._links(queries, np.full(len(queries), -1))

    def _links(
        self, texts: list[str], index_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Link each text to similar indexed texts after its index id, skipping connected ones."""
        anchors = index_ids.copy()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        is_deferred = np.zeros(len(texts), bool)
        # Defer near-duplicate clusters to the last pass, when most of their pairs can be skipped.
        for is_last_pass in (False, True):
            matches = self._matches(texts, lengths, anchors, is_deferred, is_last_pass)
            for pairs in _buffer_pairs(self._candidates(matches, lengths, index_ids)):
                yield from self._link_together(texts, anchors, *pairs)

    def _link_together(
        self,
        texts: list[str],
        anchors: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
        n_shared: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Verify candidates in bulk, each text's likeliest first so their links prune the rest."""
        order = np.lexsort((-n_shared, rows))
        rows, targets = rows[order], targets[order]
        run_starts, sizes = find_runs(rows)
        shorter, ranks = expand_lengths(sizes)
        target_ids, longer = np.unique(targets, return_inverse=True)
        pair_texts = [texts[row] for row in rows[run_starts]] + [
            self._texts[i] for i in target_ids
        ]
        pairs = TextPairs(
            pair_texts, shorter, len(run_starts) + longer, self._allowed[targets]
        )
        is_unchecked, top_k = np.ones(len(rows), bool), 2
        pending = np.flatnonzero(pairs.differing_chars <= _QUICK_CHECK_CHARS)
        while (
            len(pending := self._apart(pending, anchors[rows], targets))
            > _SMALL_BATCH_PAIRS
        ):
            selected = pending[ranks[pending] < top_k]
            top_k = 16 * top_k
            if len(selected) <= _SMALL_BATCH_PAIRS:
                continue
            is_unchecked[selected] = False
            pending = pending[is_unchecked[pending]]
            similar = pairs.close_among(selected)
            for row, target in zip(rows[similar].tolist(), targets[similar].tolist()):
                linked_roots = {self._root(anchors[row]), self._root(target)}
                if len(linked_roots) > 1:
                    anchors[row] = self._unite(linked_roots)
                    yield row, target
        remaining = self._apart(np.flatnonzero(is_unchecked), anchors[rows], targets)
        yield from self._link_singly(
            texts, anchors, rows[remaining], targets[remaining]
        )

    def _link_singly(
        self,
        texts: list[str],
        anchors: np.ndarray,
        rows: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        for start, size in zip(*find_runs(rows)):
            row, targets = int(rows[start]), candidates[start : start + size]
            query_root = self._root(anchors[row])
            roots = self._roots(targets)
            linked_roots, is_unlinked = {query_root}, roots != query_root
            text, batch_size = texts[row], 1
            pending = (
                (target, root)
                for target, root in zip(
                    targets[is_unlinked].tolist(), roots[is_unlinked].tolist()
                )
                if root not in linked_roots and self._may_be_similar(text, target)
            )
            while root_by_target := dict(islice(pending, batch_size)):
                for target in self._similar_among(text, list(root_by_target)):
                    if root_by_target[target] not in linked_roots:
                        linked_roots.add(root_by_target[target])
                        yield row, target
                if len(text) <= _QUICK_CHECK_CHARS:
                    batch_size = min(16 * batch_size, 1 + _BATCH_SIZE // len(text))
            anchors[row] = self._unite(linked_roots)

    def _apart(
        self, pair_ids: np.ndarray, anchors: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Filter `pair_ids` to the pairs that are not yet connected."""
        sources = anchors[pair_ids]
        return pair_ids[
            (sources < 0) | (self._roots(sources) != self._roots(targets[pair_ids]))
        ]

    def _unite(self, roots: set[int]) -> int:
        """Merge the given components and return the new root. -1 means no component."""
        root, *others = sorted(roots - {-1}) or [-1]
        for other in others:
            self._parents[other] = root
        return root

    def _root(self, node: int) -> int:
        while node >= 0 and (parent := self._parents[node]) != node:
            self._parents[node] = self._parents[parent]
            node = parent
        return int(node)

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while ((parents := self._parents[roots]) != roots).any():
            roots = parents
        self._parents[nodes] = roots
        return roots

    def _may_be_similar(self, text: str, target: int) -> bool:
        """Prune most candidates cheaply by n-gram count: an edit only affects n-grams it spans."""
        longer = self._texts[target]
        n_bits = len(longer).bit_length() + 3
        missing_ngrams = self._gram_bits(longer, n_bits) & ~self._gram_bits(
            text, n_bits
        )
        if missing_ngrams.bit_count() > _NGRAM_CHARS * self._allowed[target]:
            return False
        allowed = int(self._allowed[target])
        return len(longer) <= _QUICK_CHECK_CHARS or not _fails_chain_filter(
            text, longer, allowed
        )

    def _similar_among(self, text: str, targets: list[int]) -> list[int]:
        longer = [self._texts[target] for target in targets]
        if len(targets) == 1:
            return targets if are_similar(text, longer[0], self._min_similarity) else []
        return np.compress(
            edit_distances(text, longer) <= self._allowed[targets], targets
        ).tolist()

    def _rarest_pieces(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the key, zone range and position bounds of each piece to index.

        Rare pieces are preferred because frequent ones would match by chance.
        """
        batches = _batch_slices(self._n_pieces + _RUN_PIECES)
        windows = [
            _pack_windows(self._texts[batch], self._lengths[batch]) for batch in batches
        ]
        counts = np.zeros(2 ** min(_COUNT_TABLE_BITS, self._key_bits), np.int32)
        for batch, packed in zip(batches, windows):
            for buckets in self._buckets(batch, packed, _MAX_WIDTH):
                np.add.at(counts, buckets, np.int32(1))
        counts = counts.clip(max=_MAX_TALLY).astype(np.uint8)
        for batch, packed in zip(batches, windows):
            lengths = self._lengths[batch]
            n_pieces = self._n_pieces[batch]
            costs = np.concatenate(
                [counts.take(part) for part in self._buckets(batch, packed, 1)]
            )
            offsets = _select_min_cost_positions(
                costs, lengths, n_pieces, self._widths[batch]
            )
            keys = _hash_windows(
                packed[offsets], self._widths[batch].repeat(n_pieces), self._key_bits
            )
            starts = offsets - lengths_to_offsets(lengths)[:-1].repeat(n_pieces)
            yield keys.astype(np.int32), *self._whereabouts(batch, starts)

    def _buckets(
        self, batch: slice, packed: np.ndarray, step: int
    ) -> Iterator[np.ndarray]:
        """Yield the count table bucket of every `step`-th window of these texts, in chunks."""
        widths = self._widths[batch]
        bounds = lengths_to_offsets(self._lengths[batch])
        for start, size in zip(*find_runs(widths)):
            for part in _split_into_batches(
                packed[bounds[start] : bounds[start + size] : step]
            ):
                yield _hash_windows(
                    part, widths[start], min(_COUNT_TABLE_BITS, self._key_bits)
                )

    def _whereabouts(self, batch: slice, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the first and last zone each piece can shift to, and its position bounds.

        The bounds are the earliest position, relative to a text's start and to its end, followed
        by the latest position in the same form.
        """
        rows, pieces = expand_lengths(self._n_pieces[batch])
        # A piece's relative position is extreme where the bounds from both ends intersect.
        lengths = self._lengths[batch].take(rows)
        allowed = self._allowed[batch].take(rows)
        allowed = np.minimum(allowed, lengths - 1)
        n_after = self._n_pieces[batch].take(rows) - 1 - pieces
        excess = np.minimum(np.maximum(pieces - n_after, 0), allowed)
        low = (
            (starts - np.minimum(pieces, n_after + excess))
            * _N_ZONES
            / (lengths - excess)
        )
        excess = np.minimum(np.maximum(n_after - pieces, 0), allowed)
        high = (
            (starts + np.minimum(pieces, n_after - excess))
            * _N_ZONES
            / (lengths - excess)
        )
        pos_bounds = np.empty(
            (len(rows), 4), np.min_scalar_type(-2 * self._lengths[-1])
        )
        pos_bounds[:, 0], pos_bounds[:, 1] = starts - pieces, starts - lengths - n_after
        pos_bounds[:, 2], pos_bounds[:, 3] = starts + pieces, starts - lengths + n_after
        return low.astype(np.int8), high.astype(np.int8), pos_bounds

    def _file_pieces(
        self,
        keys: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        pos_bounds: np.ndarray,
    ) -> None:
        """Build the inverted index: one slot per zone and key, with one entry per matching text.

        Duplicate pieces in a text share an entry, so repetitive texts do not multiply matches.
        """
        piece_text_ids = np.arange(len(self._texts), dtype=np.int32).repeat(
            self._n_pieces
        )
        max_entries = int((high - low + 1).sum())
        n_entries = 0
        slot_starts = []
        self._owners = np.empty(max_entries, np.int32)
        self._reach = np.empty((max_entries, 4), pos_bounds.dtype)
        self._n_equal = np.empty(max_entries, pos_bounds.dtype)
        # One bit per key marks whether it has a slot. The bit's rank is the slot index.
        self._marks = np.zeros((_N_ZONES, 2**self._key_bits // 64), "<u8")
        for zone in range(_N_ZONES):
            pieces = np.flatnonzero((low <= zone) & (zone <= high))
            postings = np.sort(
                keys.take(pieces).astype(np.int64) << 32 | np.arange(len(pieces))
            )
            order = postings & 0xFFFFFFFF
            text_ids = piece_text_ids.take(pieces).take(order)
            starts, sizes = find_runs(postings - order + text_ids)
            entries = slice(n_entries, n_entries + len(starts))
            self._owners[entries], self._n_equal[entries] = text_ids.take(starts), sizes
            bounds = pos_bounds.take(pieces, axis=0)
            merged = np.flatnonzero(sizes > 1)
            self._reach[entries] = bounds.take(order.take(starts), axis=0)
            self._reach[entries][merged, 2:] = bounds[
                order[starts[merged] + sizes[merged] - 1], 2:
            ]

            entry_keys = postings.take(starts) >> 32
            starts = np.flatnonzero(np.diff(entry_keys, prepend=-1) > 0)
            unique_keys = entry_keys.take(starts)
            np.add.at(
                self._marks[zone],
                unique_keys >> 6,
                1 << (unique_keys & 63).view(np.uint64),
            )
            slot_starts.append((n_entries + starts).astype(np.int32))
            n_entries = entries.stop
        self._bounds = np.concatenate([*slot_starts, np.int32([n_entries])])
        popcounts = np.bitwise_count(self._marks)
        self._slot_ends = popcounts.cumsum(dtype=np.int32).reshape(popcounts.shape)

    def _candidates(
        self, matches: Iterator[tuple], lengths: np.ndarray, index_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (query, indexed text, shared count) columns for pairs sharing enough pieces."""
        limits = np.searchsorted(self._shortest, lengths, "right").astype(np.int32)
        index_ids = index_ids.astype(np.int32)
        lengths = lengths.astype(np.int32)
        buffer = []
        for is_complete, rows, positions, repeats, windows, entries in matches:
            targets = self._owners.take(entries)
            rows = rows.take(windows)
            valid = np.flatnonzero(
                (targets > index_ids.take(rows)) & (targets < limits.take(rows))
            )
            rows = rows.take(valid)
            windows = windows.take(valid)
            entries = entries.take(valid)
            first = positions.take(windows)
            ends = lengths.take(rows)
            last = repeats[0].take(windows) if repeats else first
            bounds = self._reach.take(entries, axis=0).T
            in_range = (last >= bounds[0]) & (last - ends >= bounds[1])
            in_range = np.flatnonzero(
                in_range & (first <= bounds[2]) & (first - ends <= bounds[3])
            )
            pairs = rows.take(in_range) << 32 | targets.take(valid.take(in_range))
            if repeats:
                n_equal = self._n_equal.take(entries.take(in_range))
                pairs = pairs.repeat(
                    np.minimum(repeats[1].take(windows.take(in_range)), n_equal)
                )
            buffer.append(pairs)
            if is_complete:
                candidates = self._often_enough(np.concatenate(buffer))
                buffer = []
                for start in range(0, candidates.shape[1], _PAIR_BUFFER_SIZE):
                    yield candidates[:, start : start + _PAIR_BUFFER_SIZE]

    def _often_enough(self, pairs: np.ndarray) -> np.ndarray:
        pairs.sort()
        run_starts, counts = find_runs(pairs)
        pairs = pairs.take(run_starts)
        eligible = np.flatnonzero(counts >= self._n_needed.take(pairs & 0xFFFFFFFF))
        return np.stack(
            [pairs[eligible] >> 32, pairs[eligible] & 0xFFFFFFFF, counts[eligible]]
        )

    def _matches(
        self,
        texts: list[str],
        lengths: np.ndarray,
        anchors: np.ndarray,
        is_deferred: np.ndarray,
        is_last_pass: bool,
    ) -> Iterator[tuple]:
        """Yield matches between query windows and index entries, in chunks.

        Each chunk holds: whether it is the last for its texts; each window's text and position; its
        last position and count if duplicates were merged; and the (window, slot entry) pairs.

        The first pass sets `is_deferred` for the texts it leaves to the last pass. The caller
        maintains `anchors`, which maps each text to an indexed text connected to it, or -1.
        """
        selected = (
            np.flatnonzero(is_deferred) if is_last_pass else np.arange(len(texts))
        )
        for batch, zones in self._windows(texts, lengths, selected):
            if is_last_pass:
                yield from self._family_matches(
                    *map(np.concatenate, zip(*zones)), anchors
                )
                continue
            parts, n_hot_slots, n_matches = [], 0, 0
            for rows, positions, slots in zones:
                starts = self._bounds.take(slots)
                counts = self._bounds[1:].take(slots) - starts
                parts.append((rows, positions, starts, counts))
                local_rows = rows - batch[0]
                n_hot_slots += np.bincount(
                    local_rows[counts > _CROWDED_SLOT], minlength=len(batch)
                )
                n_matches = n_matches + np.bincount(local_rows, counts, len(batch))
            # A text in a near-duplicate cluster hits hot slots with a large fraction of its pieces.
            in_cluster = 4 * n_hot_slots * max(self._members_by_width) > lengths[batch]
            in_cluster |= n_matches > _MAX_WIDTH * lengths[batch]
            in_cluster &= n_matches > _CROWDED_SLOT**2
            is_deferred[batch[in_cluster]] = True
            # An external query tries a few members first, so it can later skip its whole component.
            limits = np.where(
                in_cluster,
                _N_INITIAL_CANDIDATES * (anchors[batch] < 0),
                len(self._texts),
            )
            for zone, (rows, positions, starts, counts) in enumerate(parts, 1):
                if in_cluster.any():
                    counts = np.minimum(counts, limits.take(rows - batch[0]))
                for part in _batch_slices(counts):
                    is_complete = zone == len(parts) and part.stop == len(counts)
                    windows, entries = _expand_ranges(starts[part], counts[part])
                    yield is_complete, rows[part], positions[
                        part
                    ], None, windows, entries

    def _family_matches(
        self,
        rows: np.ndarray,
        positions: np.ndarray,
        slots: np.ndarray,
        anchors: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield `_matches` chunks one text at a time, excluding entries in the text's component."""
        # Merge duplicate windows so that repetitive texts do not multiply matches.
        group_keys = rows << 32 | slots
        order = np.argsort(group_keys, kind="stable")
        run_starts, n_repeats = find_runs(group_keys.take(order))
        first_ids = order.take(run_starts)
        last_ids = order.take(run_starts + n_repeats - 1)
        for start, size in zip(*find_runs(rows.take(first_ids))):
            part = slice(start, start + size)
            windows = first_ids[part]
            repeats = (positions[last_ids[part]], n_repeats[part])
            unlinked = self._entries_outside(
                self._root(anchors[rows[windows[0]]]), slots[windows]
            )
            yield True, rows[windows], positions[windows], repeats, *unlinked

    def _entries_outside(
        self, root: int, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into `slots`, entry) pairs for entries outside the component of `root`.

        If the component fills most of a slot, its entries are moved to the front and counted.
        Components only grow, so the next member only needs to scan the remaining entries.
        """
        starts = self._bounds.take(slots)
        ends = self._bounds[1:].take(slots)
        can_skip_prefix = self._roots(self._owners.take(starts)) == root
        n_to_scan = ends - starts - self._n_inside.take(slots) * can_skip_prefix
        slot_indices, entries = _expand_ranges(ends - n_to_scan, n_to_scan)
        is_outside = self._roots(self._owners.take(entries)) != root
        n_outside = np.bincount(slot_indices[is_outside], minlength=len(slots))
        should_reorder = (n_outside < n_to_scan) & (2 * n_outside < ends - starts)
        moved = np.flatnonzero(should_reorder.take(slot_indices))
        order = moved[
            np.argsort(2 * slot_indices[moved] + is_outside[moved], kind="stable")
        ]
        for column in (self._owners, self._reach, self._n_equal):
            column[entries[moved]] = column.take(entries[order], axis=0)
        is_outside[moved] = is_outside[order]
        self._n_inside[slots[should_reorder]] = (ends - starts - n_outside)[
            should_reorder
        ]
        return slot_indices[is_outside], entries[is_outside]

    def _windows(
        self, texts: list[str], lengths: np.ndarray, selected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list]]:
        """Yield the text indices and their `_filed_windows` for each query batch and width."""
        # Short texts may have more matches per character, so limit how many share a batch.
        weights = np.maximum(lengths[selected], _CROWDED_SLOT**2 // _MAX_WIDTH)
        for batch in _batch_slices(weights, _SWEEP_CHARS):
            rows, sizes = selected[batch], lengths[selected[batch]]
            parts = _split_into_batches(
                _pack_windows([texts[row] for row in rows.tolist()], sizes)
            )
            # Only probe the widths used by indexed texts that pass the length filter.
            first = np.searchsorted(self._lengths, sizes.min())
            last = np.searchsorted(self._shortest, sizes.max(), "right")
            for width, members in self._members_by_width.items():
                if np.searchsorted(members, first) >= np.searchsorted(members, last):
                    continue
                keys = [
                    _hash_windows(part, width, self._key_bits).astype(np.int32)
                    for part in parts
                ]
                if zones := list(
                    self._filed_windows(np.concatenate(keys), rows, sizes)
                ):
                    yield rows, zones

    def _filed_windows(
        self, keys: np.ndarray, rows: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each zone, yield the text, position and slot of windows whose key it indexes."""
        zone_bounds = -(np.outer(np.arange(_N_ZONES + 1), -sizes) // _N_ZONES)
        # Texts of equal length form the rows of a 2D array, in which a zone is a column range.
        run_starts, _ = find_runs(sizes)
        tables = np.split(keys, lengths_to_offsets(sizes)[run_starts[1:]])
        tables = [
            table.reshape(-1, max(1, size))
            for table, size in zip(tables, sizes[run_starts])
        ]
        for zone, (starts, ends) in enumerate(pairwise(zone_bounds)):
            columns = zip(
                tables, starts[run_starts].tolist(), ends[run_starts].tolist()
            )
            zone_keys = np.concatenate(
                [table[:, start:end] for table, start, end in columns], None
            )
            hits, slots = self._slots(zone, zone_keys)
            if len(hits):
                local_rows = np.arange(len(rows)).repeat(ends - starts).take(hits)
                positions = hits + (ends - (ends - starts).cumsum()).take(local_rows)
                yield rows.take(local_rows), positions.astype(np.int32), slots

    def _slots(self, zone: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `keys` found in this zone and their slots, sorted by slot."""
        bitmap = self._marks[zone]
        is_indexed = (
            bitmap.view(np.uint8).take(keys >> 3) >> (keys.astype(np.uint8) & 7) & 1
        )
        hits = np.flatnonzero(is_indexed.view(bool))
        hits = np.sort(keys.take(hits).astype(np.int64) << 32 | hits)
        words = hits >> 38
        bits = (hits >> 32 & 63).view(np.uint64)
        n_at_or_above = np.bitwise_count(bitmap.take(words) >> bits)
        return hits & 0xFFFFFFFF, self._slot_ends[zone].take(words) - n_at_or_above


def _buffer_pairs(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge `parts` into batches of at least `_PAIR_BUFFER_SIZE` columns, then flush the rest."""
    buffer, n_buffered = [], 0
    for part in parts:
        if part.size:
            buffer.append(part)
            n_buffered += part.shape[1]
        if n_buffered >= _PAIR_BUFFER_SIZE:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _pack_windows(texts: list[str], lengths: np.ndarray | list[int]) -> np.ndarray:
    """Pack the low bytes of the `_MAX_WIDTH` characters at each position into an integer."""
    joined = chain(
        ("".join(texts[batch]) for batch in _batch_slices(lengths)), ["\0" * _MAX_WIDTH]
    )
    low_bytes = np.concatenate(
        [to_code_points(text).astype(np.uint8) for text in joined]
    )
    return np.ndarray(len(low_bytes) - _MAX_WIDTH, "<u8", low_bytes, strides=1)


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + _BATCH_SIZE]
        for start in range(0, len(values), _BATCH_SIZE)
    ]


def _hashes(packed: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    """Hash the first `widths` characters of each packed window. Use the result's high bits."""
    return packed * (np.uint64(0x9E3779B97F4A7C15) << np.uint64(64 - 8 * widths))


def _hash_windows(
    packed: np.ndarray, widths: np.ndarray | int, n_bits: int
) -> np.ndarray:
    hashes = _hashes(packed, widths)
    hashes >>= 64 - n_bits
    return hashes.view(np.int64)


def _select_min_cost_positions(
    costs: np.ndarray, lengths: np.ndarray, n_pieces: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the start offsets of low-cost, non-overlapping pieces in the concatenated texts.

    Each run of pieces gets a proportional span of the text and the cheapest positions within it. A
    piece's shift is the unused space before it in its run, so shifts never decrease along a run.
    """
    n_runs = -(-n_pieces // _RUN_PIECES)
    rows, run_indices = expand_lengths(n_runs)
    splits = np.stack([run_indices, run_indices + 1]) * n_pieces[rows] // n_runs[rows]
    starts, ends = (
        lengths_to_offsets(lengths)[rows] + splits * lengths[rows] // n_pieces[rows]
    )
    sizes = splits[1] - splits[0]
    widths = widths[rows]
    pieces = np.arange(sizes.max())[:, None]
    positions = starts + np.minimum(pieces, sizes - 1) * widths
    cost_windows = sliding_window_view(
        np.append(costs, np.zeros(_N_SHIFTS, np.uint8)), _N_SHIFTS
    )

    # DP tables by piece, maximum shift and run: the minimum cumulative cost, with that piece's
    # shift in the low bits.
    tables, totals = [], np.uint16(0)
    for unshifted in positions:
        best = (
            cost_windows[unshifted].T.astype(np.uint16, order="C") * _N_SHIFTS + totals
        )
        best += np.arange(_N_SHIFTS, dtype=np.uint16)[:, None]
        for prev_row, row in pairwise(best):
            np.minimum(prev_row, row, out=row)
        tables.append(best)
        totals = best & ~np.uint16(_N_SHIFTS - 1)
    shifts = np.minimum(ends - starts - sizes * widths, _N_SHIFTS - 1)
    for piece in reversed(range(len(positions))):
        best_shifts = (
            tables[piece].take(shifts * len(rows) + np.arange(len(rows)))
            & _N_SHIFTS - 1
        )
        shifts = np.where(piece < sizes, best_shifts, shifts)
        positions[piece] += shifts
    return positions.T[(pieces < sizes).T]


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) ranges into the range index and value of each element."""
    ranges = np.arange(len(counts)).repeat(counts)
    return ranges, (starts + counts - counts.cumsum()).take(ranges) + np.arange(
        len(ranges)
    )


def _batch_slices(weights: np.ndarray, size: int = _BATCH_SIZE) -> list[slice]:
    """Return slices that each have a total weight of about `size`, or one oversized item."""
    offsets = lengths_to_offsets(weights)
    splits = offsets.searchsorted(np.arange(size, offsets[-1], size))
    return [
        slice(*bounds)
        for bounds in pairwise(sorted({0, *splits.tolist(), len(weights)}))
    ]


def _gram_bits(text: str, n_bits: int) -> int:
    """Return a bitset of a text's n-grams, hashed to `n_bits` bits. Repeats count as distinct."""
    ngrams = _hashes(
        _pack_windows([text], [len(text)])[: 1 - _NGRAM_CHARS], _NGRAM_CHARS
    )
    ngrams = np.sort((ngrams >> (64 - n_bits)).view(np.int64))
    repeats = np.arange(len(ngrams)) - ngrams.searchsorted(ngrams)
    is_present = np.zeros(2**n_bits, bool)
    is_present[(ngrams + repeats * (2 * ngrams + 1)) & (2**n_bits - 1)] = True
    return int.from_bytes(np.packbits(is_present))


def _fails_chain_filter(text: str, longer: str, max_edits: int) -> bool:
    """Return True if the longest chain of matching pieces proves the distance exceeds `max_edits`.

    Very long texts share many pieces by chance. In a similar text, the shift changes from one
    chained piece to the next by no more than the number of pieces between them.
    """
    width = max(1, len(longer) // (max_edits + 2))
    pieces = (
        SpanHasher(to_code_points(longer)).windows(width)[::width].view(np.int64)
        >> 32
        << 32
    )
    windows = SpanHasher(to_code_points(text)).windows(width).view(np.int64) >> 32 << 32
    windows = np.sort(windows | np.arange(len(windows)))
    piece_ids = np.arange(len(pieces))
    starts = np.searchsorted(windows, pieces | piece_ids * (width - 1))
    counts = (
        np.searchsorted(windows, pieces | piece_ids * (width + 1), "right") - starts
    )
    if counts.sum() > len(text):
        # Fall back to the edit distance check for highly repetitive texts.
        return False
    piece_ids, offsets = expand_lengths(counts)
    shifts = (windows[starts[piece_ids] + offsets] & 0xFFFFFFFF) - piece_ids * width
    sums = piece_ids + shifts
    diffs = piece_ids - shifts
    chain_tails = []
    for value in diffs[np.lexsort((-diffs, sums))].tolist():
        index = bisect_left(chain_tails, value)
        chain_tails[index : index + 1] = [value]
    return len(chain_tails) < len(pieces) - max_edits
