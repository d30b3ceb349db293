"""Induced suffix sorting (SA-IS) with disk-backed queues, for texts that may not fit in memory.

A suffix is S-type (`_RISING`) if it is smaller than the next suffix, and L-type (`_FALLING`) otherwise. An S-type
suffix that follows an L-type suffix is leftmost S-type, or LMS (`_VALLEY`). Once the LMS suffixes are sorted, an
ascending pass over a priority queue sorts the L-type suffixes and a descending pass sorts the S-type suffixes. The
LMS suffixes are sorted by recursing on a reduced text at most half as long (Nong, Zhang and Chan, "Two efficient
algorithms for linear time suffix array construction").

Each queue entry holds a suffix's position and the length of its longest common prefix (LCP) with the previous entry.
LCP values are induced along with the order at every recursion level (Bingmann, Fischer and Osipov, "Inducing suffix
and LCP arrays in external memory"). All steps operate on blocks, and large arrays are memory-mapped.

A suffix's queue key consists of its first symbol, its type, and that symbol's run length. A popped suffix can
therefore induce the entire preceding run at once, so repetitive text requires no extra steps.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from airledger.llm.arrays import concat_ranges, mark_run_starts

# A block of consecutive sorted suffixes: their positions and each suffix's LCP with its predecessor.
SuffixBlock = tuple[np.ndarray, np.ndarray]

MAX_LCP = np.iinfo(np.int16).max - 1

_FALLING, _RISING, _VALLEY = range(3)


class Workspace(NamedTuple):
    """Array allocator for a sort. Arrays over `memory_bytes` spill to anonymous temporary files in `folder`, if set."""

    folder: str | None = None
    memory_bytes: int = 8 << 20
    block: int = 1 << 16

    def filled(
        self, length: int, fill_value: int, dtype: np.dtype | type
    ) -> np.ndarray:
        """Allocate a filled array. Any backing file is deleted when the array is freed or the process exits."""
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.full(length, fill_value, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            array = np.asarray(np.memmap(file, dtype, "w+", shape=length))
        if fill_value:
            array.fill(fill_value)
        return array

    def joined(
        self, chunks: Iterable[np.ndarray], dtype: np.dtype | type
    ) -> np.ndarray:
        """Concatenate a stream of chunks into one array."""
        array, length = np.zeros(0, dtype), 0
        for chunk in chunks:
            if length + len(chunk) > len(array):
                array, old_array = self.filled(2 * length + len(chunk), 0, dtype), array
                array[:length] = old_array[:length]
            array[length : length + len(chunk)] = chunk
            length += len(chunk)
        return array[:length]

    def blocks(self, length: int) -> list[slice]:
        """Split `range(length)` into slices of at most `block` elements."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class SuffixQueue:
    """A monotone priority queue that pops entries in ascending key order, and in FIFO order within a key.

    The number of entries per key is known in advance, so each key is assigned a contiguous region of one file.
    Pushes append to these regions, and pops read the file sequentially.
    """

    def __init__(
        self, space: Workspace, bucket_sizes: np.ndarray, position_type: type
    ) -> None:
        self._space = space
        self._head = 0
        self._look_ahead = space.block
        self._free = space.filled(len(bucket_sizes) + 1, 0, np.int64)
        np.cumsum(bucket_sizes, out=self._free[1:])
        self._size = int(self._free[-1])
        self._positions = space.filled(self._size, -1, position_type)
        self._shared = space.filled(self._size + 1, 0, np.int16)

    def push(self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Add entries to the queue. `keys` must be sorted."""
        indices = np.arange(len(keys))
        slots = (
            self._free[keys]
            + indices
            - np.maximum.accumulate(indices * mark_run_starts(keys))
        )
        self._free[keys] = slots + 1
        self._positions[slots], self._shared[slots] = positions, lcp

    def drain(self) -> Iterator[SuffixBlock]:
        """Pop all entries in blocks, ending each block before any slot that a later push could fill."""
        while self._head < self._size:
            is_missing = self._positions[self._head : self._head + self._look_ahead] < 0
            count = int(is_missing.argmax()) or len(is_missing)
            popped = slice(self._head, self._head + count)
            self._head, self._look_ahead = popped.stop, min(
                self._space.block, 4 * count + 4096
            )
            yield self._positions[popped].astype(np.int64), self._shared[popped]

    def backwards(self) -> Iterator[SuffixBlock]:
        """Yield the entries of a drained queue in reverse order."""
        for block in reversed(self._space.blocks(self._size)):
            yield self._positions[block][::-1].astype(np.int64), self._shared[
                block.start + 1 : block.stop + 1
            ][::-1]


class _LcpInducer:
    """Induces LCP values.

    The LCP of adjacent suffixes with the same key is the length of their first run plus the LCP of the suffixes
    that induced them. The latter is the minimum of the LCP values popped between those two suffixes.
    """

    def __init__(self, space: Workspace, n_keys: int, cap: int) -> None:
        self._n_popped = 0
        self._last_with_at_most = np.full(cap + 1, -1)
        self._since = space.filled(n_keys, -1, np.int64)

    def beyond_run(
        self, popped_lcp: np.ndarray, sources: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the LCP after the first run for suffixes with sorted `keys`, induced by block entries `sources`.

        The first suffix of each key gets -1, since it follows a suffix whose run is one symbol shorter.
        """
        min_lcp = np.empty(len(sources), dtype=np.int16)
        min_lcp[1:] = np.minimum.reduceat(
            np.append(popped_lcp, popped_lcp[-1]), sources + 1
        )[:-1]
        key_starts = np.flatnonzero(mark_run_starts(keys))
        range_starts = self._since[keys[key_starts]]
        min_before_block = np.where(
            range_starts < 0, -1, self._last_with_at_most.searchsorted(range_starts)
        )
        min_lcp[key_starts] = np.minimum(
            min_before_block, np.minimum.accumulate(popped_lcp)[sources[key_starts]]
        )

        self._since[keys] = sources + (self._n_popped + 1)
        self._last_with_at_most[popped_lcp] = np.arange(
            self._n_popped, self._n_popped + len(popped_lcp)
        )
        np.maximum.accumulate(self._last_with_at_most, out=self._last_with_at_most)
        self._n_popped += len(popped_lcp)
        return min_lcp


class _RecursionLevel:
    """The text at one recursion level, with the type and queue key of each suffix."""

    def __init__(self, text: np.ndarray, alphabet_size: int, space: Workspace) -> None:
        self.text, self.space = text, space
        self.position_type = np.int32 if len(text) < 2**31 else np.int64
        self._assign_keys(self._classify(alphabet_size))
        lms_blocks = (
            block.start + np.flatnonzero(self.kinds[block] == _VALLEY)
            for block in space.blocks(len(text))
        )
        self.valleys = space.joined(lms_blocks, self.position_type)

    def _classify(self, alphabet_size: int) -> np.ndarray:
        """Compute each suffix's type, the length of the run ending before it, and the longest run per symbol and type.

        Return the run length of each suffix's first symbol.
        """
        text = self.text
        space = self.space
        run_end = len(self.text)
        self.kinds = space.filled(len(text), _FALLING, np.uint8)
        self.run_before, run_lengths = (
            space.filled(len(text) + 1, 0, self.position_type) for _ in range(2)
        )
        self.longest = space.filled(3 * alphabet_size, 0, self.position_type).reshape(
            -1, 3
        )
        for block in reversed(space.blocks(len(text))):
            symbols = text[block]
            positions = np.arange(block.start, block.stop)
            ends = np.where(
                symbols != text.take(positions + 1, mode="clip"), positions + 1, run_end
            )
            ends = np.minimum.accumulate(ends[::-1])[::-1]
            is_s_type = text.take(ends, mode="clip") > symbols
            self.kinds[block] = is_s_type.astype(np.uint8) + (
                is_s_type & (text.take(positions - 1, mode="clip") > symbols)
            )
            run_lengths[block], run_end = ends - positions, ends[0]
            np.maximum.at(self.run_before, ends, run_lengths[block])
            np.maximum.at(
                self.longest.ravel(),
                3 * symbols.astype(np.int64) + self.kinds[block],
                run_lengths[block],
            )
        return run_lengths

    def _assign_keys(self, run_lengths: np.ndarray) -> None:
        """Assign queue keys per symbol: L-type runs by ascending length, then S-type runs by descending length."""
        key_offsets = self.space.filled(len(self.longest) + 1, 0, np.int64)
        for block in self.space.blocks(len(self.longest)):
            n_keys = self.longest[block, _FALLING] + self.longest[block, _RISING:].max(
                axis=1
            )
            key_offsets[1:][block] = key_offsets[block.start] + np.cumsum(n_keys)
        self.keys, self.counts = run_lengths, self.space.filled(
            3 * int(key_offsets[-1]), 0, np.int64
        ).reshape(-1, 3)
        for block in self.space.blocks(len(self.text)):
            symbols = self.text[block]
            kinds = self.kinds[block]
            lengths = run_lengths[block]
            keys = np.where(
                kinds == _FALLING,
                key_offsets[symbols] + lengths - 1,
                key_offsets[1:][symbols] - lengths,
            )
            np.add.at(self.counts.ravel(), 3 * keys + kinds, 1)
            self.keys[block] = keys

    def _only(
        self, kind: int, suffixes: Iterable[SuffixBlock]
    ) -> Iterator[SuffixBlock]:
        for positions, lcp in suffixes:
            if len(match_indices := np.flatnonzero(self.kinds[positions] == kind)):
                yield positions[match_indices], lcp[match_indices]

    def _by_key(
        self, positions: np.ndarray, descending: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys, renumbered and sorted in the direction of the pass, and their stable sort indices."""
        keys = self.keys[positions].astype(np.int64)
        index_bits = len(positions).bit_length()
        packed = (
            len(self.counts) - 1 - keys if descending else keys
        ) << index_bits | np.arange(len(keys))
        packed.sort()
        return packed >> index_bits, packed & (1 << index_bits) - 1

    def _seeded_queue(
        self, seeds: Iterable[SuffixBlock], descending: bool, cap: int
    ) -> SuffixQueue:
        """Build a queue containing the seed suffixes, with capacity for the suffixes to be induced."""
        induced_kinds, seed_kind = (
            (slice(_RISING, None), _FALLING)
            if descending
            else (slice(_RISING), _VALLEY)
        )
        sizes = self.space.filled(len(self.counts), 0, np.int64)
        self.counts[:, induced_kinds].sum(axis=1, out=sizes)
        sizes += self.counts[:, seed_kind]
        queue = SuffixQueue(
            self.space, sizes[::-1] if descending else sizes, self.position_type
        )
        prev_symbol = -1
        for positions, lcp in seeds:
            keys, order = self._by_key(positions, descending)
            positions, lcp = positions[order], lcp[order]
            # At the boundary between a symbol's L-type and S-type suffixes, the LCP is the shorter of their runs.
            boundaries = np.flatnonzero(
                np.diff(self.text[positions], prepend=prev_symbol)
            )
            max_runs = self.longest[self.text[positions[boundaries]]]
            lcp[boundaries] = np.minimum(
                max_runs[:, induced_kinds].max(axis=1), max_runs[:, seed_kind]
            ).clip(max=cap)
            queue.push(keys, positions, lcp)
            prev_symbol = int(self.text[positions[-1]])
        return queue

    def _sweep(
        self, seeds: Iterable[SuffixBlock], descending: bool, cap: int
    ) -> Iterator[SuffixBlock]:
        """Induce the run preceding each popped suffix if it is S-type (descending pass) or L-type (ascending pass)."""
        queue = self._seeded_queue(seeds, descending, cap)
        inducer = _LcpInducer(self.space, len(self.counts), cap)
        empty_suffix = np.array([len(self.text)]), np.zeros(1, dtype=np.int16)
        compare_kind = np.not_equal if descending else np.equal
        for positions, lcp in chain([empty_suffix], queue.drain()):
            run_lengths = self.run_before[positions] * compare_kind(
                self.kinds[positions - 1], _FALLING
            )
            sources = run_lengths.nonzero()[0]
            run_lengths = run_lengths[sources]
            sources, induced = sources.repeat(run_lengths), concat_ranges(
                positions[sources] - run_lengths, run_lengths
            )
            keys, order = self._by_key(induced, descending)
            sources, induced = sources[order], induced[order]
            induced_lcp = (
                positions[sources] - induced + inducer.beyond_run(lcp, sources, keys)
                if cap
                else 0
            )
            queue.push(keys, induced, np.minimum(induced_lcp, cap))
        return queue.backwards()

    def induce(
        self, lms_suffixes: Iterable[SuffixBlock], cap: int
    ) -> Iterator[SuffixBlock]:
        """Induce the ascending order of all suffixes from the order of the LMS suffixes."""
        l_type_suffixes = self._only(_FALLING, self._sweep(lms_suffixes, False, cap))
        return self._sweep(l_type_suffixes, True, cap)

    def _extend(
        self,
        left: np.ndarray,
        right: np.ndarray,
        lcp: np.ndarray,
        limit: np.ndarray | int,
    ) -> np.ndarray:
        """Extend the known LCP of each suffix pair by comparing symbols, up to `limit`."""
        limit = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcp = np.minimum(lcp, limit)
        active = np.flatnonzero(lcp < limit)
        while len(active):
            active = active[
                self.text[left[active] + lcp[active]]
                == self.text[right[active] + lcp[active]]
            ]
            lcp[active] += 1
            active = active[lcp[active] < limit[active]]
        return lcp

    def reduce(self) -> tuple[np.ndarray, int]:
        """Return the ranks of the LMS substrings in text order, and the number of distinct ranks."""
        blocks = self.space.blocks(len(self.valleys))
        text_length = len(self.text)
        lms_index_lookup = self.space.filled(
            text_length // 2 + 1, 0, self.position_type
        )
        for block in blocks:
            lms_index_lookup[self.valleys[block] // 2] = np.arange(
                block.start, block.stop
            )
        unsorted_lms = (
            (self.valleys[block], np.zeros(block.stop - block.start, dtype=np.int16))
            for block in blocks
        )

        ranks = self.space.filled(len(self.valleys), 0, self.position_type)
        n_ranks = 0
        prev_position, prev_length = text_length, 0
        for positions, _ in self._only(_VALLEY, self.induce(unsorted_lms, cap=0)):
            indices = lms_index_lookup[positions // 2].astype(np.int64)
            ends = np.where(
                indices + 1 < len(self.valleys),
                self.valleys.take(indices + 1, mode="clip"),
                text_length,
            )
            lengths = ends - positions + 1
            limits = lengths * (np.diff(lengths, prepend=prev_length) == 0)
            is_new_rank = (
                self._extend(
                    positions, np.append(prev_position, positions[:-1]), 0, limits
                )
                < lengths
            )
            ranks[indices] = n_ranks - 1 + np.cumsum(is_new_rank)
            n_ranks = n_ranks + int(is_new_rank.sum())
            prev_position = positions[-1]
            prev_length = lengths[-1]
        return ranks, n_ranks

    def expand(
        self, reduced_suffixes: Iterable[SuffixBlock], cap: int
    ) -> Iterator[SuffixBlock]:
        """Map sorted suffixes of the reduced text to sorted LMS suffixes, with LCP values in this level's symbols."""
        prev_position = len(self.text)
        for indices, reduced_lcp in reduced_suffixes:
            positions = self.valleys[indices].astype(np.int64)
            known_lcp = self.valleys[indices + reduced_lcp] - positions
            yield positions, self._extend(
                positions, np.append(prev_position, positions[:-1]), known_lcp, cap
            )
            prev_position = positions[-1]


def _sort_permutation(text: np.ndarray, space: Workspace) -> Iterator[SuffixBlock]:
    positions = space.filled(len(text), 0, np.int64)
    for block in space.blocks(len(text)):
        positions[text[block]] = np.arange(block.start, block.stop)
    for block in space.blocks(len(text)):
        yield positions[block], np.zeros(block.stop - block.start, dtype=np.int16)


def sort_suffixes(
    text: np.ndarray, cap: int, space: Workspace, alphabet_size: int = 256
) -> Iterator[SuffixBlock]:
    """Return the suffixes of `text` in ascending order, block by block, with LCP values capped at `cap`."""
    if not len(text):
        return iter(())
    level = _RecursionLevel(text, alphabet_size, space)
    reduced_text, n_ranks = level.reduce()
    if n_ranks == len(reduced_text):
        reduced_suffixes = _sort_permutation(reduced_text, space)
    else:
        reduced_suffixes = sort_suffixes(reduced_text, cap // 2 + 1, space, n_ranks)
    return level.induce(level.expand(reduced_suffixes, cap), cap)
