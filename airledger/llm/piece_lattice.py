"""SentencePiece encoding as a best-path (Viterbi) search in the max-plus semiring.

The lattice of a text has an edge for every occurrence of a vocabulary piece. A sequence of pieces is the byte-pair
encoding (BPE) of its text if and only if each adjacent pair is the encoding of its own text (Berglund and van der
Merwe, "Formalizing BPE tokenization"). A transition therefore scores -1 for a valid pair and minus infinity otherwise,
and the best path matches the result of the model's merges. Unlike merging, the search can run chunk by chunk.

Input texts are UTF-8 bytes that already include the model's leading space, with plain spaces as word boundary markers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from airledger.llm.arrays import (
    iter_bounded_slices,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

WORD_MARK = "▁"

_BATCH_BYTES = 1 << 18
_CACHE_SLOTS = 2_097_143
# Merges never cross a newline, so this isolates a text from the leading space that SentencePiece adds.
_SENTINEL = "\n"


class Chunk(NamedTuple):
    """The byte range `start:end` of `content`, which includes the maximum piece length of context on each side."""

    content: bytes
    start: int
    end: int


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes of each piece, indexed by id. Control ids and the unknown id map to empty bytes."""

    def decode_piece(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes.fromhex(piece[3:-1])
        is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
        return b"" if is_special else piece.replace(WORD_MARK, " ").encode()

    return [decode_piece(piece_id) for piece_id in range(len(model))]


class Vocabulary:
    """Lookup tables for a model's pieces, including a trie in which transition `steps[i]` leads to node i + 1."""

    def __init__(self, model_proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_proto)
        piece_texts = piece_bytes(model)
        self.model_proto = model_proto
        self.no_piece = model.unk_id()
        self.ids = {
            text: piece
            for piece, text in enumerate(piece_texts)
            if text and not model.is_byte(piece)
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.lengths = np.array([len(text) for text in piece_texts])
        self.longest = int(self.lengths.max())

        transitions, terminal_nodes = {}, []
        for text in self.ids:
            node = 0
            for byte in text:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.steps = np.array(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = list(self.ids.values())

        # Indexed by byte pair: true if the second byte starts a character and no piece contains the pair.
        self.is_break = (np.arange(1 << 16) & 0xC0) != 0x80
        non_root_steps = self.steps[self.steps > 0xFF]
        self.is_break[
            (self.steps[(non_root_steps >> 8) - 1] & 0xFF) << 8 | non_root_steps & 0xFF
        ] = False


class Lattice:
    """Vectorized best-path search over a batch of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._trie = pd.Index(vocabulary.steps)
        self._model = SentencePieceProcessor(model_proto=vocabulary.model_proto)
        self._names = {piece: text.decode() for text, piece in vocabulary.ids.items()}
        self._verdicts = np.full(_CACHE_SLOTS, -1)

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are preceded by a piece boundary on every path."""
        return self._vocabulary.is_break.take(
            np.roll(data, 1).astype(np.uint16) << 8 | data
        )

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces re-encodes to itself. Results are stored in a fixed-size cache."""
        pair_keys = left_ids << 31 | right_ids
        entries = self._verdicts[pair_keys % _CACHE_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            expected = [
                [piece for piece in divmod(key, 1 << 31) if piece in self._names]
                for key in new_keys.tolist()
            ]
            texts = [
                _SENTINEL + "".join(map(self._names.get, pieces)) for pieces in expected
            ]
            prefix, *encodings = self._model.encode([_SENTINEL, *texts], num_threads=1)
            new_entries = new_keys << 1 | [
                encoding == prefix + pieces
                for encoding, pieces in zip(encodings, expected)
            ]
            self._verdicts[new_keys % _CACHE_SLOTS], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _edges(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece in the texts. Uncovered bytes fall back to byte pieces."""
        matches = []
        match_ends = np.zeros(len(data), dtype=np.int64)
        positions = np.flatnonzero((data & 0xC0) != 0x80)
        nodes = np.zeros(len(positions), dtype=np.int64)
        while len(positions):
            nodes = self._trie.get_indexer(nodes << 8 | data[positions]) + 1
            positions = positions + 1
            pieces = self._vocabulary.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            starts = positions[matched] - (len(matches) + 1)
            matches.append((starts, pieces[matched]))
            match_ends[starts] = positions[matched]
            active = np.flatnonzero(
                (nodes > 0) & (positions < text_ends[positions - 1])
            )
            nodes = nodes[active]
            positions = positions[active]
        uncovered = np.flatnonzero(
            np.maximum.accumulate(match_ends) <= np.arange(len(data))
        )
        starts, pieces = zip(
            *matches, (uncovered, self._vocabulary.byte_ids[data[uncovered]])
        )
        return np.concatenate(starts), np.concatenate(pieces)

    def _forward(
        self, data: np.ndarray, offsets: np.ndarray, first_lens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and last piece of the best path to each position from the start of its text.

        A nonzero value in `first_lens` is the required length of that text's first piece. A prefix has only one
        encoding, so at most one path with a finite score reaches each position.
        """
        text_indices = offsets_to_parent_indices(offsets)
        lengths = self._vocabulary.lengths
        starts, pieces = self._edges(data, offsets[1:][text_indices])
        depths = (np.arange(len(data)) - offsets[text_indices]).astype(
            np.min_scalar_type(np.diff(offsets).max())
        )[starts]
        scores = np.full(len(data) + 1, -np.inf)
        last_ids = np.full(len(data) + 1, self._vocabulary.no_piece)

        first_edges, *later_edges = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        first_len = first_lens[text_indices[starts[first_edges]]]
        piece = pieces[first_edges]
        is_valid = (
            (first_len == 0) | (first_len == lengths[piece])
        ) & self._may_follow(last_ids[starts[first_edges]], piece)
        ends = (starts[first_edges] + lengths[piece])[is_valid]
        scores[ends], last_ids[ends] = -1, piece[is_valid]
        for edges in later_edges:
            start, piece = starts[edges], pieces[edges]
            valid = np.flatnonzero(
                self._may_follow(last_ids[start], piece) & (scores[start] > -np.inf)
            )
            start, piece = start[valid], piece[valid]
            ends = start + lengths[piece]
            scores[ends], last_ids[ends] = scores[start] - 1, piece
        return scores, last_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids on each text's best path, found by backtracking from its end."""
        results = [pa.array([], pa.list_(pa.int32()))]
        for batch in iter_bounded_slices(flat_bytes(texts)[1], _BATCH_BYTES):
            data, offsets = flat_bytes(texts[batch])
            _, last_ids = self._forward(
                data, offsets, np.zeros(len(offsets), dtype=np.int64)
            )
            is_boundary = np.zeros(len(data) + 1, dtype=bool)
            positions = offsets
            while len(positions):
                is_boundary[positions] = True
                positions = positions - self._vocabulary.lengths[last_ids[positions]]
                positions = positions[~is_boundary[positions]]
            ends = np.flatnonzero(is_boundary)[1:]
            results.append(
                to_list_array(
                    last_ids[ends].astype(np.int32),
                    np.searchsorted(ends, offsets, "right"),
                )
            )
        return pa.concat_arrays(results)

    def _states(self, content: bytes, boundary: int) -> np.ndarray:
        """Return the start and end offsets of each piece that could cover the last byte before `boundary`."""
        max_length = self._vocabulary.longest
        ids = self._vocabulary.ids
        states = [
            (start, end)
            for start in range(max(boundary - max_length, 0), boundary)
            for end in range(boundary, min(start + max_length, len(content)) + 1)
            if content[start:end] in ids
        ]
        return np.array(states or [(max(boundary - 1, 0), boundary)])

    def _shortened(self, chunk: Chunk) -> Chunk:
        """Replace the bytes between the first and last break with a sentinel; they add the same score to every path."""
        low = chunk.start + self._vocabulary.longest
        high = max(chunk.end - self._vocabulary.longest, 0)
        breaks = low + np.flatnonzero(
            self.breaks(np.frombuffer(chunk.content, np.uint8))[low:high]
        )
        if not len(breaks):
            return chunk
        content = (
            chunk.content[: breaks[0]]
            + _SENTINEL.encode()
            + chunk.content[breaks[-1] :]
        )
        return Chunk(
            content, chunk.start, chunk.end + len(content) - len(chunk.content)
        )

    def transfers(
        self, chunks: Sequence[Chunk]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's transfer matrix and the number of bytes each exit state extends past the chunk's end.

        Element (i, j) is the best score from entry state i to exit state j, up to an additive constant.
        """
        chunks = [self._shortened(chunk) for chunk in chunks]
        entry_states = [self._states(chunk.content, chunk.start) for chunk in chunks]
        scan_bytes = np.array(
            [
                len(chunk.content) * len(states)
                for chunk, states in zip(chunks, entry_states)
            ]
        )
        for batch in iter_bounded_slices(lengths_to_offsets(scan_bytes), _BATCH_BYTES):
            suffixes = [
                chunk.content[start:]
                for chunk, states in zip(chunks[batch], entry_states[batch])
                for start, _ in states
            ]
            (data, offsets), (starts, ends) = (
                flat_bytes(pa.array(suffixes, pa.binary())),
                np.concatenate(entry_states[batch]).T,
            )
            scores, last_ids = self._forward(data, offsets, ends - starts)
            offsets_by_chunk = np.split(
                offsets[:-1] - starts,
                np.cumsum([len(states) for states in entry_states[batch]]),
            )
            for chunk, base_offsets in zip(chunks[batch], offsets_by_chunk):
                exit_starts, exit_ends = self._states(chunk.content, chunk.end).T
                positions = base_offsets[:, None] + exit_ends
                matches_exit = (
                    self._vocabulary.lengths[last_ids[positions]]
                    == exit_ends - exit_starts
                )
                yield np.where(
                    matches_exit, scores[positions], -np.inf
                ), exit_ends - chunk.end


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two consecutive chunks' transfer matrices. The product is associative."""
    return (left[:, :, None] + right).max(axis=1)


def best_exit_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path, using a recursive scan that combines chunks pairwise."""
    if len(matrices) == 1:
        return [int(matrices[0][0].argmax())]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    pair_exits = best_exit_states(
        [max_plus(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    exit_states = []
    for pair, entry_state, exit_state in zip(pairs, [0, *pair_exits], pair_exits):
        exit_states += (
            [int((pair[0][entry_state] + pair[1][:, exit_state]).argmax()), exit_state]
            if len(pair) == 2
            else [exit_state]
        )
    return exit_states
