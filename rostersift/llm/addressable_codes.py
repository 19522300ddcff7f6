"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

Each value is split into chunks, least significant first. Level 0 stores the first chunk of every value, level 1
the second chunk of those that have one, and so on. A continuation bitmap flags the values with more chunks.
The number of set bits before a value, its *rank*, is its index in the next level.

The layout is little-endian, and every section is padded to a multiple of eight bytes::

    header       uint64: the number of levels, then each level's chunk width and chunk count
    each level   its chunks, packed least significant bit first, and eight padding bytes
                 except for the last level: the bitmap, in whole blocks of 512 bits,
                 and the rank directory, a uint32 count of the set bits before each block
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rostersift.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Per-chunk overhead on all but the last level: one continuation bit plus the amortized rank directory entry.
_BITMAP_BITS_PER_VALUE = 1 + 32 / _BLOCK_BITS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size in bits, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_plans: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for start_bit in reversed(range(max_bits)):
        num_chunks = (
            np.count_nonzero(values >= 2**start_bit) if start_bit else len(values)
        )
        best_plans[start_bit] = min(
            (
                num_chunks
                * (end_bit - start_bit + _BITMAP_BITS_PER_VALUE * (end_bit < max_bits))
                + cost,
                [end_bit - start_bit, *widths],
            )
            for end_bit, (cost, widths) in best_plans.items()
        )
    return best_plans[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode a ``uint32`` array as directly addressable codes."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & np.uint32(2**width - 1), width) + bytes(8))
        if level < len(widths):
            has_next = values >= 2**width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(values) % _BLOCK_BITS)), bitorder="little"
            ).view("<u8")
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            )
            sections += [
                bitmap.tobytes(),
                lengths_to_offsets(block_popcounts)[:-1].astype("<u4").tobytes(),
            ]
            values = values.compress(has_next) >> width
    return b"".join(
        [
            np.array(header, "<u8").tobytes(),
            *(section + bytes(-len(section) % 8) for section in sections),
        ]
    )


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack chunks in groups of eight. A group fills ``width`` bytes, so each lane has a fixed bit offset in it."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((width, len(groups)), np.uint8)
    for lane in range(8):
        lane_chunks = groups[:, lane].copy()
        bit_offset = lane * width
        for byte_offset in range(bit_offset // 8, (bit_offset + width + 7) // 8):
            shift = 8 * byte_offset - bit_offset
            packed[byte_offset] |= (
                lane_chunks >> shift if shift >= 0 else lane_chunks << -shift
            ).astype(np.uint8)
    return packed.T.tobytes()


class _Level(NamedTuple):
    """One level of chunks. ``windows[i]`` is the 64-bit word at byte offset ``i``; the last level's bitmap is empty."""

    width: int
    size: int
    windows: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * np.uint64(self.width)
        return (self.windows[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
            np.uint32
        ) & np.uint32(2**self.width - 1)

    def all_chunks(self) -> np.ndarray:
        chunks = np.empty(self.size, np.uint32)
        for lane in range(8):
            byte_offset, shift = divmod(lane * self.width, 8)
            chunks[lane::8] = (
                self.windows[byte_offset :: self.width][: len(chunks[lane::8])] >> shift
            )
        return chunks & np.uint32(2**self.width - 1)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63) & 1).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one rank directory lookup and popcounts within one block."""
        block_idx = indices // _BLOCK_BITS
        word_idx = indices >> 6
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block_idx])
        prefix_counts = popcounts.sum(
            axis=1, where=np.arange(_BLOCK_WORDS) < (word_idx % _BLOCK_WORDS)[:, None]
        )
        low_bit_mask = (np.uint64(1) << (indices & 63)) - 1
        return (
            self.directory[block_idx]
            + prefix_counts
            + np.bitwise_count(self.bitmap[word_idx] & low_bit_mask)
        )


class AddressableCodes:
    """Zero-copy reader for a buffer of encoded values, which may be a memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview):
        data, cursor = np.frombuffer(buffer, np.uint8), 0

        def read_section(size: int) -> np.ndarray:
            nonlocal cursor
            start, cursor = cursor, cursor + size + -size % 8
            return data[start : start + size]

        num_levels = read_section(8).view("<u8").item()
        self._levels = []
        for level, (width, size) in enumerate(
            read_section(16 * num_levels).view("<u8").reshape(-1, 2).tolist(), 1
        ):
            packed = read_section(-(-size // 8) * width + 8)
            windows = np.ndarray(len(packed) - 7, "<u8", packed, strides=1)
            num_blocks = -(-size // _BLOCK_BITS) if level < num_levels else 0
            bitmap, directory = read_section(8 * _BLOCK_WORDS * num_blocks).view(
                "<u8"
            ), read_section(4 * num_blocks).view("<u4")
            self._levels.append(_Level(width, size, windows, bitmap, directory))

    def __len__(self) -> int:
        return self._levels[0].size

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at the given indices, reading a few words per level for each."""
        indices = np.asarray(indices, np.int64).view(np.uint64)
        if (indices >= len(self)).any():
            raise IndexError(f"There are {len(self)} values.")
        values = np.zeros(len(indices), np.uint32)
        pending_indices = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending_indices] |= level.chunks_at(indices) << shift
            if len(level.bitmap):
                has_next = level.continues_at(indices)
                indices = level.rank(indices[has_next])
                pending_indices = pending_indices[has_next]
                shift = shift + level.width
        return values

    def decode(self) -> np.ndarray:
        """Decode all values. No rank lookups are needed."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.size, bitorder="little"
            ).view(bool)
            high_bits = values << level.width
            values = level.all_chunks()
            values[np.flatnonzero(has_next)] |= high_bits
        return values
