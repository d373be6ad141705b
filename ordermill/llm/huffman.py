"""Length-limited canonical Huffman codes with vectorized block encoding and decoding."""

import numpy as np

from ordermill.llm.batches import Ragged, lengths_to_offsets, concat_ranges, run_starts

# A code must fit in a four-byte window at a bit offset of up to seven.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits`. Unused symbols get length 0.

    Uses the package-merge algorithm from Larmore and Hirschberg, "A Fast Algorithm for Optimal
    Length-Limited Huffman Codes" (JACM 1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 2**max_bits:
        raise ValueError(
            f"Can't give {len(used_symbols)} ids codes of at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_symbols))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[used_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by symbol.

    Each encoded row is byte-aligned and has a checkpoint every `block_size` symbols. A checkpoint
    is a block's bit offset from the start of the row, and lets the block be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = lengths
        self.block_size = block_size
        self.width = int(lengths.max(initial=1))
        self.symbols = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        # Number of `width`-bit patterns that have each symbol's code as a prefix.
        self.spans = 1 << (self.width - lengths[self.symbols].astype(np.int64))
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        span_starts = lengths_to_offsets(self.spans)[:-1].view(np.uint64)
        self.left_aligned[self.symbols] = span_starts << np.uint64(64 - self.width)

    def block_counts(self, row_lengths: np.ndarray) -> np.ndarray:
        return -(-row_lengths // self.block_size)

    def encode(self, rows: Ragged) -> tuple[Ragged, Ragged]:
        """Return the encoded bytes and block checkpoints for each row."""
        symbols = rows.values.astype(np.intp)
        unaligned_offsets = lengths_to_offsets(self.lengths[symbols])
        row_bit_offsets = unaligned_offsets[rows.offsets]
        row_byte_offsets = lengths_to_offsets((np.diff(row_bit_offsets) + 7) // 8)
        bit_offsets = unaligned_offsets[:-1] + np.repeat(
            (8 * row_byte_offsets - row_bit_offsets)[:-1], rows.lengths
        )

        # Pack codes starting in the same 32-bit word into 64 bits; overflow goes to the next word.
        shifted_codes = self.left_aligned[symbols] >> (bit_offsets & 31).view(np.uint64)
        word_starts = run_starts(word_indices := bit_offsets >> 5)
        packed = np.zeros(row_byte_offsets[-1] // 4 + 2, np.uint64)
        packed[word_indices[word_starts] + 1] = np.bitwise_or.reduceat(
            shifted_codes, word_starts
        )
        words = (packed[1:] >> np.uint64(32) | packed[:-1]).astype(">u4")

        n_blocks = self.block_counts(rows.lengths)
        starts = np.repeat(rows.offsets[:-1], n_blocks)
        checkpoints = (
            unaligned_offsets[starts + self.block_size * concat_ranges(0, n_blocks)]
            - unaligned_offsets[starts]
        )
        payload = Ragged(words.view(np.uint8)[: row_byte_offsets[-1]], row_byte_offsets)
        return payload, Ragged(checkpoints, lengths_to_offsets(n_blocks))

    def decode(
        self, data: bytes, start_bits: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks of `sizes` symbols at bit offsets `start_bits` in `data`.

        Decoding is vectorized across blocks, with one table lookup per block per step.
        """
        entries = self.symbols << 5 | self.lengths[self.symbols]
        table = np.repeat(entries.astype(np.uint32), self.spans)
        byte_windows = np.ndarray(
            len(data) + 1, ">u4", data + bytes(4), strides=1
        ).astype(np.uint32)
        steps = np.arange(sizes.max(initial=0))
        decoded = np.empty((len(steps), len(sizes)), np.uint32)
        bit_offsets = start_bits.astype(np.int64)
        for row in decoded:
            # Shorter blocks read past their end; the extra symbols are masked out below.
            window = byte_windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            table.take(window >> (32 - self.width), mode="clip", out=row)
            bit_offsets += row & 31
        return decoded.T[steps < sizes[:, None]] >> 5
