"""Sorted numbers in little more than two bits each beyond their spacing."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB7x")
#: The place of every so many ones in the upper part is kept, as 32 bits.
SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Elias-Fano code of ascending unsigned 64-bit numbers.

    Each number is cut into low bits, stored as they are, and the rest, which
    sets one bit of a bit string at the rest plus the number's index. Sampled
    places of these bits allow ``select`` to start near any index.
    """
    values = np.asarray(values, np.uint64)
    count, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // count).bit_length() - 1) if count else 0
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    high[ones] = 1
    return b"".join((_HEAD.pack(count, len(high), width), ones[::SAMPLE].astype("<u4").tobytes(),
                     np.packbits(high, bitorder="little").tobytes(),
                     np.packbits(low.ravel(), bitorder="little").tobytes()))


class EliasFano:
    """Reads encoded numbers by index, without decoding the others."""

    def __init__(self, data: bytes):
        self.count, self.length, self.width = _HEAD.unpack_from(data)
        at = _HEAD.size + 4 * -(-self.count // SAMPLE)
        self.samples = np.frombuffer(data[_HEAD.size:at], "<u4")
        self.high = np.frombuffer(data, np.uint8, (self.length + 7) // 8, at)
        self.low = data[at + len(self.high):]

    def __len__(self) -> int:
        return self.count

    def select(self, index: int) -> int:
        """The number at ``index``."""
        place = int(self.samples[index // SAMPLE])
        left = index % SAMPLE
        byte, ones = place // 8, int(self.high[place // 8]) >> place % 8 << place % 8
        while (found := ones.bit_count()) <= left:
            left -= found
            byte += 1
            ones = int(self.high[byte])
        for _ in range(left):
            ones &= ones - 1
        rest = byte * 8 + (ones & -ones).bit_length() - 1 - index
        first = index * self.width
        bits = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8], "little")
        return rest << self.width | bits >> first % 8 & (1 << self.width) - 1
