"""Elias-Fano encoding of a non-decreasing sequence (Vigna, "Quasi-succinct indices", WSDM 2013).

Each of n values bounded by u is split into low and high bits. The low log2(u / n) bits are stored verbatim. The high
bits are unary-coded: value i sets bit ``high + i`` in a bit vector of at most 3n bits. The position of every 256th set
bit is sampled, so ``select`` can decode any value by scanning only a short range of that vector.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256
_HEADER_FORMAT = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> "EliasFano":
        values = values.astype(np.uint64)
        count = len(values)
        low_width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        lows = (values[:, None] >> np.arange(low_width, dtype=np.uint64)) & np.uint64(1)
        set_bits = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        highs = np.zeros(set_bits[-1] + 1 if count else 0, np.uint8)
        highs[set_bits] = 1
        packed = (
            np.packbits(bits.astype(np.uint8), bitorder="little")
            for bits in (lows, highs)
        )
        return EliasFano(
            count, low_width, *packed, set_bits[::SAMPLE_INTERVAL].astype("<u4")
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, len(self.highs), self.low_width
        )
        return b"".join(
            [header, self.lows.tobytes(), self.highs.tobytes(), self.samples.tobytes()]
        )

    @staticmethod
    def from_bytes(data: bytes) -> "EliasFano":
        count, high_bytes, low_width = struct.unpack_from(_HEADER_FORMAT, data)
        low_bytes = -(-count * low_width // 8)
        payload = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES)
        lows, highs, samples = np.split(payload, [low_bytes, low_bytes + high_bytes])
        return EliasFano(
            count, low_width, lows, highs, np.frombuffer(samples.tobytes(), "<u4")
        )

    def select_run(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at positions ``[start, stop)``, reading only the bits around that range."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"The positions {start} to {stop} are not among {self.count}."
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        sample_idx = start // SAMPLE_INTERVAL
        next_sample_idx = (stop - 1) // SAMPLE_INTERVAL + 1
        high_offset = int(self.samples[sample_idx])
        last_byte = (
            int(self.samples[next_sample_idx]) // 8
            if next_sample_idx < len(self.samples)
            else len(self.highs)
        )
        set_bits = high_offset + np.flatnonzero(
            _unpack_bits(self.highs[high_offset // 8 : last_byte + 1])[
                high_offset % 8 :
            ]
        )
        highs = set_bits[start - sample_idx * SAMPLE_INTERVAL :][
            : stop - start
        ] - np.arange(start, stop)
        low_offset = start * self.low_width
        num_bits = (stop - start) * self.low_width
        lows = _unpack_bits(
            self.lows[low_offset // 8 : (low_offset + num_bits) // 8 + 1]
        )[low_offset % 8 :][:num_bits]
        powers = np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        return (
            highs.astype(np.uint64) << np.uint64(self.low_width)
            | lows.reshape(stop - start, -1) @ powers
        )

    def select(self, position: int) -> int:
        """Decode the value at ``position``."""
        return int(self.select_run(position, position + 1)[0])
