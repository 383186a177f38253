"""Static interleaved rANS (range asymmetric numeral system) codec for blocks of token ids.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` of a block belongs to lane ``i % lanes``. The lanes advance in lockstep, each with its
own 64-bit state, and share one stream of 32-bit words. The block layout is (little-endian):

=========== ====================================================================================
header      ``RANS``, number of ids (8 bytes), lanes, steps per segment, CRC-32 of the table
checkpoints per segment: its word offset (8 bytes), CRC-32 of its ids, and every lane's state
words       the encoded stream
trailer     CRC-32 of all preceding bytes
=========== ====================================================================================

Each block can be decoded independently given the shared frequency table, and each segment given
its checkpoint.
"""

import struct
import zlib

import numpy as np

MAGIC = b"RANS"
MAX_LANES = 1024
SEGMENT_STEPS = 512

# Frequencies sum to 2 ** PRECISION_BITS. States lie in [STATE_LOWER_BOUND, STATE_LOWER_BOUND << 32).
PRECISION_BITS = 20
STATE_LOWER_BOUND = 1 << 31

_HEADER = struct.Struct("<4sQIII")
_TRAILER = struct.Struct("<I")


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies summing to ``2 ** PRECISION_BITS``; nonzero counts stay nonzero."""
    nonzero = counts > 0
    free_slots = (1 << PRECISION_BITS) - int(nonzero.sum())
    if free_slots < 0:
        raise ValueError(f"A table holds at most {1 << PRECISION_BITS} different ids")
    frequencies = nonzero + np.floor(counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[np.argmax(counts)] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks with one frequency table, which is indexed by id."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != 1 << PRECISION_BITS:
            raise CorruptBlockError(
                f"The frequencies do not sum to {1 << PRECISION_BITS}"
            )
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._table_checksum = zlib.crc32(self._id_of_slot)

    def encode(self, ids: np.ndarray, max_lanes: int = MAX_LANES) -> bytes:
        """Encode ``ids`` as one block. Encoding runs in reverse so that decoding runs forward."""
        ids = ids.astype("<u4")
        if not self._frequency[np.flatnonzero(np.bincount(ids))].all():
            raise ValueError("An id has no frequency in the table")
        lanes = int(np.clip(len(ids) // SEGMENT_STEPS, 1, max_lanes))
        segment_size = lanes * SEGMENT_STEPS
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
        states = np.full(lanes, STATE_LOWER_BOUND, np.uint64)
        streams = []
        for segment_idx in reversed(range(len(checkpoints))):
            segment = ids[segment_idx * segment_size : (segment_idx + 1) * segment_size]
            streams.insert(0, self._encode_segment(segment, states))
            checkpoints[segment_idx] = (0, zlib.crc32(segment), states)
        checkpoints["word"][1:] = np.cumsum([len(stream) for stream in streams[:-1]])

        header = _HEADER.pack(
            MAGIC, len(ids), lanes, SEGMENT_STEPS, self._table_checksum
        )
        body = b"".join(
            [header, checkpoints.tobytes(), *[words.tobytes() for words in streams]]
        )
        return body + _TRAILER.pack(zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding only the segments needed."""
        body = memoryview(block)[: -_TRAILER.size]
        trailer = block[-_TRAILER.size :]
        if len(body) < _HEADER.size or _TRAILER.pack(zlib.crc32(body)) != trailer:
            raise CorruptBlockError("A block does not match its checksum")
        magic, count, lanes, steps, table_checksum = _HEADER.unpack_from(body)
        if magic != MAGIC or table_checksum != self._table_checksum:
            raise CorruptBlockError("A block was not written with this frequency table")
        segment_size = lanes * steps
        end = count if end is None else min(end, count)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(lanes), -(-count // segment_size), _HEADER.size
        )
        words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")

        segments = [np.empty(0, "<u4")]
        for segment_idx in range(start // segment_size, -(-end // segment_size)):
            word_offset, checksum, states = checkpoints[segment_idx]
            length = min(segment_size, count - segment_idx * segment_size)
            segments.append(
                self._decode_segment(words[word_offset:], states.copy(), length)
            )
            if zlib.crc32(segments[-1]) != checksum:
                raise CorruptBlockError("Decoded ids do not match their checksum")
        return np.concatenate(segments)[start % segment_size :][: end - start]

    def _encode_segment(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode one segment and return its words in decoding order.

        ``states`` is updated in place to the decoder's initial states for this segment.
        """
        frequencies = self._frequency[ids]
        first_slots = self._first_slot[ids]
        words = []
        for i in reversed(range(0, len(ids), len(states))):
            frequency = frequencies[i : i + len(states)]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + first_slots[i : i + len(states)]
            )
        return np.concatenate(words[::-1])

    def _decode_segment(
        self, words: np.ndarray, states: np.ndarray, count: int
    ) -> np.ndarray:
        ids, pos = np.empty(count, "<u4"), 0
        for i in range(0, count, len(states)):
            state = states[: count - i]
            slot = state & ((1 << PRECISION_BITS) - 1)
            symbols = ids[i : i + len(state)] = self._id_of_slot.take(
                slot.view(np.int64)
            )
            state >>= PRECISION_BITS
            state *= self._frequency.take(symbols)
            state += slot - self._first_slot.take(symbols)
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[pos : pos + len(renorm_lanes)]
            )
            pos += len(renorm_lanes)
        return ids


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])
