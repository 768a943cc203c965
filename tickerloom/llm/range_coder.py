"""An adaptive context-mixing range coder for blocks of token ids.

A block is split into lanes of at most ``LANE_TOKENS`` consecutive ids. Each lane has its own range
coder and all lanes advance in lockstep, so each vectorised step encodes one id per lane. The lanes
share a model that is reset for every block and adapts to the ids coded so far. It mixes:

- order 0: the frequency of each id;
- orders 1 and 2: the id that recently followed the same one-token or two-token context.

Mixing weights are learned separately for each combination of the two predictors' hit histories.

Block layout (all integers are unsigned and little-endian)::

    "TLRC" | version u8 | id count u32 | vocabulary size u32 | CRC-32 of the ids as u32s
    | word count per lane u16 ... | lane words u32 ... | CRC-32 of all preceding bytes
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from tickerloom.llm.ragged import sizes_to_offsets

LANE_TOKENS = 500
MAX_VOCABULARY = 1 << 18

_HEADER_FORMAT = "<4sBIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC, _VERSION = b"TLRC", 2
_COUNT_BITS, _WEIGHT_BITS = 19, 10
_TOTAL_BITS = np.uint64(_COUNT_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD_LIMIT = np.uint64(1 << 32)
_ORDER2_SLOTS = 1 << 17
_HIT_HISTORY_BITS = 4
_N_STATES = 2 << 2 * _HIT_HISTORY_BITS
_REFRESH_STEPS = 128


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum or header validation."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _Prediction(NamedTuple):
    """Per-lane predictions from one context table, with a bitmask of recent hits."""

    slots: np.ndarray
    ids: np.ndarray
    record: np.ndarray


class _ContextMixingModel:
    """Mixture distribution over each lane's next id, as integer frequencies summing to 2**29."""

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self.counts = np.zeros(vocabulary_size, np.int64)
        self.tables = [
            np.zeros(vocabulary_size, np.int32),
            np.zeros(_ORDER2_SLOTS, np.int32),
        ]
        self.uses = np.full(_N_STATES, 4.0)
        self.credit = np.ones((2, _N_STATES))
        self.last = self.before_last = np.zeros(n_lanes, np.intp)
        self.uncounted = []
        self.steps = 0
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        free_mass = (1 << _COUNT_BITS) - len(self.counts)
        smoothed = self.counts * 64 + 1
        self.sizes = (1 + smoothed * free_mass // smoothed.sum()).astype(np.int32)
        self.sizes[self.counts.argmax()] += (1 << _COUNT_BITS) - self.sizes.sum()
        self.starts = sizes_to_offsets(self.sizes).astype(np.int32)
        self.id_at = None
        self.weights = (1 + self.credit / self.uses * ((1 << _WEIGHT_BITS) - 3)).astype(
            np.int32
        )

    def _predict(self) -> None:
        context_hash = (self.before_last * 81007 + self.last) & (_ORDER2_SLOTS - 1)
        self.guesses = []
        for table, slots in zip(self.tables, (self.last, context_hash)):
            entries = table.take(slots)
            self.guesses.append(
                _Prediction(
                    slots,
                    entries >> _HIT_HISTORY_BITS,
                    entries & (2**_HIT_HISTORY_BITS - 1),
                )
            )
        order1, order2 = self.guesses
        hit_history = order1.record << _HIT_HISTORY_BITS | order2.record
        self.state = (hit_history << 1 | (order1.ids == order2.ids)).astype(np.intp)
        weights = [order_weights.take(self.state) for order_weights in self.weights]
        self.base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self.masses = [weight << _COUNT_BITS for weight in weights]

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``points``."""
        if self.id_at is None:
            all_ids = np.arange(
                len(self.sizes), dtype=np.min_scalar_type(len(self.sizes))
            )
            self.id_at = np.repeat(all_ids, self.sizes)
        # A prediction's mass sits at the start of its id's interval. Subtracting the part of each
        # mass that lies below the point maps the point onto the order-0 distribution.
        order1, order2 = self.guesses
        order1_is_lower = order1.ids <= order2.ids
        preceding_masses = (
            self.masses[1] * ~order1_is_lower,
            self.masses[0] * order1_is_lower,
        )
        residual = points
        for prediction, mass, preceding_mass in zip(
            self.guesses, self.masses, preceding_masses
        ):
            offset = (
                points
                - self.base_weight * self.starts.take(prediction.ids)
                - preceding_mass
            )
            residual = residual - np.minimum(np.maximum(offset, 0), mass)
        return self.id_at.take((residual / self.base_weight).astype(np.intp))

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's current interval, and update the model."""
        indices = ids.astype(np.intp)
        start = self.base_weight * self.starts.take(indices)
        size = self.base_weight * self.sizes.take(indices)
        hit_masses = [
            mass * (prediction.ids == ids)
            for prediction, mass in zip(self.guesses, self.masses)
        ]
        for prediction, mass, hit_mass in zip(self.guesses, self.masses, hit_masses):
            start += mass * (prediction.ids < ids)
            size += hit_mass
        self._learn(ids, [hit_mass / size for hit_mass in hit_masses])
        self.before_last, self.last = self.last, indices
        self.uncounted.append(indices)
        self.steps += 1
        if self.steps.bit_count() == 1 or self.steps % _REFRESH_STEPS == 0:
            self.counts += np.bincount(
                np.concatenate(self.uncounted), minlength=len(self.counts)
            )
            self.uncounted = []
            self._refresh()
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _learn(self, ids: np.ndarray, posteriors: list[np.ndarray]) -> None:
        # Online expectation-maximisation: each order's weight is its mean posterior probability.
        self.uses += np.bincount(self.state, minlength=_N_STATES)
        for table, prediction, credit, posterior in zip(
            self.tables, self.guesses, self.credit, posteriors
        ):
            credit += np.bincount(self.state, posterior, _N_STATES)
            # Replace predictions that have no recent hits with the observed id.
            updated_ids = prediction.ids + (prediction.record == 0) * (
                ids - prediction.ids
            )
            ids_with_hit_bit = updated_ids << 1 | (prediction.ids == ids)
            table[prediction.slots] = (
                ids_with_hit_bit << (_HIT_HISTORY_BITS - 1) | prediction.record >> 1
            )


def _shape(n_ids: int) -> tuple[int, int]:
    """Return a block's lane count and ids per lane; the last lane is zero-padded."""
    n_lanes = max(1, -(-n_ids // LANE_TOKENS))
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode any number of ids below ``vocabulary_size`` as an independently decodable block."""
    if not 0 < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(f"a vocabulary has 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
        raise ValueError(f"ids must be from 0 to {vocabulary_size - 1}")
    n_lanes, n_steps = _shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids
    model = _ContextMixingModel(vocabulary_size, n_lanes)
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, 2**64 - 1, np.uint64)
    # A carry out of ``low`` is stored in bit 32 of the lane's next word and propagated at the end.
    carry = np.zeros(n_lanes, bool)
    words = np.zeros((n_steps + 2) * n_lanes, np.uint64)
    next_word = np.arange(n_lanes)

    def shift_out(lane_idx: np.ndarray) -> None:
        lane_low = low[lane_idx]
        word_idx = next_word[lane_idx]
        words[word_idx] = lane_low >> _WORD_BITS | carry[lane_idx] * _WORD_LIMIT
        low[lane_idx], carry[lane_idx], next_word[lane_idx] = (
            lane_low << _WORD_BITS,
            False,
            word_idx + n_lanes,
        )
        width[lane_idx] <<= _WORD_BITS

    for column in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        start, size = model.advance(column)
        width >>= _TOTAL_BITS
        increment = width * start
        low += increment
        carry |= low < increment
        width *= size
        shift_out((width < _WORD_LIMIT).nonzero()[0])
    for _ in range(2):
        shift_out(np.arange(n_lanes))
    lengths = next_word // n_lanes
    words = words.reshape(-1, n_lanes)[: lengths.max()].T[
        np.arange(lengths.max()) < lengths[:, None]
    ]
    while len(overflow_idx := np.flatnonzero(words >= _WORD_LIMIT)):
        words[overflow_idx] -= _WORD_LIMIT
        words[overflow_idx - 1] += np.uint64(1)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, _VERSION, len(ids), vocabulary_size, checksum(ids)
    )
    body = header + lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises ``CorruptBlockError`` if either checksum does not match."""
    body = block[:-4]
    if len(body) < _HEADER_BYTES or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    magic, version, n_ids, vocabulary_size, expected_crc = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    if (magic, version) != (_MAGIC, _VERSION):
        raise CorruptBlockError(f"not a token block of version {_VERSION}")
    n_lanes, n_steps = _shape(n_ids)
    lengths = np.frombuffer(body, "<u2", n_lanes, _HEADER_BYTES).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + 2 * n_lanes).astype(
        np.uint64
    )
    model = _ContextMixingModel(vocabulary_size, n_lanes)
    next_word = sizes_to_offsets(lengths)[:-1] + 2
    code_offset = words[next_word - 2] << _WORD_BITS | words[next_word - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    columns = np.empty((n_steps, n_lanes), np.int32)
    for column in columns:
        scale = width >> _TOTAL_BITS
        column[:] = model.find((code_offset // scale).astype(np.int32))
        start, size = model.advance(column)
        code_offset -= scale * start
        width = scale * size
        refill_lanes = (width < _WORD_LIMIT).nonzero()[0]
        word_idx = next_word[refill_lanes]
        code_offset[refill_lanes] = (
            code_offset[refill_lanes] << _WORD_BITS | words[word_idx]
        )
        next_word[refill_lanes] = word_idx + 1
        width[refill_lanes] <<= _WORD_BITS
    ids = columns.T.ravel()[:n_ids]
    if checksum(ids) != expected_crc:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
