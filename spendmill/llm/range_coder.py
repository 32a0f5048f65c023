"""Block codec for token ids: a range coder with adaptive mixing of order-0, 1 and 2 contexts.

The probability of id x is `w0 * P0(x) + w1 * [x = pred1] + w2 * [x = pred2]`. P0 is the relative
frequency of x so far; pred1 and pred2 are majority-vote predictions from the previous one and two
ids. Weights are learned for each combination of the two predictors' confidence levels. The model is
reset for every block and uses only integer arithmetic, so decoding is platform-independent.

A block is split into lanes of consecutive ids. Each lane has its own range coder and all lanes
share the model, so one vectorized numpy step codes one id per lane.

Layout (little-endian): the header; the block's distinct ids as deflated 32-bit deltas; a 64-bit
code value per lane; 32-bit digits in the order the lanes consume them; a CRC-32 of all prior bytes.
"""

import struct
import zlib

import numpy as np

from spendmill.llm.tokenizing import ID_TYPE

_MAGIC = b"CMR1"
# Magic, number of ids, CRC-32 of the ids, compressed alphabet size in bytes.
_HEADER = struct.Struct("<4sQII")
_CHECKSUM = struct.Struct("<I")

ID_LIMIT = 1 << 20

_LANE_LENGTH = 512
_FULL_RANGE = (1 << 63) - 1
_DIGIT_BITS = 32
# Renormalize by one digit when the range drops below this. Frequency totals never exceed it.
_MIN_RANGE = 1 << 31
_WEIGHT_BITS = 10
_MAX_FREQUENCY_BITS = 21
_CONFIDENCE_LEVELS = 8
_ORDER2_BITS = 18
_STEPS_PER_REFRESH = 16


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a block. All ids must be below `ID_LIMIT`."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    if ids.max(initial=0) >= ID_LIMIT:
        raise ValueError(f"token ids must be below {ID_LIMIT}")
    is_used = np.bincount(ids) > 0
    deltas = zlib.compress(np.diff(np.flatnonzero(is_used), prepend=0).astype(ID_TYPE))
    payload = (
        _encode((np.cumsum(is_used) - 1)[ids], int(is_used.sum())) if len(ids) else b""
    )
    body = (
        _HEADER.pack(_MAGIC, len(ids), zlib.crc32(ids), len(deltas)) + deltas + payload
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` on a checksum mismatch."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    _, count, ids_checksum, alphabet_bytes = _HEADER.unpack_from(body)
    payload_start = _HEADER.size + alphabet_bytes
    deltas = np.frombuffer(zlib.decompress(body[_HEADER.size : payload_start]), ID_TYPE)
    alphabet = np.cumsum(deltas).astype(ID_TYPE)
    ids = (
        alphabet[_decode(body[payload_start:], count, len(alphabet))]
        if count
        else alphabet
    )
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


def _encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    num_lanes, num_steps = _get_lane_shape(len(symbols))
    padded = np.pad(symbols, (0, num_lanes * num_steps - len(symbols)))
    model = _MixtureModel(alphabet_size, num_lanes)
    width = np.full(num_lanes, _FULL_RANGE)
    step_updates = []
    for symbol in np.ascontiguousarray(padded.reshape(num_lanes, num_steps).T):
        model.predict()
        start, size = model.advance(symbol)
        unit = width >> model.total_bits
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        width[renorm_lanes] <<= _DIGIT_BITS
        step_updates.append((unit * start, renorm_lanes))

    # Sum the interval starts from the last digit to the first to avoid carry propagation.
    value = np.zeros(num_lanes, np.int64)
    digits = []
    for start, renorm_lanes in reversed(step_updates):
        digits.append(value[renorm_lanes].astype("<u4"))
        value[renorm_lanes] >>= _DIGIT_BITS
        value += start
    return value.astype("<i8").tobytes() + np.concatenate(digits[::-1]).tobytes()


def _decode(payload: bytes, count: int, alphabet_size: int) -> np.ndarray:
    num_lanes, num_steps = _get_lane_shape(count)
    value = np.frombuffer(payload, "<i8", num_lanes).astype(np.int64)
    digits = np.frombuffer(payload[value.nbytes :], "<u4")
    model = _MixtureModel(alphabet_size, num_lanes)
    width = np.full(num_lanes, _FULL_RANGE)
    symbols = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        model.predict()
        unit = width >> model.total_bits
        symbols[step] = symbol = model.symbol_at(value // unit)
        start, size = model.advance(symbol)
        value -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        width[renorm_lanes] <<= _DIGIT_BITS
        value[renorm_lanes] = (
            value[renorm_lanes] << _DIGIT_BITS | digits[: len(renorm_lanes)]
        )
        digits = digits[len(renorm_lanes) :]
    return symbols.T.ravel()[:count]


def _get_lane_shape(count: int) -> tuple[int, int]:
    num_lanes = -(-count // _LANE_LENGTH)
    return num_lanes, -(-count // num_lanes)


class _MajorityVotePredictor:
    """Predicts the next symbol for each context using a streaming majority vote."""

    def __init__(self, num_contexts: int):
        self._symbols = np.zeros(num_contexts, np.int32)
        self._votes = np.zeros(num_contexts, np.int8)

    def predict(self, context: np.ndarray) -> None:
        self._context = context
        self.guess = self._symbols[context].astype(np.int64)
        self.confidence = self._votes[context]

    def advance(self, symbol: np.ndarray) -> np.ndarray:
        """Update the votes with the observed symbols and return a mask of correct predictions."""
        is_hit = self.guess == symbol
        is_empty = self.confidence == 0
        votes = self.confidence + 2 * (is_hit | is_empty).view(np.int8) - 1
        self._votes[self._context] = np.minimum(votes, _CONFIDENCE_LEVELS - 1)
        candidate = self.guess + is_empty * (symbol - self.guess)
        self._symbols[self._context] = candidate.astype(np.int32)
        return is_hit


class _MixtureModel:
    """Context-mixing model for encoder and decoder. Frequencies sum to at most `2 ** total_bits`."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._frequency_bits = min(alphabet_size.bit_length() + 6, _MAX_FREQUENCY_BITS)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._order0 = np.ones(alphabet_size, np.int64)
        self._order1 = _MajorityVotePredictor(alphabet_size)
        self._order2 = _MajorityVotePredictor(1 << _ORDER2_BITS)
        # Per predictor state, how often each order was the highest one to predict correctly.
        self._wins = np.ones((3, 2 * _CONFIDENCE_LEVELS**2), np.int64)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._steps = 0

    def predict(self) -> None:
        """Compute the next-symbol distribution for each lane."""
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._refresh()
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 162013 + self._last) & ((1 << _ORDER2_BITS) - 1)
        )
        confidences = order1.confidence * _CONFIDENCE_LEVELS + order2.confidence
        self._state = (2 * confidences + (order1.guess == order2.guess)).astype(
            np.int64
        )
        self._w0, self._w1, self._w2 = (
            weights[self._state] for weights in self._weights
        )

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains `point`, for each lane.

        Subtracting the probability mass of the two predictions reduces this to an order-0 lookup.
        """
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        start1 = self._w0 * self._starts[pred1] + self._w2 * (pred2 < pred1)
        start2 = self._w0 * self._starts[pred2] + self._w1 * (pred1 <= pred2)
        pred_mass = np.clip(point - start1, 0, self._w1) + np.clip(
            point - start2, 0, self._w2
        )
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._owners[(point - pred_mass) // self._w0].astype(np.int64)

    def advance(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the symbols and return their pre-update interval start and size."""
        order1, order2 = self._order1, self._order2
        start = self._w0 * self._starts[symbol]
        start += self._w1 * (order1.guess < symbol) + self._w2 * (order2.guess < symbol)
        hit1 = order1.advance(symbol)
        hit2 = order2.advance(symbol)
        size = self._w0 * self._sizes[symbol] + self._w1 * hit1 + self._w2 * hit2

        best_order = np.maximum(2 * hit2, hit1)
        np.add.at(
            self._wins.reshape(-1), best_order * self._wins.shape[1] + self._state, 1
        )
        np.add.at(self._order0, symbol, 1)
        self._before_last, self._last = self._last, symbol
        self._steps += 1
        return start, size

    def _refresh(self) -> None:
        self._weights = _normalize_frequencies(self._wins, _WEIGHT_BITS)
        # Orders 1 and 2 assign their entire weight to a single predicted symbol.
        self._weights[1:] <<= self._frequency_bits
        self._sizes = _normalize_frequencies(self._order0, self._frequency_bits)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._owners = None


def _normalize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale the counts along the first axis to positive integers that sum to at most 2 ** bits."""
    return 1 + counts * ((1 << bits) - len(counts)) // counts.sum(axis=0)
