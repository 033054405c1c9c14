"""Range coding for blocks of token IDs, using an adaptive model trained from scratch on each block.

A block is split into lanes of consecutive IDs. Each lane has its own range coder, and all lanes advance
in lockstep, one ID per step. They share a single model, which is refit at each of the `LEARNING_STEPS`.

Block layout (all integers are little-endian):

    4 bytes    "PFRC"
    5 uint32   version, ID count, CRC-32 of the IDs as uint32, lane count, compressed alphabet size in bytes
    ...        alphabet: the sorted distinct IDs, delta-encoded as uint32 and zlib-compressed
    uint16s    word count of each lane, followed by the encoded words in lane order
    1 uint32   CRC-32 of all preceding bytes
"""

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np

from pointfold.llm.context_mixing import (
    MAX_SYMBOL_BITS,
    ContextMixture,
    floor_divide,
    fit_mixture,
    symbol_bits,
)

MAGIC, VERSION = b"PFRC", 1
IDS_PER_LANE = 384
LEARNING_STEPS = (2, 8, 24, 96)
MAX_ID = (1 << MAX_SYMBOL_BITS) - 1

# Each coder's state spans three 16-bit words and is renormalized by one word whenever its range fits in two.
_WORD_BITS = 16
_TOP = 1 << 3 * _WORD_BITS
_BOTTOM = 1 << 2 * _WORD_BITS
_HEADER_FORMAT = "<4s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum or header validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Encode one or more IDs in the range 0 to `MAX_ID` as an independently decodable block."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(
            f"a block must have at least one id, and only ids from 0 to {MAX_ID}"
        )
    is_used = np.zeros(ids.max() + 1, dtype=bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used)
    num_lanes = -(-len(ids) // IDS_PER_LANE)
    symbols = np.zeros(
        (num_lanes, -(-len(ids) // num_lanes)), dtype=np.min_scalar_type(len(alphabet))
    )
    symbols.ravel()[: len(ids)] = (is_used.cumsum() - 1).astype(symbols.dtype)[ids]

    alphabet_data = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"))
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        VERSION,
        len(ids),
        zlib.crc32(ids.astype("<u4")),
        num_lanes,
        len(alphabet_data),
    )
    block = b"".join(
        [
            header,
            alphabet_data,
            *(part.astype("<u2") for part in _encode_lanes(symbols, len(alphabet))),
        ]
    )
    return block + struct.pack("<I", zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to little-endian uint32 IDs, verifying the checksums of both the stored bytes and the IDs."""
    payload = memoryview(block)[:-4]
    if (
        len(payload) < _HEADER_BYTES
        or struct.pack("<I", zlib.crc32(payload)) != block[-4:]
    ):
        raise CorruptBlockError("the bytes of a block do not match their checksum")
    magic, version, num_ids, checksum, num_lanes, alphabet_nbytes = struct.unpack_from(
        _HEADER_FORMAT, payload
    )
    if (magic, version) != (MAGIC, VERSION):
        raise CorruptBlockError(f"not a block of version {VERSION}")
    alphabet = (
        np.frombuffer(zlib.decompress(payload[_HEADER_BYTES:][:alphabet_nbytes]), "<u4")
        .cumsum()
        .astype("<u4")
    )
    lane_sizes, words = np.split(
        np.frombuffer(payload[_HEADER_BYTES + alphabet_nbytes :], "<u2"), [num_lanes]
    )
    ids = alphabet[
        _decode_lanes(
            lane_sizes, words, -(-num_ids // num_lanes), len(alphabet)
        ).ravel()[:num_ids]
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a block do not match their checksum")
    return ids


def _steps(
    symbols_by_step: np.ndarray, alphabet_size: int
) -> Iterator[tuple[np.ndarray, ContextMixture, np.ndarray]]:
    """Yield each step's symbols, current model and preceding contexts. The decoder fills in the symbols in place."""
    bits = symbol_bits(alphabet_size)
    num_lanes = symbols_by_step.shape[1]
    contexts = np.zeros(num_lanes, dtype=np.int64)
    history = np.empty((LEARNING_STEPS[-1], num_lanes), dtype=np.int64)
    for step, symbols in enumerate(symbols_by_step):
        if step in (0, *LEARNING_STEPS):
            model = fit_mixture(history[:step], alphabet_size)
        yield symbols, model, contexts
        ngrams = contexts << bits | symbols
        history[step : step + 1], contexts = ngrams, ngrams & (1 << 2 * bits) - 1


def _widen(ranges: np.ndarray, shift: Callable[[np.ndarray], None]) -> None:
    """Renormalize lanes whose range has dropped below `_BOTTOM`, shifting one word at a time."""
    while len(lane_ids := (needs_shift := ranges < _BOTTOM).nonzero()[0]):
        shift(lane_ids)
        ranges <<= needs_shift * np.uint8(_WORD_BITS)


def _encode_lanes(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each row of symbols as one lane and return the per-lane word counts and the concatenated words."""
    num_lanes, num_steps = symbols.shape
    lows, ranges = np.zeros(num_lanes, dtype=np.int64), np.full(num_lanes, _TOP)
    # Each symbol emits at most two words. Words are buffered by position, then lane, and may hold a pending carry.
    words, offsets = np.zeros(
        (2 * num_steps + 2) * num_lanes, dtype=np.int32
    ), np.arange(num_lanes)

    def shift_out(lane_ids: np.ndarray) -> None:
        lane_lows = lows[lane_ids]
        lane_offsets = offsets[lane_ids]
        words[lane_offsets], offsets[lane_ids] = (
            lane_lows >> 2 * _WORD_BITS,
            lane_offsets + num_lanes,
        )
        lows[lane_ids] = (lane_lows & _BOTTOM - 1) << _WORD_BITS

    for step_symbols, model, contexts in _steps(symbols.T.copy(), alphabet_size):
        starts, ends = model.intervals(contexts, step_symbols.astype(np.int64))
        ranges >>= model.bits
        lows += ranges * starts
        ranges *= ends - starts
        _widen(ranges, shift_out)
    # Round up to two words so the code stays within its interval regardless of what the decoder reads next.
    lows += (1 << _WORD_BITS) - 1
    for _ in range(2):
        shift_out(np.arange(num_lanes))

    lane_sizes = offsets // num_lanes
    words = words.reshape(-1, num_lanes)[: lane_sizes.max()].T[
        np.arange(lane_sizes.max()) < lane_sizes[:, None]
    ]
    while (carries := words >> _WORD_BITS).any():
        words &= (1 << _WORD_BITS) - 1
        words[:-1] += carries[1:]
    return lane_sizes, words


def _decode_lanes(
    lane_sizes: np.ndarray, words: np.ndarray, num_steps: int, alphabet_size: int
) -> np.ndarray:
    words, offsets = (
        np.pad(words, (0, 1)),
        lane_sizes.cumsum(dtype=np.int64) - lane_sizes,
    )
    codes, ranges = np.zeros(len(lane_sizes), dtype=np.int64), np.full(
        len(lane_sizes), _TOP
    )

    def shift_in(lane_ids: np.ndarray) -> None:
        lane_offsets = offsets[lane_ids]
        codes[lane_ids], offsets[lane_ids] = (
            codes[lane_ids] << _WORD_BITS | words[lane_offsets],
            lane_offsets + 1,
        )

    for _ in range(3):
        shift_in(np.arange(len(lane_sizes)))
    symbols_by_step = np.empty(
        (num_steps, len(lane_sizes)), dtype=np.min_scalar_type(alphabet_size)
    )
    for step_symbols, model, contexts in _steps(symbols_by_step, alphabet_size):
        ranges >>= model.bits
        step_symbols[:], (starts, ends) = model.locate(
            contexts, floor_divide(codes, ranges)
        )
        codes -= ranges * starts
        ranges *= ends - starts
        _widen(ranges, shift_in)
    return symbols_by_step.T
