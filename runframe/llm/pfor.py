"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block stores 128 values as offsets from the block minimum, bit-packed at the width that fits a
given percentile of them. Larger offsets are *exceptions*, whose high bits are stored separately:

    minimum value      4 bytes, little-endian
    bit width          1 byte
    exception count    1 byte
    exception size     1 byte: number of bytes used for each exception's high bits
    low bits           one 16-byte bit plane per bit of width, least significant first
    exception list     per exception, a 1-byte position in the block followed by its high bits
"""

import math

import numpy as np

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("least", "<u4"), ("width", "u1"), ("n_patches", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8
_PATCH_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])


def encode(values: np.ndarray, percentile: float = 95) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array as (bytes, block sizes), padding with the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    block_min = sorted_blocks[:, 0]
    percentile_value = sorted_blocks[
        :, max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1
    ]
    offsets = blocks - block_min[:, None]
    width = _bit_length(percentile_value - block_min)
    high_bits = offsets >> width[:, None]
    block_idx, value_idx = np.nonzero(high_bits)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["least"], headers["width"] = block_min, width
    headers["n_patches"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - block_min) - width + 7
    ) // 8

    planes = np.empty((len(blocks), width.max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (offsets >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)

    patch_mask = _patch_mask(headers)
    patches = np.zeros(patch_mask.shape, _PATCH_DTYPE)
    patches["place"][patch_mask], patches["high"][patch_mask] = (
        value_idx,
        high_bits[block_idx, value_idx],
    )

    parts = [headers[:, None], planes.reshape(len(blocks), -1), patches]
    padded = np.hstack([part.view(np.uint8) for part in parts])
    used_mask = _used_bytes_mask(headers)
    return padded[used_mask].tobytes(), np.count_nonzero(used_mask, axis=1)


def decode(data: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks, given the byte offset of each in `data`."""
    stream = np.frombuffer(data, np.uint8)
    headers = stream[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    used_mask = _used_bytes_mask(headers)
    padded = np.zeros(used_mask.shape, np.uint8)
    padded[used_mask] = stream
    n_planes = int(headers["width"].max())
    _, planes, patches = np.hsplit(
        padded, np.cumsum([_HEADER_DTYPE.itemsize, n_planes * _PLANE_BYTES])
    )

    offsets = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for start_bit in range(0, n_planes, 8):
        byte = np.zeros(offsets.size, np.uint8)
        for bit in range(start_bit, min(start_bit + 8, n_planes)):
            plane = planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
            byte |= np.unpackbits(plane.ravel()) * np.uint8(1 << bit % 8)
        offsets |= byte.reshape(offsets.shape).astype(np.uint32) << start_bit

    block_idx, patch_idx = np.nonzero(_patch_mask(headers))
    exceptions = np.ascontiguousarray(patches).view(_PATCH_DTYPE)[block_idx, patch_idx]
    offsets[block_idx, exceptions["place"]] |= (
        exceptions["high"] << headers["width"][block_idx]
    )
    return (offsets + headers["least"][:, None]).astype("<u4", copy=False).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)


def _patch_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["n_patches"].max()) < headers["n_patches"][:, None]


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of each block's used bytes when padded to the maximum width and patch count."""
    plane_mask = np.arange(headers["width"].max()) < headers["width"][:, None]
    patch_byte_mask = (
        np.arange(_PATCH_DTYPE.itemsize) <= headers["high_bytes"][:, None, None]
    )
    exception_mask = (_patch_mask(headers)[:, :, None] & patch_byte_mask).reshape(
        len(headers), -1
    )
    header_mask = np.ones((len(headers), _HEADER_DTYPE.itemsize), bool)
    return np.hstack(
        [header_mask, np.repeat(plane_mask, _PLANE_BYTES, axis=1), exception_mask]
    )
