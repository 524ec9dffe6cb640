"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., "Super-Scalar RAM-CPU Cache Compression", 2006).

A block holds 128 unsigned 32-bit values, little-endian throughout:

    4 bytes              the block's minimum, subtracted from every value
    1 byte               width: the bit width of the residual at the chosen percentile
    1 byte               the number of exceptions (residuals that exceed the bit width)
    width x 16 bytes     bit planes, least significant first; bit i of a plane belongs to value i
    5 bytes each         the exceptions: position in the block, then the bits above the width

The last block is padded with its last value.
"""

from __future__ import annotations

import math

import numpy as np

from aidloom.llm.kernels.batches import lengths_to_offsets, expand_ranges

BLOCK_SIZE = 128
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype([("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1")])
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high_bits", "<u4")])


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array, returning the packed bytes and the byte offset of each block."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    headers["width"] = np.frexp(
        np.sort(blocks, axis=1)[:, max(math.ceil(percentile * BLOCK_SIZE) - 1, 0)]
    )[1]

    widths = headers["width"].astype(np.uint64)
    block, position = np.nonzero(
        blocks > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    headers["n_exceptions"] = np.bincount(block, minlength=len(blocks))
    exceptions = np.rec.fromarrays(
        [position, blocks[block, position] >> widths[block]], dtype=_EXCEPTION_DTYPE
    )

    planes = np.empty((len(blocks), widths.max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            (blocks & (1 << bit)) != 0, bitorder="little"
        ).reshape(-1, _PLANE_BYTES)
    offsets, section_ids = _compute_layout(headers)
    data = np.empty(len(section_ids), np.uint8)
    for section_id, content in enumerate(
        (headers, planes[np.arange(planes.shape[1]) < widths[:, None]], exceptions)
    ):
        data[section_ids == section_id] = np.frombuffer(content.tobytes(), np.uint8)
    return data, offsets


def unpack(data: np.ndarray, offsets: np.ndarray, start: int, count: int) -> np.ndarray:
    """Decode ``count`` values from index ``start``, reading only the blocks that contain them."""
    offsets = offsets[start // BLOCK_SIZE : (start + count - 1) // BLOCK_SIZE + 1]
    headers = data[
        expand_ranges(offsets, np.full(len(offsets), _HEADER_DTYPE.itemsize))
    ].view(_HEADER_DTYPE)
    section_ids = _compute_layout(headers)[1]
    widths = headers["width"]
    data = data[offsets[0] : offsets[0] + len(section_ids)]

    planes = np.zeros((len(offsets), widths.max(), _PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = data[
        section_ids == 1
    ].reshape(-1, _PLANE_BYTES)
    byte_planes = np.zeros((4, len(offsets) * BLOCK_SIZE), np.uint8)
    for bit in range(planes.shape[1]):
        byte_planes[bit // 8] |= np.unpackbits(
            planes[:, bit].ravel(), bitorder="little"
        ) * np.uint8(1 << bit % 8)
    blocks = np.stack(byte_planes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    exceptions = data[section_ids == 2].view(_EXCEPTION_DTYPE)
    block = np.repeat(np.arange(len(offsets)), headers["n_exceptions"])
    blocks[block, exceptions["position"]] |= exceptions["high_bits"] << widths[block]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[start % BLOCK_SIZE :][:count]


def _compute_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the block offsets and each byte's section ID: header (0), bit plane (1) or exception (2)."""
    counts = np.column_stack(
        (np.ones(len(headers), np.int64), headers["width"], headers["n_exceptions"])
    )
    sizes = counts * [_HEADER_DTYPE.itemsize, _PLANE_BYTES, _EXCEPTION_DTYPE.itemsize]
    section_ids = np.repeat(
        np.tile(np.arange(3, dtype=np.uint8), len(headers)), sizes.ravel()
    )
    return lengths_to_offsets(sizes.sum(axis=1))[:-1], section_ids
