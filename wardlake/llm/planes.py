"""Transpose a block of token ids into bit or byte planes, and compress each plane with Zstandard.

Frequent tokens have small ids, so a block's high-order planes are far more compressible than its raw ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from wardlake.llm.tokenizer_file import ID_TYPE


def compress(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Compress ids into 1- or 8-bit planes, lowest first. Planes above the largest id's highest bit are omitted."""
    id_bytes = ids.astype(ID_TYPE, copy=False).view(np.uint8).reshape(-1, 4)
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    planes = []
    for bit in range(0, int(ids.max(initial=0)).bit_length(), plane_bits):
        byte_plane = id_bytes[:, bit // 8]
        plane = (
            byte_plane
            if plane_bits == 8
            else np.packbits(byte_plane & (1 << bit % 8), bitorder="little")
        )
        planes.append(compressor.compress(np.ascontiguousarray(plane).data))
    return planes


def decompress(planes: Sequence[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Restore the ids encoded by ``compress``. A corrupt plane fails its checksum and raises ``ZstdError``."""
    id_bytes = np.zeros((n_ids, 4), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for index, compressed in enumerate(planes):
        plane = np.frombuffer(decompressor.decompress(compressed), np.uint8)
        if plane_bits == 8:
            id_bytes[:, index] = plane
        else:
            id_bytes[:, index // 8] |= (
                np.unpackbits(plane, count=n_ids, bitorder="little") << index % 8
            )
    return id_bytes.view(ID_TYPE).ravel()
