"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): integers of one to four bytes, with lengths in a separate stream.

Each control byte holds the lengths of four integers, two bits each, with the first integer in the lowest bits. The data
bytes hold the integers in little-endian order, without their leading zero bytes. The last group is zero-padded.
"""

from __future__ import annotations

import numpy as np

# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four 32-bit integers.
_BYTE_MASKS_BY_CONTROL = (
    np.arange(4) <= (np.arange(256)[:, None] >> 2 * np.arange(4) & 3)[:, :, None]
).reshape(256, 16)


def control_size(n_values: np.ndarray | int) -> np.ndarray | int:
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers, returning the control bytes and the data bytes."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).take(_stored_positions(control))


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode `n_values` integers from the control and data bytes produced by `encode`."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_stored_positions(control)] = data
    return padded.view("<u4")[:n_values]


def _stored_positions(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS_BY_CONTROL.take(control, axis=0))
