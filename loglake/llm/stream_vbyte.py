"""Byte-aligned variable-length integer encoding with separate control bytes.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each value takes one to four little-endian
data bytes. A control byte stores ``length - 1`` for four values, starting at the low bits. Lists
are zero-padded to a multiple of four values, so concatenated lists also form a valid stream.
"""

import numpy as np
import pyarrow as pa

from loglake.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

_VALUE_DTYPE = np.dtype("<u4")
# Lookup tables by control byte: value lengths, their sum, and which of the 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_DATA_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode_lists(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each list of unsigned 32-bit integers as control bytes and data bytes."""
    lengths = np.diff(offsets)
    padded = np.insert(
        values.astype(_VALUE_DTYPE), np.repeat(offsets[1:], -lengths % 4), 0
    )
    codes = sum((padded >> bits != 0).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, 4
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = padded.view(np.uint8).compress(
        _DATA_BYTE_MASKS.take(control, axis=0).ravel()
    )
    control_offsets = lengths_to_offsets((lengths + 3) // 4)
    data_offsets = lengths_to_offsets(_GROUP_BYTES[control])[control_offsets]
    return to_binary_array(control, control_offsets), to_binary_array(
        data, data_offsets
    )


def decode_lists(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode all lists into one flat array, positioning the data bytes with one table lookup."""
    (control_bytes, control_offsets), (data_bytes, data_offsets) = flatten_bytes(
        control
    ), flatten_bytes(data)
    if not (
        np.array_equal(np.diff(control_offsets), (lengths + 3) // 4)
        and np.array_equal(
            lengths_to_offsets(_GROUP_BYTES[control_bytes])[control_offsets],
            data_offsets,
        )
    ):
        raise ValueError("control bytes, data bytes and lengths do not fit together")
    padded = np.zeros(16 * len(control_bytes), np.uint8)
    padded[np.flatnonzero(_DATA_BYTE_MASKS.take(control_bytes, axis=0))] = data_bytes
    run_lengths = np.column_stack([lengths, -lengths % 4]).ravel()
    return padded.view(_VALUE_DTYPE)[
        np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    ]
