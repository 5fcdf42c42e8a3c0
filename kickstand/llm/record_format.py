"""Binary format of token records and their offset index entries. All fields are little-endian.

    record   = length:u64  masked_crc(length):u32  payload  masked_crc(payload):u32
    payload  = doc_id:i64  has_doc_id:u8  id_bytes:u8  ids:(u16 or u32)*
    entry    = offset:u64  size:u64  n_tokens:u64

The length has its own checksum so that readers can validate it before use. Checksums are CRC-32,
masked because the CRC of any data followed by its own CRC is a constant.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np

INDEX_ENTRY_DTYPE = np.dtype([("offset", "<u8"), ("size", "<u8"), ("n_tokens", "<u8")])

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")
# Standard masking constant, added to a CRC after rotating it right by 15 bits.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> int:
    """Return the CRC-32 of ``data``, masked by rotating it and adding a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document. Token ids are stored as uint16 if they all fit, otherwise uint32."""
    id_bytes = 2 if ids.max(initial=0) <= 0xFFFF else 4
    header = _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, id_bytes)
    payload = header + ids.astype(f"<u{id_bytes}").tobytes()
    return _with_checksum(_LENGTH.pack(len(payload))) + _with_checksum(payload)


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next record from ``stream`` and return its document id and token ids."""
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    payload = _read_and_verify(stream, length)
    doc_id, has_doc_id, id_bytes = _PAYLOAD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_doc_id else None, ids


def _with_checksum(data: bytes) -> bytes:
    return data + _CHECKSUM.pack(masked_checksum(data))


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    checksum = stream.read(_CHECKSUM.size)
    if len(checksum) < _CHECKSUM.size:
        raise CorruptRecordError("a record is cut short")
    if checksum != _CHECKSUM.pack(masked_checksum(data)):
        raise CorruptRecordError("a record does not match its checksum")
    return data
