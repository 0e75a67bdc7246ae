"""Locate ZIP members from the central directory using a few range reads.

Record layouts follow the ZIP specification (APPNOTE), including its ZIP64 extensions.
"""

import struct
import zlib
from typing import NamedTuple

import pyarrow as pa

from carebeacon.llm.support.task_files import read_range

STORED, DEFLATED = 0, 8

# Signature and struct layout for each record type; `x` skips an unused byte.
_EOCD = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class ZipMember(NamedTuple):
    """Central directory metadata for one file in a ZIP archive."""

    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


def list_members(source: pa.NativeFile) -> list[ZipMember]:
    """List all members. Raises `ValueError` if the file is not a ZIP, is corrupt or is encrypted."""
    size, offset = _locate_directory(source)
    directory = read_range(source, offset, size).to_pybytes()
    members, position = [], 0
    while position < size:
        fields = _unpack(_CENTRAL_HEADER, directory, position)
        (
            flags,
            method,
            crc32,
            stored_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = fields
        name_offset = position + _CENTRAL_HEADER[1].size
        extra_offset = name_offset + name_len
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + extra_len]
        members.append(
            ZipMember(
                name,
                method,
                crc32,
                *_resolve_zip64_values(extra, file_size, stored_size, header_offset),
            )
        )
        position = extra_offset + extra_len + comment_len
    return members


def data_offset(source: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data.

    This reads the local header, because its length is not recorded in the central directory.
    """
    header = read_range(
        source, member.header_offset, _LOCAL_HEADER[1].size
    ).to_pybytes()
    return member.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def read_member(source: pa.NativeFile, member: ZipMember) -> bytes:
    """Read a small member fully into memory and verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    content = read_range(
        source, data_offset(source, member), member.stored_size
    ).to_pybytes()
    if member.method == DEFLATED:
        content = zlib.decompress(content, -zlib.MAX_WBITS)
    if zlib.crc32(content) != member.crc32:
        raise ValueError(f"{member.name} is damaged")
    return content


def _locate_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset from the end of central directory (EOCD)."""
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    tail_size = min(source.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = read_range(source, source.size() - tail_size, tail_size).to_pybytes()
    # The signature may also appear inside a comment. The real EOCD's comment ends exactly at EOF.
    search_end = max(tail_size - eocd_size + len(_EOCD[0]), 0)
    while (eocd_pos := tail.rfind(_EOCD[0], 0, search_end)) >= 0:
        size, offset, comment_len = _unpack(_EOCD, tail, eocd_pos)
        if eocd_pos + eocd_size + comment_len == tail_size:
            break
        search_end = eocd_pos
    else:
        raise ValueError("This is not a complete ZIP file")
    if eocd_pos >= locator_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], eocd_pos - locator_size
    ):
        (zip64_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, eocd_pos - locator_size)
        size, offset = _unpack(
            _ZIP64_EOCD,
            read_range(source, zip64_offset, _ZIP64_EOCD[1].size).to_pybytes(),
        )
    return size, offset


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    position = 0
    while _ZIP64_SENTINEL in values and position + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, position)
        if field_id == _ZIP64_FIELD_ID:
            count = values.count(_ZIP64_SENTINEL)
            zip64_values = list(struct.unpack_from(f"<{count}Q", extra, position + 4))
            return [
                zip64_values.pop(0) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += 4 + size
    return list(values)


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, position) or position + layout.size > len(data):
        raise ValueError("The ZIP directory is damaged")
    return layout.unpack_from(data, position)[1:]
