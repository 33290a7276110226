"""List the members of a ZIP file from its central directory and local headers alone (PKWARE APPNOTE, section 4.3)."""

from collections.abc import Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Record signatures and struct formats. Unused fields are skipped.
_EOCD = (
    b"PK\x05\x06",
    "<4s6xHIIH",
)  # entry count, directory size and offset, comment length
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = b"PK\x06\x06", "<4s28xQQQ"  # entry count, directory size and offset
_CENTRAL_DIRECTORY_ENTRY = (
    b"PK\x01\x02",
    "<4s4xHH8xIIHHH8xI",
)  # flags, method, two sizes, three lengths, local header offset
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"  # file name length, extra field length
_EXTRA_FIELD, _ZIP64_FIELD = "<HH", 1
_SEE_ZIP64, _MAX_COMMENT = 0xFFFFFFFF, 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class ZipMember(NamedTuple):
    name: str
    method: int
    offset: int  # byte offset of the member's data in the ZIP file
    stored_size: int
    size: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield members in central directory order. Raises `ValueError` for a corrupt, encrypted or non-ZIP file."""
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    for _ in range(num_entries):
        (
            flags,
            method,
            stored_size,
            size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = _unpack(_CENTRAL_DIRECTORY_ENTRY, directory, position)
        name_end = position + calcsize(_CENTRAL_DIRECTORY_ENTRY[1]) + name_length
        name = directory[name_end - name_length : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(directory[name_end : name_end + extra_length])
        size, stored_size, header_offset = (
            next(zip64_values, value) if value == _SEE_ZIP64 else value
            for value in (size, stored_size, header_offset)
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        lengths = _unpack(
            _LOCAL_HEADER, file.read_at(calcsize(_LOCAL_HEADER[1]), header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + calcsize(_LOCAL_HEADER[1]) + sum(lengths),
            stored_size,
            size,
        )
        position = name_end + extra_length + comment_length


def _unpack(record_spec: tuple[bytes, str], data: bytes, position: int = 0) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, position) or position + calcsize(layout) > len(
        data
    ):
        raise ValueError(f"expected the ZIP record {signature!r}")
    return unpack_from(layout, data, position)[1:]


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    tail_size = min(
        file.size(),
        calcsize(_ZIP64_EOCD_LOCATOR[1]) + calcsize(_EOCD[1]) + _MAX_COMMENT,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may contain the signature. The real EOCD record is the one whose comment ends at EOF.
    position = max(len(tail) - calcsize(_EOCD[1]) + len(_EOCD[0]), 0)
    while (position := tail.rfind(_EOCD[0], 0, position)) >= 0:
        *directory_info, comment_length = _unpack(_EOCD, tail, position)
        if position + calcsize(_EOCD[1]) + comment_length == len(tail):
            locator_offset = position - calcsize(_ZIP64_EOCD_LOCATOR[1])
            if locator_offset < 0 or not tail.startswith(
                _ZIP64_EOCD_LOCATOR[0], locator_offset
            ):
                return tuple(directory_info)
            return _unpack(
                _ZIP64_EOCD,
                file.read_at(
                    calcsize(_ZIP64_EOCD[1]),
                    *_unpack(_ZIP64_EOCD_LOCATOR, tail, locator_offset),
                ),
            )
    raise ValueError("there is no ZIP directory")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= calcsize(_EXTRA_FIELD):
        header_id, length = unpack_from(_EXTRA_FIELD, extra)
        body, extra = (
            extra[calcsize(_EXTRA_FIELD) :][:length],
            extra[calcsize(_EXTRA_FIELD) + length :],
        )
        if header_id == _ZIP64_FIELD:
            yield from (
                int.from_bytes(body[start : start + 8], "little")
                for start in range(0, length, 8)
            )
