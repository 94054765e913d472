"""Locate ZIP file members using range reads, following PKWARE's APPNOTE specification."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
ZIP64_FIELD, IN_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF


class _Record(NamedTuple):
    signature: bytes
    layout: struct.Struct

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(
            self.signature, offset
        ) or offset + self.layout.size > len(data):
            raise ValueError(
                f"damaged ZIP file: a {self.signature!r} record is missing"
            )
        return self.layout.unpack_from(data, offset)


# Fields: central directory size and offset, comment length.
END = _Record(b"PK\x05\x06", struct.Struct("<12xIIH"))
# Fields: ZIP64 end record offset.
ZIP64_LOCATOR = _Record(b"PK\x06\x07", struct.Struct("<8xQ4x"))
# Fields: central directory size and offset.
ZIP64_END = _Record(b"PK\x06\x06", struct.Struct("<40xQQ"))
# Fields: flags, method, compressed/uncompressed sizes, name/extra/comment lengths, header offset.
DIRECTORY_ENTRY = _Record(b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
# Fields: name and extra field lengths, which may differ from those in the central directory.
LOCAL_HEADER = _Record(b"PK\x03\x04", struct.Struct("<26xHH"))


class Member(NamedTuple):
    """A ZIP member's name, compression method and byte range within the file."""

    name: str
    method: int
    offset: int
    length: int


def _read_central_directory(file: pa.NativeFile) -> bytes:
    tail_size = min(
        file.size(), ZIP64_LOCATOR.layout.size + END.layout.size + MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the comment, so only accept a record that ends at EOF.
    pos = len(tail) - END.layout.size + 1
    while (pos := tail.rfind(END.signature, 0, max(pos + 3, 0))) >= 0:
        size, offset, comment_length = END.parse(tail, pos)
        if pos + END.layout.size + comment_length == len(tail):
            break
    else:
        raise ValueError("not a ZIP file, or one that was cut off")
    pos -= ZIP64_LOCATOR.layout.size
    if pos >= 0 and tail.startswith(ZIP64_LOCATOR.signature, pos):
        (zip64_end_offset,) = ZIP64_LOCATOR.parse(tail, pos)
        size, offset = ZIP64_END.parse(
            file.read_at(ZIP64_END.layout.size, zip64_end_offset)
        )
    return file.read_at(size, offset)


def _zip64_values(extras: bytes) -> Iterator[int]:
    while len(extras) >= 4:
        field_id, size = struct.unpack_from("<HH", extras)
        if field_id == ZIP64_FIELD:
            yield from struct.unpack_from(f"<{size // 8}Q", extras, 4)
        extras = extras[4 + size :]
    raise ValueError("damaged ZIP file: a ZIP64 value is missing")


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield each member in the central directory without reading its content."""
    directory, pos = _read_central_directory(file), 0
    while pos < len(directory):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            DIRECTORY_ENTRY.parse(directory, pos)
        )
        pos += DIRECTORY_ENTRY.layout.size
        name, extras, _ = struct.unpack_from(
            "%ds%ds%ds" % tuple(lengths), directory, pos
        )
        pos += sum(lengths)
        name = name.decode("utf-8" if flags & UTF8_FLAG else "cp437")
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"the member {name} is encrypted")
        zip64_values = _zip64_values(extras)
        _, compressed_size, header_offset = [
            next(zip64_values) if value == IN_ZIP64_FIELD else value
            for value in (file_size, compressed_size, header_offset)
        ]
        name_extra_size = sum(
            LOCAL_HEADER.parse(file.read_at(LOCAL_HEADER.layout.size, header_offset))
        )
        yield Member(
            name,
            method,
            header_offset + LOCAL_HEADER.layout.size + name_extra_size,
            compressed_size,
        )
