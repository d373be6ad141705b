"""Read RAR4 and RAR5 archives on executors.

Headers and uncompressed members are parsed directly. Compressed members require the optional
`rarfile` package and one of its extraction backends on every executor.
"""

import io
import struct
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

from ordermill.sources.archives import UnreadableFileError

_SIGNATURE_4 = b"Rar!\x1a\x07\x00"
_SIGNATURE_5 = b"Rar!\x1a\x07\x01\x00"


class MissingDecoderError(RuntimeError):
    """Raised when a valid archive needs a decoder that is not installed. This fails the job."""


class _Entry(NamedTuple):
    name: str
    size: int
    checksum: int | None
    stored_bytes: bytes | None


class _HeaderReader(io.BytesIO):
    """A reader for header fields that treats truncated input as corruption."""

    def take(self, size: int) -> bytes:
        data = self.read(size) if 0 <= size < 2**62 else b""
        _require(len(data) == size, "it is cut off")
        return data

    def unpack(self, fmt: str) -> tuple[int, ...]:
        return struct.unpack(fmt, self.take(struct.calcsize(fmt)))

    def varint(self) -> int:
        value = 0
        for shift in range(0, 70, 7):
            (byte,) = self.take(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                break
        return value


def _require(condition: object, message: str) -> None:
    if not condition:
        raise UnreadableFileError(f"bad RAR archive: {message}")


def rar_members(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Return each archived file's name and bytes, keeping the last entry for duplicate names."""
    if content.startswith(_SIGNATURE_4):
        entries = list(
            _iter_rar4_entries(_HeaderReader(content.removeprefix(_SIGNATURE_4)))
        )
    else:
        _require(content.startswith(_SIGNATURE_5), "it has no RAR signature")
        entries = list(
            _iter_rar5_entries(_HeaderReader(content.removeprefix(_SIGNATURE_5)))
        )
    uncompressed = [entry for entry in entries if entry.stored_bytes is not None]
    for name, size, checksum, data in uncompressed:
        _require(
            len(data) == size and checksum in (None, crc32(data)), f"{name} is damaged"
        )
    if len(uncompressed) < len(entries):
        return iter(_decompress(content).items())
    return iter({entry.name: entry.stored_bytes for entry in entries}.items())


def _decompress(content: bytes) -> dict[str, bytes]:
    install_hint = (
        "has compressed RAR members: install `rarfile` and `unrar` on all executors"
    )
    try:
        import rarfile
    except ImportError as error:
        raise MissingDecoderError(install_hint) from error
    try:
        with rarfile.RarFile(io.BytesIO(content)) as archive:
            return {
                e.filename: archive.read(e)
                for e in archive.infolist()
                if not e.is_dir()
            }
    except rarfile.RarCannotExec as error:
        raise MissingDecoderError(install_hint) from error
    except rarfile.Error as error:
        raise UnreadableFileError(f"bad RAR archive: {error}") from error


def _iter_rar4_entries(archive: _HeaderReader) -> Iterator[_Entry]:
    main_block = 0x73
    file_block = 0x74
    end_block = 0x7B
    data_flag = 0x8000
    encrypted_headers_flag = 0x80
    split_or_encrypted_mask = 0x07
    dir_mask = 0xE0
    large_file_flag = 0x100
    unicode_flag = 0x200
    store_method = 0x30
    while True:
        (checksum,), header_prefix = archive.unpack("<H"), archive.take(5)
        block_type, flags, header_size = struct.unpack("<BHH", header_prefix)
        header = _HeaderReader(archive.take(header_size - 7))
        _require(
            crc32(header_prefix + header.getvalue()) & 0xFFFF == checksum,
            "a header is damaged",
        )
        _require(
            not (block_type == main_block and flags & encrypted_headers_flag),
            "it is encrypted",
        )
        if block_type == end_block:
            return
        data = (
            archive.take(*header.unpack("<I"))
            if flags & data_flag or block_type == file_block
            else b""
        )
        if block_type == file_block and flags & dir_mask != dir_mask:
            _require(
                not flags & split_or_encrypted_mask,
                "it is encrypted or one of several volumes",
            )
            size, data_checksum, method, name_size = header.unpack("<IxI5xBH4x")
            header.take(8 if flags & large_file_flag else 0)
            name = _decode_rar4_name(
                header.take(name_size), bool(flags & unicode_flag)
            ).replace("\\", "/")
            yield _Entry(
                name, size, data_checksum, data if method == store_method else None
            )


def _decode_rar4_name(field: bytes, is_unicode: bool) -> str:
    """Decode a RAR4 filename: an 8-bit name, optionally followed by UTF-16 encoded against it."""
    plain_name, _, encoded_name = field.partition(b"\0")
    if not (is_unicode and encoded_name):
        try:
            return plain_name.decode("utf-8")
        except UnicodeDecodeError:
            return plain_name.decode("cp437")
    reader = _HeaderReader(encoded_name)
    code_units = []
    modes = []
    high_bits = reader.take(1)[0] << 8
    while reader.tell() < len(encoded_name):
        (byte,) = reader.take(1)
        if not modes:
            modes = [byte >> shift & 3 for shift in (0, 2, 4, 6)]
        elif (mode := modes.pop()) < 2:
            code_units.append(byte + high_bits * mode)
        elif mode == 2:
            code_units.append(byte + (reader.take(1)[0] << 8))
        else:
            base, delta = (high_bits, reader.take(1)[0]) if byte & 0x80 else (0, 0)
            copied = plain_name[len(code_units) :][: (byte & 0x7F) + 2]
            code_units += [base + (char_code + delta) % 256 for char_code in copied]
    return struct.pack(f"<{len(code_units)}H", *code_units).decode(
        "utf-16-le", "replace"
    )


def _iter_rar5_entries(archive: _HeaderReader) -> Iterator[_Entry]:
    file_block, encryption_block, end_block = 2, 4, 5
    extra_flag = 0x01
    data_flag = 0x02
    split_mask = 0x18
    dir_flag = 0x01
    mtime_flag = 0x02
    checksum_flag = 0x04
    method_mask = 0x380
    while True:
        (checksum,), header_start = archive.unpack("<I"), archive.tell()
        header = _HeaderReader(archive.take(archive.varint()))
        header_bytes = archive.getbuffer()[header_start : archive.tell()]
        _require(crc32(header_bytes) == checksum, "a header is damaged")
        block_type = header.varint()
        flags = header.varint()
        _require(block_type != encryption_block, "it is encrypted")
        if block_type == end_block:
            return
        extra_size = header.varint() if flags & extra_flag else 0
        data = archive.take(header.varint()) if flags & data_flag else b""
        if block_type != file_block:
            continue
        file_flags = header.varint()
        size = header.varint()
        _ = header.varint()
        header.take(4 if file_flags & mtime_flag else 0)
        (data_checksum,) = (
            header.unpack("<I") if file_flags & checksum_flag else (None,)
        )
        compression, _ = header.varint(), header.varint()
        name = header.take(header.varint()).decode("utf-8", "replace")
        extra = _HeaderReader(header.take(extra_size))
        while extra.tell() < extra_size:
            _require(
                not extra.take(extra.varint()).startswith(b"\x01"), "it is encrypted"
            )
        _require(not flags & split_mask, "it is one of several volumes")
        if not file_flags & dir_flag:
            yield _Entry(
                name, size, data_checksum, None if compression & method_mask else data
            )
