"""Chunked readers for delivered files and zip archive members, used on executors."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 4 << 20

# Exceptions that zipfile raises on corrupt, encrypted or unsupported data.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnreadableFileError(Exception):
    """Raised when a delivered file is corrupt, encrypted or does not match its extension."""


class Source(NamedTuple):
    """A file or archive member that can be opened repeatedly."""

    name: str
    size: int
    open: Callable[[], BinaryIO]

    def chunks(self) -> Iterator[bytes]:
        """Yield the content in chunks. An empty source yields one empty chunk."""
        with self.open() as stream:
            yield stream.read(CHUNK_BYTES)
            yield from iter(partial(stream.read, CHUNK_BYTES), b"")


def in_memory(name: str, content: bytes) -> Source:
    return Source(name, len(content), partial(io.BytesIO, content))


def zip_members(stream: BinaryIO) -> list[Source]:
    """Return the files in a zip archive, keeping the last entry for each duplicate name.

    An archive is accepted or rejected as a whole, so every member is validated before returning.
    """
    try:
        archive = zipfile.ZipFile(stream)
        members = [
            Source(entry.orig_filename, entry.file_size, partial(archive.open, entry))
            for entry in archive.infolist()
            if not entry.orig_filename.endswith("/")
        ]
        validated = [
            member._replace(size=sum(map(len, member.chunks()))) for member in members
        ]
    except ZIP_ERRORS as error:
        raise UnreadableFileError(f"bad zip archive: {error}") from error
    return list({member.name: member for member in validated}.values())
