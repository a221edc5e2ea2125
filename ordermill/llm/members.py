"""Multi-member gzip files that tasks write to a shared folder and read by byte range."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BUFFER_BYTES = 1 << 20
_MAX_OPEN_FILES = 16


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to a filesystem and a path within it."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class MemberWriter(AbstractContextManager):
    """Write gzip members to a hidden temporary file that ``publish`` renames to its content hash.

    This makes task retries idempotent: a file is only replaced by an identical one, so its offsets
    stay valid. A failed task leaves no partial file that readers could mistake for an archive.
    """

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._file = self._system.open_output_stream(self._draft, None, _BUFFER_BYTES)
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a gzip member and return its offset and compressed length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._file.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, move it to its final path and return its name."""
        self._file.close()
        filename = self._digest.hexdigest()[:32] + suffix
        self._system.move(self._draft, f"{self._folder}/{filename}")
        return filename

    def __exit__(self, *_: object) -> None:
        if not self._file.closed:
            self._file.close()
            self._system.delete_file(self._draft)


class MemberReader(AbstractContextManager):
    """Read individual gzip members from a folder's files, with an LRU cache of open file handles."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._files: dict[str, pa.NativeFile] = {}

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at the given byte range."""
        file = self._files.pop(filename, None) or self._system.open_input_file(
            f"{self._folder}/{filename}"
        )
        self._files[filename] = file
        if len(self._files) > _MAX_OPEN_FILES:
            self._files.pop(next(iter(self._files))).close()
        return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_: object) -> None:
        for file in self._files.values():
            file.close()
