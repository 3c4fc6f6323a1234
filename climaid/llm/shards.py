"""Files that tasks write themselves, on any storage that Arrow can open.

A task writes under a temporary name and renames the file once it is complete, so a
reader never meets half a file.  The names that count are those in the manifest, the
DataFrame of the rows that successful tasks returned: what a lost attempt leaves behind
is not listed and never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame

# Tasks that read files at once, at most; more files than this share tasks.
MOST_READERS = 20_000


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that ``uri`` names (``file:/x`` is accepted for ``file:///x``)."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


class ShardFile:
    """One output file: write to it, then ``commit`` gives it its final name."""

    def __init__(self, folder: str, name: str):
        self.uri = f"{folder}/{name}"
        self._files, root = locate(folder)
        self._files.create_dir(root, recursive=True)
        self._final = f"{root}/{name}"
        self._temporary = f"{root}/_writing-{uuid.uuid4().hex}"
        self._out = self._files.open_output_stream(self._temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self._out.close()
        if self._files.get_file_info(self._final).type == fs.FileType.NotFound:
            self._files.move(self._temporary, self._final)
        else:  # an earlier attempt of the same task committed the same rows
            self._files.delete_file(self._temporary)


def read_in_parallel(files: DataFrame) -> DataFrame:
    """The rows of a manifest spread over tasks.  Asked for a number of partitions, Spark keeps them apart
    however small the list is; the files behind it are not."""
    return files.repartition(max(1, min(files.count(), MOST_READERS)), "path")


@contextmanager
def opened(uri: str) -> Iterator[BinaryIO]:
    """A committed file, read as a buffered stream."""
    files, path = locate(uri)
    with files.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        yield stream
