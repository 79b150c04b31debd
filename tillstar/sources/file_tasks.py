"""Executor-side file I/O for listing folders and reading files that Spark's readers skip.

This module is pickled by value for the executors and must not import the rest of the library.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES_PER_BATCH = 10_000


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def list_folders(
    entries: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each folder entry (a ``file_path`` with a null ``size``) into its contents."""
    for batch in entries:
        yield batch.drop_null()
        for folder in batch["file_path"].filter(batch["size"].is_null()).to_pylist():
            file_system, path = locate(folder)
            child_entries = [
                {
                    "file_path": f"{folder.rstrip('/')}/{entry.path[len(path) :].lstrip('/')}",
                    "size": entry.size,
                    "modified_ns": entry.mtime_ns or 0,
                }
                for entry in file_system.get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                )
                if entry.is_file or not recursive
            ]
            yield pa.RecordBatch.from_pylist(child_entries, batch.schema)


def read_contents(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per file, containing its ``file_name`` and binary ``content``."""
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        file_system, path = locate(file["file_path"])
        with file_system.open_input_stream(path, compression=None) as stream:
            yield pa.record_batch(
                {"file_name": [file["file_name"]], "content": [stream.read()]}
            )


def read_lines(
    files: Iterator[pa.RecordBatch], line_end: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``file_path, file_name, line_text``. An empty file yields one empty line."""
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        file_system, path = locate(file["file_path"])
        stream = io.BufferedReader(file_system.open_input_stream(path))
        with io.TextIOWrapper(stream, "utf-8-sig", "replace", line_end) as reader:
            lines = chain([reader.readline()], reader)
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                rows = [file | {"line_text": line.removesuffix("\n")} for line in chunk]
                yield pa.RecordBatch.from_pylist(rows)
