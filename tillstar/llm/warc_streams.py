"""Stream a WARC 1.1 archive to and from chunk rows without buffering whole records."""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

from tillstar.sources.file_tasks import locate

PAYLOAD_DIGEST = "WARC-Payload-Digest"
DIGEST_LABEL = "sha256:"

_VERSION = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_HEAD_BYTES = 16 * 1024 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4


def write_chunks(chunks: Iterable[dict], archive: BinaryIO) -> int:
    """Write ordered chunks as one gzip member per record, and return the number of records."""
    record_count, expected_key = 0, None
    for chunk in chunks:
        chunk_key = chunk["record_id"], chunk["chunk_no"]
        if chunk_key != (expected_key or (chunk_key[0], 0)):
            raise ValueError(f"Chunk {chunk_key} is out of order.")
        if expected_key is None:
            compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
            digest = hashlib.sha256()
            headers = dict(chunk["headers"])
            fields = "".join(
                f"{name}: {value}\r\n" for name, value in headers.items()
            ).encode()
            archive.write(
                compressor.compress(_VERSION + fields + b"\r\n" + chunk["http_head"])
            )
        digest.update(chunk["data"])
        archive.write(compressor.compress(chunk["data"]))
        expected_key = chunk_key[0], chunk_key[1] + 1
        if chunk["is_last"]:
            _verify_payload_digest(_lowercase_header_names(headers), digest.hexdigest())
            archive.write(compressor.compress(_RECORD_TERMINATOR) + compressor.flush())
            record_count = record_count + 1
            expected_key = None
    if expected_key:
        raise ValueError(f"Chunk {expected_key} is missing.")
    return record_count


def read_chunks(location: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield every record's chunks, raising ``ValueError`` with the file path if it is corrupt."""
    file_system, path = locate(location)
    with io.BufferedReader(file_system.open_input_stream(path)) as archive:
        try:
            while version := archive.readline(len(_VERSION)):
                if not version.startswith(b"WARC/"):
                    raise ValueError("a record does not start with its version")
                yield from _iter_record_chunks(archive, chunk_bytes)
        except (OSError, ValueError) as error:
            raise ValueError(
                f"The archive {location} cannot be read: {error}"
            ) from error


def _iter_record_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    head = _read_head(archive, _MAX_HEAD_BYTES).decode(errors="replace")
    fields = (
        line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", head).split("\n")
    )
    headers = {name: value.strip(" \t\r") for name, colon, value in fields if colon}
    normalized_headers = _lowercase_header_names(headers)
    if not normalized_headers.get("content-length", "").isdigit():
        raise ValueError("a record does not state its length")
    size = int(normalized_headers["content-length"])
    is_http = normalized_headers.get("content-type", "").startswith("application/http")
    http_head = _read_head(archive, min(size, _MAX_HEAD_BYTES)) if is_http else b""
    size -= len(http_head)
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        data = archive.read(read_size)
        digest.update(data)
        bytes_read += read_size
        if len(data) < read_size or (
            bytes_read == size
            and archive.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        ):
            raise ValueError("a record is cut off")
        if bytes_read == size:
            _verify_payload_digest(normalized_headers, digest.hexdigest())
        yield {
            "record_id": normalized_headers.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": bytes_read == size,
            "headers": headers,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
        }
        if bytes_read == size:
            return


def _read_head(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first empty line, limited to ``max_bytes``."""
    head = bytearray()
    while line := archive.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _lowercase_header_names(headers: dict[str, str]) -> dict[str, str]:
    return {name.lower(): value for name, value in headers.items()}


def _verify_payload_digest(headers: dict[str, str], digest: str) -> None:
    """Raise if ``digest`` differs from the SHA-256 declared in ``headers`` (lowercase keys).

    Revisit records are exempt, because they declare the digest of a payload they do not contain.
    """
    declared = re.fullmatch(
        DIGEST_LABEL + "([0-9a-f]{64})", headers.get(PAYLOAD_DIGEST.lower(), "")
    )
    if declared and declared[1] != digest and headers.get("warc-type") != "revisit":
        raise ValueError(
            f"the payload of {headers.get('warc-record-id')} does not match its digest"
        )
