"""WARC 1.1 (ISO 28500) record serialisation and parsing, and task file I/O on shared storage."""

import base64
import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile, fs

RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

# Servers may use CRLF or LF line endings, and may fold a header field over several lines.
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
CHUNK_START_PATTERN = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]+)[ \t]*(?:;.*)?\r?\n")

# Maximum header line length, and the chunk size for copying content blocks.
BUFFER_BYTES = 2**20


def build_page_record(page: dict, warc_date: str) -> bytes:
    """Build a response record with the ``payload``, or a revisit with only the HTTP header."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": page["refers_to"],
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-case field name."""
    unfolded = HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's fields and byte chunks. Consume the chunks before the next record."""

    def iter_chunks(header: bytes, remaining: int) -> Iterator[bytes]:
        yield header
        while remaining and (chunk := stream.read(min(remaining, BUFFER_BYTES))):
            remaining -= len(chunk)
            yield chunk
        if remaining or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its length says")
        yield RECORD_END

    while first_line := stream.readline(BUFFER_BYTES):
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline(BUFFER_BYTES))
        fields = parse_header_fields(header := b"".join(lines))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        yield fields, iter_chunks(header, int(fields["content-length"]))


def parse_record(record: bytes) -> dict:
    """Parse a complete record. A revisit has no payload, only its declared size and digest."""
    header, _, rest = record.partition(RECORD_END)
    fields = parse_header_fields(header)
    http_fields = {}
    payload = rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = _parse_http_message(payload)
    size = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = _sha1_hex(fields.get("warc-payload-digest", ""))
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Return an HTTP message's header fields and body, decoding any chunked transfer encoding."""
    separator = HEADER_END_PATTERN.search(block)
    fields = parse_header_fields(block[: separator.start()])
    body = block[separator.end() :]
    is_chunked = "chunked" in fields.get("transfer-encoding", "").lower()
    return fields, _decode_chunked_body(body) if is_chunked else body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a possibly truncated chunked body. Return it as is if a crawler already decoded it."""
    chunks, offset = [], 0
    while chunk_header := CHUNK_START_PATTERN.match(body, offset):
        size = int(chunk_header[1], 16)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
        if not size or offset + len(b"\r\n") >= len(body):
            return b"".join(chunks)
    return body


def _sha1_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (unescaped, scheme optional) to a file system and path."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path, ":/@"))


def open_file(path: str) -> NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def get_file_fingerprint(path: str) -> str:
    """Return a fingerprint of the file's path, size and modification time to detect changes."""
    filesystem, fs_path = _resolve_filesystem(path)
    file_info = filesystem.get_file_info(fs_path)
    return f"{path}:{file_info.size}:{file_info.mtime_ns}"


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, unless ``path`` exists."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid4().hex}.pending"
    filesystem.create_dir(parent_dir)
    sink = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with sink:
            yield sink
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    if filesystem.get_file_info(fs_path).type == fs.FileType.NotFound:
        filesystem.move(temp_path, fs_path)
    else:
        filesystem.delete_file(temp_path)
