"""Encode and decode WARC 1.1 response and revisit records, each in its own gzip member."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_RECORD_ID = re.compile(r"<urn:page:(-?\d+):\w+>")
_URL = re.compile(
    r"(\w[\w+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


class Capture(NamedTuple):
    """A WARC record at `offset` in its archive. A revisit has `refers_to` instead of `payload`."""

    page_id: int | None
    url: str
    captured_at: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    offset: int
    length: int
    payload: bytes | None


def encode_record(
    page_id: int | None,
    url: str | None,
    captured_at: str,
    payload: bytes,
    refers_to: int | None,
    level: int = 1,
) -> bytes:
    """Encode a response record, or a revisit if `refers_to` names a page with the same `payload`.

    The result always ends with a zero byte.
    """
    digest = hashlib.sha1(payload).hexdigest()
    http_headers = ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8")
    block = _encode_headers(*http_headers, f"Content-Length: {len(payload)}")
    fields = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'unknown' if page_id is None else page_id}:{digest}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Target-URI: {_UNSAFE_IN_HEADER.sub(lambda c: quote(c[0]), url or UNKNOWN_URL)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        fields.append(f"WARC-Refers-To: <urn:page:{refers_to}:{digest}>")
        fields.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    record = (
        _encode_headers("WARC/1.1", *fields, f"Content-Length: {len(block)}")
        + block
        + _HEADER_TERMINATOR
    )
    member = zlib.compress(record, level, _GZIP_WBITS)
    # The last byte is the high byte of the uncompressed size. If nonzero, append an empty member.
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", level, _GZIP_WBITS)
    )


def decode_archive(archive: bytes | memoryview) -> Iterator[Capture]:
    """Yield an archive's response and revisit records. Raise `ValueError` if it is corrupt."""
    for offset, length, record in _iter_gzip_members(memoryview(archive)):
        header, _, body = record.partition(_HEADER_TERMINATOR)
        version, *lines = header.decode().split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        content_length = int(fields.get("content-length", -1))
        if (
            not version.startswith("WARC/")
            or body[content_length:] != _HEADER_TERMINATOR
        ):
            raise ValueError(f"no whole WARC record at offset {offset}")
        record_type, payload = fields["warc-type"], None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if record_type == "response":
            payload = body[:content_length].partition(_HEADER_TERMINATOR)[2]
            digest = hashlib.sha1(payload).hexdigest()
        if record_type in ("response", "revisit"):
            page_id = _parse_page_id(fields["warc-record-id"])
            refers_to = _parse_page_id(fields.get("warc-refers-to", ""))
            url_and_date = fields["warc-target-uri"], fields["warc-date"]
            yield Capture(
                page_id,
                *url_and_date,
                record_type,
                refers_to,
                digest,
                offset,
                length,
                payload,
            )


def url_key(url: str) -> str:
    """Return the SURT sort key used by web archives, such as `com,example)/page?a=1&b=2`.

    The URL is lowercased and its query parameters are sorted. The scheme, user info, `www.`,
    default port and fragment are dropped.
    """
    url = url.lower()
    if not (match := _URL.fullmatch(url)):
        return url
    scheme, host, port, path, query = match.groups("")
    reversed_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{port}){path or '/'}{sorted_query}"


def _encode_headers(*lines: str) -> bytes:
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _parse_page_id(record_id: str) -> int | None:
    match = _RECORD_ID.fullmatch(record_id)
    return int(match[1]) if match else None


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    start = 0
    while start < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        end = start
        try:
            while not decompressor.eof and end < len(archive):
                chunks.append(decompressor.decompress(archive[end : end + _READ_BYTES]))
                end = min(end + _READ_BYTES, len(archive)) - len(
                    decompressor.unused_data
                )
        except zlib.error as error:
            raise ValueError(f"damaged gzip member at offset {start}") from error
        if not decompressor.eof:
            raise ValueError(f"the archive ends within the member at offset {start}")
        if record := b"".join(chunks):
            yield start, end - start, record
        start = end
