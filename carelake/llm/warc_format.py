"""The ``.warc.zst`` binary format: an optional dictionary followed by one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for skippable frames (the low four bits may vary) and for the dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
RLE_BLOCK_TYPE = 1

DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20

HEADER_TERMINATOR = b"\r\n\r\n"
SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def write_frames(records: Iterable[bytes], sink: BinaryIO, level: int) -> int:
    """Write an archive with a dictionary trained on its first records and return the record count.

    The dictionary is omitted if there is too little training data.
    """
    records = iter(records)
    sample = []
    sample_bytes = 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)) is not None:
        sample.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, sample, k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        sink.write(
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )

    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    num_records = 0
    for record in chain(sample, records):
        sink.write(compressor.compress(record))
        num_records += 1
    return num_records


def read_records(source: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield each record's ``offset``, ``headers``, ``http_headers`` and ``payload``, or ``error``.

    Only one frame is in memory at a time. Reading continues past a corrupt record unless the start
    of the next frame cannot be determined, in which case the error is the last entry yielded.
    """
    reader = _FrameReader(source, max_bytes)
    decompressor = zstandard.ZstdDecompressor()
    try:
        while (magic := reader.begin()) is not None:
            if magic == zstandard.MAGIC_NUMBER:
                frame = reader.data_frame()
                try:
                    entry = parse_record(
                        _decompress_frame(frame, decompressor, max_bytes)
                    )
                except (WarcError, zstandard.ZstdError) as error:
                    entry = {"error": str(error)}
                yield {"offset": reader.start, **entry}
            elif magic == DICTIONARY_MAGIC and reader.start == 0:
                content = reader.skippable_frame()
                if content.startswith(zstandard.FRAME_HEADER):
                    content = _decompress_frame(content, decompressor, max_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            elif magic != DICTIONARY_MAGIC and magic & ~0xF == SKIPPABLE_MAGIC:
                reader.skippable_frame()
            else:
                raise WarcError("no record's frame starts here")
    except (WarcError, zstandard.ZstdError) as error:
        yield {
            "offset": reader.start,
            "error": f"{error}; the rest of the archive is unreadable",
        }


def parse_record(record: bytes) -> dict:
    """Parse a complete record and validate its version, mandatory fields, length and digest."""
    raw_header, _, rest = record.partition(HEADER_TERMINATOR)
    version, headers, is_well_formed = _fields(raw_header)
    if version not in SUPPORTED_VERSIONS:
        raise WarcError("the record does not start with a known WARC version")
    if not is_well_formed:
        raise WarcError("a header line is no named field")
    if missing := [name for name in MANDATORY_FIELDS if not headers.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    length = len(rest) - len(HEADER_TERMINATOR)
    if not rest.endswith(HEADER_TERMINATOR) or headers["content-length"].lstrip(
        "0"
    ) != str(length or ""):
        raise WarcError("the block is not as long as its Content-Length says")

    http_headers, payload = {}, rest[:length]
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_header, _, payload = payload.partition(HEADER_TERMINATOR)
        _, http_headers, _ = _fields(raw_http_header)

    # The declared digest cannot be verified if the payload is stored elsewhere, partial or chunked.
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    has_full_payload = headers["warc-type"] != "revisit" and not (
        headers.keys() & {"warc-truncated", "warc-segment-number"}
        or "transfer-encoding" in http_headers
    )
    if has_full_payload and algorithm.lower() in ("sha1", "sha256"):
        digest = hashlib.new(algorithm, payload).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )
        if declared_digest.upper().rstrip("=") not in encoded_digests:
            raise WarcError("the payload does not match its digest")
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


class _FrameReader:
    """Reader that finds Zstandard frame boundaries from headers, without decompressing."""

    def __init__(self, source: BinaryIO, max_bytes: int) -> None:
        self._source, self._max_bytes = source, max_bytes
        self._frame = bytearray()
        self.start = 0

    def begin(self) -> int | None:
        """Advance to the next frame and return its magic number, or ``None`` at end of file."""
        self.start += len(self._frame)
        self._frame = bytearray(self._source.read(1))
        if not self._frame:
            return None
        self._take(3)
        return int.from_bytes(self._frame, "little")

    def skippable_frame(self) -> bytes:
        return self._take(int.from_bytes(self._take(4), "little"))

    def data_frame(self) -> bytearray:
        has_checksum = self._take(1)[0] & 0b100
        self._take(zstandard.frame_header_size(self._frame) - len(self._frame))
        is_last = False
        while not is_last:
            header = int.from_bytes(self._take(3), "little")
            is_last = header & 1
            block_type = header >> 1 & 0b11
            size = header >> 3
            self._take(1 if block_type == RLE_BLOCK_TYPE else size)
        self._take(4 if has_checksum else 0)
        return self._frame

    def _take(self, size: int) -> bytes:
        if len(self._frame) + size > self._max_bytes:
            raise WarcError(f"the frame is larger than {self._max_bytes} bytes")
        data = self._source.read(size)
        if len(data) < size:
            raise WarcError("the archive ends inside a frame")
        self._frame += data
        return data


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    size = zstandard.frame_content_size(frame)
    if 0 <= size <= max_bytes:
        return decompressor.decompress(frame)
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise WarcError(f"the record is larger than {max_bytes} bytes")
    return bytes(content)


def _fields(raw_header: bytes) -> tuple[str, dict[str, str], bool]:
    """Return a header's first line, its fields by lowercase name, and whether it is well-formed."""
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    fields, is_well_formed = {}, True
    for line in lines:
        name, colon, value = line.partition(":")
        if name and colon:
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        else:
            is_well_formed = False
    return first_line, fields, is_well_formed
