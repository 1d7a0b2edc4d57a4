"""WARC 1.1 records and ``.warc.zst`` framing, following the IIPC specification.

A file starts with a skippable frame containing a Zstandard dictionary. Each record is compressed
in its own frame, so a reader can seek to any record and decompress it with just the dictionary.
"""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: header fields (excluding ``Content-Length``) and the content block."""

    fields: Mapping[str, object]
    block: bytes

    def serialised(self) -> bytes:
        """Serialise the record in WARC format, omitting fields whose value is ``None``."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = (
            f"{name}: {value}" for name, value in fields.items() if value is not None
        )
        header = "\r\n".join(["WARC/1.1", *lines]).encode()
        return b"".join([header, _BLANK_LINE, self.block, _BLANK_LINE])


def train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, repeating the records if there are too few."""
    samples = records * -(-64 // len(records))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level).as_bytes()


def dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _FRAME_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the required content size, checksum and dictionary id."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream records from a seekable file, lowercasing the header field names."""
    magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    dictionary = None
    if magic == _DICTIONARY_FRAME_MAGIC:
        content = archive.read(size)
        is_compressed = content.startswith(zstandard.FRAME_HEADER)
        content = zstandard.decompress(content) if is_compressed else content
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        archive.seek(0)

    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.pop("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short")
        yield Record(fields, block)
