"""Telling and decoding the encoding of a delivered file, inside a task and a block at a time."""

import codecs
import hashlib
import io
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, repeat
from typing import BinaryIO

# Byte-order marks and the encodings that they announce.
BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
FALLBACK_ENCODING = "gb18030"
BLOCK_BYTES = 1 << 20


def read_bom(stream: BinaryIO) -> bytes:
    """The byte-order mark that the stream starts with, or no bytes."""
    stream.seek(0)
    head = stream.read(3)
    return next((mark for mark in BOM_ENCODINGS if head.startswith(mark)), b"")


def detect_encoding(stream: BinaryIO, declared: str | None = None) -> tuple[str, bool]:
    """The encoding, and whether every byte is valid in it.

    It goes by the mark, else as declared, else it is UTF-8 if every byte fits, else GB18030. A
    prefix is not enough: a file can be plain ASCII up to its last record.
    """
    for encoding in _candidate_encodings(stream, declared):
        if _is_decodable(stream, encoding):
            return encoding, True
    return encoding, False


def to_utf8(content: bytes, declared: str | None = None) -> tuple[str, bool, bytes]:
    """The content's encoding, whether every byte is valid in it, and its text as UTF-8."""
    for encoding in _candidate_encodings(io.BytesIO(content), declared):
        with suppress(UnicodeError):
            return encoding, True, content.decode(encoding).encode()
    return encoding, False, content.decode(encoding, errors="replace").encode()


def iter_normalized_text(stream: BinaryIO, encoding: str) -> Iterator[str]:
    """The text without its mark and its undecodable bytes, with every line ending in LF."""
    decoder = codecs.getincrementaldecoder(encoding)(errors="ignore")
    return _decode_blocks(stream, io.IncrementalNewlineDecoder(decoder, translate=True))


def write_normalized(
    stream: BinaryIO, encoding: str, output: BinaryIO, target_encoding: str
) -> tuple[bool, int, str]:
    """Write the normalized text in the target encoding, with `?` for characters that it lacks.

    Return whether there were any such, and the length and SHA-256 of what was written.
    """
    encoder = codecs.getincrementalencoder(target_encoding)()
    size = 0
    digest = hashlib.sha256()
    for text, final in chain(
        zip(iter_normalized_text(stream, encoding), repeat(False)), [("", True)]
    ):
        state = encoder.getstate()
        try:
            block = encoder.encode(text, final)
        except UnicodeEncodeError:
            encoder.setstate(state)
            encoder.errors = "replace"
            block = encoder.encode(text, final)
        size += output.write(block)
        digest.update(block)
    return encoder.errors == "replace", size, digest.hexdigest()


def _candidate_encodings(stream: BinaryIO, declared: str | None) -> tuple[str, ...]:
    known = BOM_ENCODINGS.get(read_bom(stream), declared)
    return (known,) if known else ("utf-8", FALLBACK_ENCODING)


def _is_decodable(stream: BinaryIO, encoding: str) -> bool:
    try:
        for _ in _decode_blocks(stream, codecs.getincrementaldecoder(encoding)()):
            pass
    except UnicodeError:
        return False
    return True


def _decode_blocks(
    stream: BinaryIO, decoder: codecs.IncrementalDecoder
) -> Iterator[str]:
    stream.seek(0)
    while block := stream.read(BLOCK_BYTES):
        yield decoder.decode(block)
    yield decoder.decode(b"", final=True)
