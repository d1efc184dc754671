"""Pre-tokenization: split a batch of texts into the units that byte-level BPE encodes separately."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from basketline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    classify_code_points,
    iter_text_slices,
)

# The split pattern used to build the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_SPACE = 1


def split_pretokens(
    texts: pa.StringArray, pattern: str = SPLIT_PATTERN
) -> TokenizedTexts:
    """Split each text into pre-tokens, the matches of `pattern` in order."""
    lengths, chunks = [], []
    for text_slice in iter_text_slices(texts, 1 << 18):
        pretokens, counts = (
            _split_by_char_class(text_slice)
            if pattern == SPLIT_PATTERN
            else _match(text_slice, pattern)
        )
        chunks.append(pretokens)
        lengths.extend(counts)
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def _match(texts: pa.StringArray, pattern: str) -> tuple[pa.StringArray, list[int]]:
    """Return the flattened matches of an arbitrary pattern and the match count per text."""
    matches = list(map(regex.compile(pattern).findall, texts.to_pylist()))
    pretokens = pa.array(
        [match for text_matches in matches for match in text_matches], pa.string()
    )
    return pretokens, list(map(len, matches))


def _split_by_char_class(texts: pa.StringArray) -> tuple[pa.StringArray, list[int]]:
    """Vectorized equivalent of `_match` for `SPLIT_PATTERN` that avoids a Python object per match.

    The pattern splits between runs of whitespace, letters, numbers and other characters. The last
    whitespace character before another run is split off, and joins that run if it is a space.
    An apostrophe at the start of a match forms one pre-token with a following contraction suffix.
    """
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    num_bytes = len(content)
    byte_values = np.frombuffer(content + b"\0", np.uint8)
    char_classes = _classify_bytes(content)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_interior = np.ones(num_bytes + 1, bool)
    is_interior[text_offsets] = False
    split_mask = ~is_interior
    split_mask[1:num_bytes] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & is_interior[1:num_bytes]
    )
    split_mask[last_whitespace + 1] = byte_values[last_whitespace] != ord(" ")
    while (is_continuation := byte_values[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation
    split_mask[last_whitespace] = True

    apostrophes = np.flatnonzero((byte_values == ord("'")) & split_mask)
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            starts = starts[
                (byte_values[starts + offset] == letter) & is_interior[starts + offset]
            ]
        split_mask[starts + 1], split_mask[starts + 1 + len(suffix)] = False, True

    offsets = np.flatnonzero(split_mask)
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), content))
    pretokens = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
    return pretokens, np.diff(np.searchsorted(offsets, text_offsets)).tolist()


def _classify_character(character: str) -> int:
    return _CHAR_CLASS_PATTERN.match(character).lastindex


_BYTE_CLASSES = bytes(_classify_character(chr(code)) for code in range(256))


def _classify_bytes(content: bytes) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    byte_values = np.frombuffer(content, np.uint8)
    char_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8).copy()
    non_ascii_indices = np.flatnonzero(byte_values >= 0x80)
    non_ascii_bytes = byte_values[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii_indices] = classify_code_points(
        code_points, _classify_character
    )[np.cumsum(non_ascii_bytes >= 0xC0) - 1]
    return char_classes
