"""Vectorized pre-tokenization of text batches for byte-level BPE.

``SPLIT_PATTERN`` matches runs of letters, digits, symbols or whitespace, with three exceptions: the
last whitespace character before non-whitespace is split from its run, it joins the next pre-token
if it is a plain space, and an English contraction is its own pre-token. Each rule depends on only a
few neighbouring characters, so all boundaries are found by comparing shifted arrays.
"""

import sys

import numpy as np
import tiktoken

# Split pattern of the public 50k rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SYMBOL, _LETTER, _DIGIT, _WHITE = range(4)
_SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """Splits text exactly as tiktoken does, using the same Unicode version for character classes."""

    def __init__(self) -> None:
        code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        all_chars = code_points.tobytes().decode("utf-32-le")
        self._kinds = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_DIGIT, r"\p{N}+"),
            (_WHITE, r"\s+"),
        ):
            # An encoding drops any characters that its pattern does not match.
            encoding = build_encoding(
                pattern, {bytes([byte]): byte for byte in range(256)}
            )
            self._kinds[_to_code_points(bytes(encoding.encode_ordinary(all_chars)))] = (
                char_class
            )

    def boundaries(self, texts: list[bytes]) -> np.ndarray:
        """Return pre-token start offsets and the end offset in the concatenated, valid UTF-8 texts."""
        data = np.frombuffer(b"".join([*texts, bytes(3)]), np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        lead_bytes = data[char_offsets]
        char_classes = self._kinds[lead_bytes]
        char_classes[lead_bytes > 0x7F] = self._kinds[
            _to_code_points(data[data > 0x7F].tobytes())
        ]
        continues_text = np.ones(len(char_offsets), bool)
        continues_text[
            np.searchsorted(char_offsets, np.cumsum([0, *map(len, texts)]))
        ] = False

        is_start = ~continues_text
        ends_whitespace = (
            (char_classes[:-1] == _WHITE)
            & (char_classes[1:] != _WHITE)
            & continues_text[1:]
        )
        is_start[1:] |= (char_classes[:-1] != char_classes[1:]) & (
            lead_bytes[:-1] != ord(" ")
        )
        is_start[:-1] |= ends_whitespace
        apostrophes = np.flatnonzero(is_start & (lead_bytes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (lead_bytes[matches + offset] == letter)
                    & continues_text[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return char_offsets[is_start]


def build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _to_code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
