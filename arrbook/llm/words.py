"""Vectorized word tokenization for a slice of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrbook.llm.tasks import sizes_to_offsets

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD_BYTE_TABLE = bytes(code not in _SEPARATORS for code in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts:
    """Texts split into words: runs of ASCII letters, digits and non-ASCII characters.

    A-Z is lowercased unless ``keep_case`` is set.

    Attributes:
        data: the UTF-8 bytes of all texts, each followed by a newline.
        text_starts: the offset of each text in ``data``, followed by the length of ``data``.
        starts, ends: the offsets of each word in ``data``.
        first: the index of each text's first word, followed by the total word count.
        ids: each word's index in ``vocabulary``, the distinct words of this slice.
    """

    def __init__(self, texts: pa.Array, keep_case: bool = False) -> None:
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.text_starts = sizes_to_offsets(pc.binary_length(lines).to_numpy())
        self.data = (
            lines.buffers()[2][: self.text_starts[-1]].to_pybytes()
            if len(lines)
            else b""
        )
        is_word_byte = np.frombuffer(self.data.translate(_WORD_BYTE_TABLE), np.bool_)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        word_bytes = self.data.translate(
            None if keep_case else _LOWERCASE_TABLE, _SEPARATORS
        )
        buffers = pa.py_buffer(sizes_to_offsets(self.ends - self.starts)), pa.py_buffer(
            word_bytes
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(self.starts), *buffers
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def code_points(self, byte_offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the given texts."""
        text_offsets = self.text_starts[text_idx]
        continuation_counts = np.searchsorted(
            self._trailing, byte_offsets
        ) - np.searchsorted(self._trailing, text_offsets)
        return byte_offsets - text_offsets - continuation_counts

    @cached_property
    def _trailing(self) -> np.ndarray:
        """The offsets of all UTF-8 continuation bytes."""
        return np.flatnonzero((np.frombuffer(self.data, np.uint8) & 0xC0) == 0x80)
