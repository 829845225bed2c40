"""Per-line features for the quality model: character classes, word statistics and repetition."""

import string

import numpy as np
import pyarrow as pa

from arrbook.llm.words import TokenizedTexts

# Byte values in each character class. Unlisted bytes fall into an eighth class, symbols.
_CHARACTER_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "dividers": b"|/\\<>",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            index
            for index, codes in enumerate(_CHARACTER_CLASSES.values())
            if code in codes
        ),
        7,
    )
    for code in range(256)
)
_CLASS_INDEX = {name: index for index, name in enumerate(_CHARACTER_CLASSES)}

FEATURES = (
    *_CHARACTER_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "shouted_words",
    "irregular_gaps",
    "repeated_words",
    "repeated_pairs",
    "stutters",
    "ends_sentence",
    "repeated_line",
    "log_words_of_text",
    "repeated_pairs_of_text",
)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one row of :data:`FEATURES` per line, each line's size in bytes, and each text's line count.

    Line sizes include the line break. Every text has at least one line, which may be empty.
    """
    words = TokenizedTexts(texts)
    data = np.frombuffer(words.data, np.uint8)
    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    line_sizes = np.diff(line_offsets)
    lines_per_text = np.diff(np.searchsorted(line_offsets, words.text_starts))
    num_lines = len(line_sizes)
    line_to_text = np.repeat(np.arange(len(texts)), lines_per_text)

    char_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        np.repeat(np.arange(num_lines) * 8, line_sizes) + char_classes,
        minlength=num_lines * 8,
    )

    word_counts = np.diff(np.searchsorted(words.starts, line_offsets))
    word_to_line = np.repeat(np.arange(num_lines), word_counts)
    word_lengths = words.ends - words.starts
    next_word_ids = np.where(
        np.diff(word_to_line, append=-1) == 0, np.roll(words.ids, -1), -1
    )
    bigram_ids = (
        pa.array(words.ids.astype(np.int64) << 32 | next_word_ids + 1)
        .dictionary_encode()
        .indices.to_numpy()
    )
    line_keys = pa.LargeStringArray.from_buffers(
        num_lines, pa.py_buffer(line_offsets), pa.py_buffer(words.data)
    )
    line_keys = line_to_text << 32 | line_keys.dictionary_encode().indices.to_numpy()
    _, line_to_key, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line, values, num_lines) / np.maximum(word_counts, 1)

    columns = [
        class_counts.reshape(num_lines, 8) / line_sizes[:, None],
        np.log1p(word_counts),
        np.log1p(average_by_line(word_lengths)),
        average_by_line(word_lengths <= 3),
        average_by_line(
            (word_lengths > 1)
            & (char_classes[words.ends - 1] == _CLASS_INDEX["capitals"])
        ),
        average_by_line(~_has_plain_gap(words, char_classes)),
        _duplicate_fraction(word_to_line, words.ids, word_counts),
        _duplicate_fraction(word_to_line, bigram_ids, word_counts),
        average_by_line(words.ids == next_word_ids),
        (line_sizes > 1)
        & np.isin(data[np.maximum(line_offsets[1:] - 2, 0)], list(b'.?"')),
        (key_counts[line_to_key] > 1) & (word_counts > 0),
        np.log1p(words.counts)[line_to_text],
        _duplicate_fraction(words.text_of, bigram_ids, words.counts)[line_to_text],
    ]
    return np.column_stack(columns), line_sizes, lines_per_text


def _has_plain_gap(words: TokenizedTexts, char_classes: np.ndarray) -> np.ndarray:
    """Return whether the separator after each word is one character, or a punctuation mark plus one character."""
    gaps = np.append(words.starts, len(char_classes))[1:] - words.ends
    gaps = np.minimum(gaps, words.text_starts[words.text_of + 1] - words.ends)
    return (gaps == 1) | (
        (gaps == 2) & (char_classes[words.ends] == _CLASS_INDEX["punctuation"])
    )


def _duplicate_fraction(
    group_ids: np.ndarray, values: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of each group's values that duplicate an earlier value in that group."""
    keys = np.sort(group_ids << 32 | values)
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(group_sizes)
    ) / np.maximum(group_sizes, 1)
