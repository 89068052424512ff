r"""Pre-tokenisation for byte-level BPE: split texts into the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters, so a few vectorised
operations find all word boundaries in a batch of texts.
"""

import numpy as np
import pyarrow as pa
import regex

from tickloom.llm.batches import Words, lengths_to_offsets, to_python_strings

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_kinds() -> np.ndarray:
    """Build a lookup table from Unicode code point to one of the pattern's four classes."""
    class_table = np.full(0x110000, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(class_table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def split_words(texts: pa.Array, class_table: np.ndarray) -> Words:
    """Return each text's matches as UTF-8 byte ranges that together cover every byte."""
    strings = to_python_strings(texts)
    joined = "".join(strings)
    offsets = lengths_to_offsets([len(text) for text in strings])
    n_chars = len(joined)
    code_points = np.frombuffer((joined + "\0\0").encode("utf-32-le"), np.uint32)
    classes = class_table.take(code_points[:n_chars])
    is_text_start = np.zeros(n_chars + 2, bool)
    is_text_start[offsets] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:n_chars] |= classes[1:] != classes[:-1]
    # The last whitespace character before a word is its own match, but a space joins the word.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:n_chars]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_text_start[matches + i]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    data = np.frombuffer(joined.encode(), np.uint8)
    boundaries = np.flatnonzero(is_word_start)
    byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))[boundaries]
    return Words(
        data, byte_offsets[:-1], byte_offsets[1:], np.searchsorted(boundaries, offsets)
    )
