"""Vectorised word splitting and hashing on Arrow buffers, without creating a Python object per word."""

import string
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm import arrays

WHITE_SPACE = " \t\n\v\f\r"
NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())
SYMBOLS = "#*$%&|<>"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by this are from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los se del las por con no una su para al lo
""".split()


class CharClass(IntEnum):
    """Character classes. A non-ASCII character counts as one lowercase letter, via its UTF-8 leading byte."""

    UNCOUNTED = 0
    LOWER = 1
    UPPER = 2
    DIGIT = 3
    PUNCTUATION = 4
    SYMBOL = 5
    OTHER = 6


class Words:
    """A batch of texts split into words on the ASCII ``separators``.

    ``content`` holds the concatenated bytes of the texts, each followed by a newline, and ``text_borders`` their byte
    offsets. ``starts`` and ``ends`` are the words' byte offsets. Text ``i`` has the words from ``offsets[i]`` up to,
    but excluding, ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: str = WHITE_SPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.content, self.text_borders = arrays.get_binary_buffers(terminated_texts)
        in_word = self._translate(_build_word_char_table(separators)).view(bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_borders)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return arrays.hash_byte_spans(self.content, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.counts_to_parent_indices(self.counts)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The ``CharClass`` of each byte; whitespace and UTF-8 continuation bytes are ``UNCOUNTED``."""
        return self._translate(_build_char_class_table())

    def hashes_of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``window_size`` words within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def window_hashes(
        self, starts: np.ndarray, window_size: np.ndarray | int
    ) -> np.ndarray:
        return arrays.rolling_hashes(self.hashes, starts, starts + window_size)

    def count_kinds(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count characters by ``CharClass`` in each span between ``byte_offsets``, which must cover all content."""
        n_spans = len(byte_offsets) - 1
        flat_indices = (
            np.repeat(np.arange(n_spans) * len(CharClass), np.diff(byte_offsets))
            + self.kinds
        )
        counts = np.bincount(flat_indices, minlength=n_spans * len(CharClass)).reshape(
            n_spans, len(CharClass)
        )
        counts[:, CharClass.UNCOUNTED] = 0
        return counts

    def are_stop_words(self) -> np.ndarray:
        return pc.is_in(self.hashes, _stop_word_hashes()).to_numpy(zero_copy_only=False)

    def are_repeated(self, window_size: int) -> np.ndarray:
        """Return a mask of the words in any n-gram of ``window_size`` words that occurs more than once in its text."""
        starts = self.window_starts(window_size)
        keys = self.window_hashes(starts, window_size) + self.owners[starts].view(
            np.uint64
        )
        sort_order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(~arrays.mark_run_starts(keys[sort_order]))
        repeated_starts = starts[
            sort_order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
        ]
        return arrays.spans_to_mask(
            repeated_starts, repeated_starts + window_size, len(self)
        )

    def _translate(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.content.tobytes().translate(table), np.uint8)


@cache
def _build_word_char_table(separators: str) -> bytes:
    return bytes(chr(byte) not in separators for byte in range(256))


@cache
def _build_char_class_table() -> bytes:
    table = np.full(256, CharClass.OTHER, np.uint8)
    table[0x80:0xC0], table[0xC0:] = CharClass.UNCOUNTED, CharClass.LOWER
    chars_by_class = {
        CharClass.UNCOUNTED: WHITE_SPACE,
        CharClass.LOWER: string.ascii_lowercase,
        CharClass.UPPER: string.ascii_uppercase,
        CharClass.DIGIT: string.digits,
        CharClass.PUNCTUATION: ".,;:?'\"()-",
        CharClass.SYMBOL: SYMBOLS,
    }
    for char_class, characters in chars_by_class.items():
        table[list(characters.encode())] = char_class
    return table.tobytes()


@cache
def _stop_word_hashes() -> pa.Array:
    return pa.array(
        Words(pa.array(STOP_WORDS + [word.capitalize() for word in STOP_WORDS])).hashes
    )
