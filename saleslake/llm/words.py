"""Vectorized word tokenization and hashing for batches of texts, working directly on Arrow buffers."""

import sys
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.llm.arrays import (
    GOLDEN_GAMMA,
    keyed_hash,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Masks that select the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# Far longer than any unbroken run of letters in natural language. Bounds the cost of per-character processing.
MAX_WORD_BYTES = 2048


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8("text")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(content: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(content.data, "utf-8").encode("utf-32-le"), np.int32)


def byte_to_char_indices(content: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the index of the character it belongs to."""
    return np.cumsum((content & 0xC0) != 0x80, dtype=np.int32) - 1


class Words:
    """The words in a batch of texts, in order. ``counts`` holds the word count of each text, which is 0 for a null."""

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray],
        max_bytes: int | None = None,
    ):
        self._content, self._text_offsets = utf8_bytes(texts)
        self._inside = is_word_byte(self._content)
        continues_word = np.zeros(len(self._content) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self._text_offsets] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._lengths = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self._starts
        )
        if max_bytes and self._lengths.max(initial=0) > max_bytes:
            self._divide(max_bytes)
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace (space, tab, LF, VT, FF and CR) without normalizing the words."""
        return cls(
            texts,
            lambda content: (content != 0x20) & ((content < 0x09) | (content > 0x0D)),
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Extract lowercased runs of letters and combining marks. Runs of thousands of letters become several words."""
        return cls(pc.utf8_lower(texts), _is_letter_byte, MAX_WORD_BYTES)

    def __len__(self) -> int:
        return len(self._starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return _to_string_array(
            self._content[self._inside], lengths_to_offsets(self._lengths)
        )

    def texts_without(self, word_indices: np.ndarray) -> pa.Array:
        """Return the texts without the words at ``word_indices`` (sorted ascending) and their trailing whitespace."""
        text_ends = self._text_offsets[
            np.searchsorted(self.offsets, word_indices, "right")
        ]
        next_starts = np.append(self._starts, len(self._content))[word_indices + 1]
        lengths = np.minimum(next_starts, text_ends) - self._starts[word_indices]
        offset_shifts = lengths_to_offsets(lengths)[
            np.searchsorted(word_indices, self.offsets)
        ]
        content = np.delete(
            self._content, concat_ranges(self._starts[word_indices], lengths)
        )
        return _to_string_array(content, self._text_offsets - offset_shifts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self._lengths
        windows = _sliding_uint64(self._content)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return keyed_hash(
                windows[starts] & BYTE_MASKS.take(remaining_bytes, mode="clip"),
                remaining_bytes,
            )

        hashes = hash_blocks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            indices,
            hash_blocks(
                self._starts[indices] + block_offsets, lengths[indices] - block_offsets
            ),
        )
        return hashes

    def beginnings(self, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and 64-bit hash of every word prefix of the given ``sizes`` (at most 8 bytes)."""
        sizes = np.asarray(sizes)
        word_indices, size_indices = np.nonzero(self._lengths[:, None] >= sizes)
        prefixes = _sliding_uint64(self._content)[self._starts]
        return word_indices, keyed_hash(
            prefixes.take(word_indices) & BYTE_MASKS[sizes].take(size_indices), 0
        )

    def _divide(self, size: int) -> None:
        """Split words at character boundaries into chunks of about ``size`` bytes. The last includes the remainder."""
        chunk_counts = np.maximum(self._lengths // size, 1)
        ends = self._starts + self._lengths
        starts = np.repeat(self._starts, chunk_counts) + size * concat_ranges(
            0, chunk_counts
        )
        while (is_continuation_byte := (self._content[starts] & 0xC0) == 0x80).any():
            starts -= is_continuation_byte
        next_starts = np.append(starts[1:], len(self._content))
        self._starts, self._lengths = (
            starts,
            np.minimum(next_starts, np.repeat(ends, chunk_counts)) - starts,
        )


class PassageHashes:
    """A polynomial rolling hash that uses prefix sums to hash any span of consecutive words in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
        self._inverse_powers = np.cumprod(np.full(len(word_hashes), inverse))
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA)),
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the passages that begin at the word indices ``starts`` and span ``lengths`` words."""
        return keyed_hash(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts],
            lengths,
        )


def _sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(content),
        "<u8",
        np.concatenate([content, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def _to_string_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)
    )


def _is_letter_byte(content: np.ndarray) -> np.ndarray:
    return (
        _letter_lookup_table()
        .take(code_points(content))
        .take(byte_to_char_indices(content))
    )


@cache
def _letter_lookup_table() -> np.ndarray:
    """Build a boolean table, indexed by code point, that flags letters and combining marks."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    is_letter = np.zeros(len(all_chars), bool)
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        is_letter[match.start() : match.end()] = True
    return is_letter
