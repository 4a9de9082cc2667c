"""Text batches stored as a single UTF-8 byte array, with words represented as byte spans."""

import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queixario.llm.batches.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    ragged_indices,
    mix64,
)

NEWLINE = ord("\n")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Higher code points, nearly all of which are ideographs, are clamped to the first ideograph of Unicode plane 2.
_MAX_LOOKUP_CODE_POINT = 0x20000


class Kind(IntEnum):
    """Character classes. LOWER also covers letters of caseless scripts and combining marks."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    STOP = 4
    PUNCTUATION = 5
    SYMBOL = 6


@dataclass(frozen=True)
class Spans:
    """Byte ranges in `data`, such as words or lines. `bounds` holds the offsets that group them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each span within its text."""
        return np.arange(len(self)) - self.bounds[self.owners]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
        starts, lengths = self.starts, self.lengths
        hashes = mix64(
            self._eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        row_indices, block_indices = ragged_indices(extra_block_counts)
        span = long_spans[row_indices]
        offset = 8 * (block_indices + 1)
        blocks = (
            self._eight_from[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(blocks) + offset.astype(np.uint64)),
            counts_to_offsets(extra_block_counts)[:-1],
        )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the first `length` bytes (at most 8) and their span indices, skipping shorter spans."""
        span_indices = np.flatnonzero(self.lengths >= length)
        return (
            mix64(
                self._eight_from[self.starts[span_indices]] & _LOW_BYTE_MASKS[length]
            ),
            span_indices,
        )

    @cached_property
    def _eight_from(self) -> np.ndarray:
        """The little-endian 64-bit integer starting at each byte offset."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, each with a newline appended so no word or line spans two texts. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()), b"", b"\n", null_handling="replace"
        )
        offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ascii_lower(self) -> "Texts":
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(
            self.data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A")),
            self.bounds,
        )

    def words(self) -> Spans:
        data = self.data
        return self.runs((data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where `mask` is true. The mask must be false at newlines."""
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def lines(self) -> Spans:
        """Return one span per line, including its trailing newline."""
        offsets = np.concatenate([[0], np.flatnonzero(self.data == NEWLINE) + 1])
        return Spans(
            self.data, offsets[:-1], offsets[1:], np.searchsorted(offsets, self.bounds)
        )

    def kinds(self) -> np.ndarray:
        """Return the `Kind` of the character each byte belongs to. Invalid bytes are classified as symbols."""
        table = _build_char_class_table()
        char_classes = np.frombuffer(
            bytearray(self.data).translate(table[:256].tobytes()), np.uint8
        )
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        characters = (
            self.data[non_ascii_indices].tobytes().decode(errors="surrogateescape")
        )
        code_points = np.frombuffer(
            characters.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        is_invalid = (code_points >= 0xD800) & (code_points < 0xE000)
        byte_lengths = np.where(
            is_invalid, 1, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        char_classes[non_ascii_indices] = np.repeat(
            table[np.minimum(code_points, _MAX_LOOKUP_CODE_POINT)], byte_lengths
        )
        return char_classes

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts as an Arrow string array, removing the masked bytes and the appended newlines."""
        keep_mask = ~drop_mask
        keep_mask[self.bounds[1:] - 1] = False
        offsets = counts_to_offsets(
            np.add.reduceat(keep_mask, self.bounds[:-1], dtype=np.int32)
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(self.data[keep_mask])
        )


@cache
def _build_char_class_table() -> np.ndarray:
    category_map = {
        "L": Kind.LOWER,
        "M": Kind.LOWER,
        "N": Kind.DIGIT,
        "Z": Kind.SPACE,
        "P": Kind.PUNCTUATION,
    }
    categories = map(unicodedata.category, map(chr, range(_MAX_LOOKUP_CODE_POINT + 1)))
    table = np.fromiter(
        (
            Kind.UPPER if name == "Lu" else category_map.get(name[0], Kind.SYMBOL)
            for name in categories
        ),
        np.uint8,
    )
    for char_class, characters in (
        (Kind.SPACE, "\t\n\v\f\r"),
        (Kind.STOP, ".!?…。！？।؟"),
        (Kind.SYMBOL, "#%&*@\\_"),
    ):
        table[[ord(character) for character in characters]] = char_class
    return table
