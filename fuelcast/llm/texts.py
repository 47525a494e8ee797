"""Text batches stored as flat arrays, for vectorized tokenization and counting without Python loops."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName
from fuelcast.session import limit_python_batches

# Maximum bytes of text a task processes at once. A longer text gets its own slice and is not split.
SLICE_BYTES = 4 << 20

# Character class bit flags and their Unicode properties.
LETTER, DIGIT, SPACE, CAPITAL, MARK, PUNCTUATION, SYMBOL = (
    1 << bit for bit in range(7)
)
_UNICODE_PROPERTIES = {
    LETTER: "L",
    DIGIT: "N",
    SPACE: "White_Space",
    CAPITAL: "Lu",
    MARK: "M",
    PUNCTUATION: "P",
    SYMBOL: "S",
}
# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer:
    """Texts in one contiguous UTF-8 buffer, `data`, delimited by `offsets`. Nulls become empty."""

    def __init__(self, array: pa.Array):
        self.array = array.cast(pa.large_string()).fill_null("")
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(array) + 1, 8 * self.array.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    @cached_property
    def kinds(self) -> np.ndarray:
        """For each byte, the class flags of the character it belongs to."""
        ascii_flags = _classify_code_points(np.arange(128)).tobytes().ljust(256, b"\0")
        flags = np.frombuffer(bytearray(self.data).translate(ascii_flags), np.uint8)
        is_multibyte = self.data >= 0x80
        code_points = decode_code_points(self.data[is_multibyte])
        distinct, inverse = np.unique(code_points, return_inverse=True)
        byte_lengths = 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
        flags[is_multibyte] = np.repeat(
            _classify_code_points(distinct)[inverse], byte_lengths
        )
        return flags

    def is_kind(self, flags: int) -> np.ndarray:
        """Return a byte mask of the characters in any of the given character classes."""
        return (self.kinds & flags) != 0

    def is_any_of(self, ascii_characters: bytes) -> np.ndarray:
        """Return a byte mask of the given ASCII characters."""
        table = bytes(byte in ascii_characters for byte in range(256))
        return np.frombuffer(bytearray(self.data).translate(table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each text."""
        first_bytes = np.flatnonzero(mask & ~is_continuation_byte(self.data))
        return np.diff(np.searchsorted(first_bytes, self.offsets))

    def edges(self) -> np.ndarray:
        """Return a mask of text boundaries over all byte offsets, including the end of the buffer."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def runs(self, mask: np.ndarray) -> "Tokens":
        """Tokenize each text into maximal runs of the bytes selected by `mask`."""
        is_boundary = self.edges()
        is_boundary[1:-1] |= mask[1:] != mask[:-1]
        starts = np.flatnonzero(mask & is_boundary[:-1])
        ends = np.flatnonzero(mask & is_boundary[1:]) + 1
        return Tokens(self, starts, ends, self.data[mask])


class Tokens:
    """The tokens of a batch of texts, in order, dictionary-encoded as indices into `vocabulary`."""

    def __init__(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        ends: np.ndarray,
        content: np.ndarray,
    ):
        """`starts` and `ends` are byte offsets into `texts`; `content` is the concatenated token bytes."""
        self.starts, self.ends = starts, ends
        self.bounds = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        buffers = map(pa.py_buffer, (lengths_to_offsets(ends - starts), content))
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.text_of, values, len(self.counts))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct (text index, token code) pairs and their counts."""
        return count_pairs(self.text_of, self.codes)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the batches sent to Python to `SLICE_BYTES`, unless the user has configured a size.

    Spark's default batch is 16 times as large and is buffered several times outside the JVM heap.
    """
    limit_python_batches(spark, SLICE_BYTES)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as the UDFs expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    func: Callable[[Iterator[TextBuffer]], Iterable[pa.Array]],
    text: ColumnOrName,
    data_type: str,
) -> Column:
    """Apply `func` to each task's slices of a text column, as an iterator Arrow UDF."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            TextBuffer(batch[row_slice])
            for batch in batches
            for row_slice in slice_by_bytes(batch)
        )
        # The worker outlives the task and would otherwise retain its peak memory while idle.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, data_type)(sanitize_text(text))


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield slices of the record batches, each with a `TextBuffer` of its `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], TextBuffer(batch["text"][row_slice])


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split string or binary values into slices of at most `limit` bytes, or one oversized value."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_into_lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. Values must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, and their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def extend_hashes(hashes: np.ndarray, items: np.ndarray | int) -> np.ndarray:
    """Return the updated sequence hashes after appending one item to each sequence."""
    mixed = (hashes + items) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(
    items: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window of `width` items within a group."""
    num_windows = max(len(items) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, items[shift : shift + num_windows])
    starts = np.flatnonzero(group_ids[:num_windows] == group_ids[width - 1 :])
    return starts, hashes[starts]


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return booleans.to_numpy(zero_copy_only=False)


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_continuation_byte(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (utf8 & 0xC0) == 0x80


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = "".join(map(chr, code_points))
    flags = np.zeros(len(code_points), np.uint8)
    for flag, name in _UNICODE_PROPERTIES.items():
        for match in regex.finditer(rf"\p{{{name}}}+", characters):
            flags[match.start() : match.end()] |= flag
    return flags
