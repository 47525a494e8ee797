"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same size and
hash functions and are interleaved so that each cell is a bitmask over the languages. The bitwise
AND of an n-gram's cells gives every language that may contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName
from fuelcast.llm.texts import (
    LETTER,
    MARK,
    TextBuffer,
    Tokens,
    decode_code_points,
    extend_hashes,
    map_texts,
    slice_by_bytes,
    iter_text_batches,
    sanitize_text,
    window_hashes,
)
from fuelcast.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Per-task memory limits: the bytes of words split into windows at a time, and the number of n-gram
# counts buffered for map-side aggregation.
_WORD_BYTES = 1 << 20
_HELD_COUNTS = 500_000
# Hashing makes many passes over its input, so characters are chunked to fit in the CPU cache.
_HASHED_AT_ONCE = 1 << 15
_BLANK, _FILLER = " ", "\0"


class _CharWindows:
    """Dictionary-encoded sliding windows of `width` characters over an array of words.

    Words are lowercased, wrapped in spaces and right-padded, so each n-gram is a window's prefix.
    Most windows recur across words, so n-grams are processed only once per distinct window.
    """

    def __init__(self, words: pa.Array, width: int):
        literals = _BLANK, _BLANK.ljust(width - 1, _FILLER), ""
        prefix, suffix, separator = (
            pa.scalar(text, pa.large_string()) for text in literals
        )
        padded = pc.binary_join_element_wise(
            prefix, pc.utf8_lower(words), suffix, separator
        )
        lengths = pc.utf8_length(padded).to_numpy()
        word_ids = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
        self._characters = decode_code_points(TextBuffer(padded).data)
        self._counts = lengths - width + 1

        starts, hashes = [], []
        for offset in range(0, len(word_ids), _HASHED_AT_ONCE):
            chunk = slice(offset, offset + _HASHED_AT_ONCE + width - 1)
            chunk_starts, chunk_hashes = window_hashes(
                self._characters[chunk], word_ids[chunk], width
            )
            starts.append(offset + chunk_starts)
            hashes.append(chunk_hashes)
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        encoded = pa.array(hashes).dictionary_encode()
        self._codes = encoded.indices.to_numpy().astype(np.intp)
        self._examples = np.zeros(len(encoded.dictionary), np.intp)
        self._examples[self._codes] = starts

    def character(self, place: int) -> np.ndarray:
        """Return the code point at zero-based index `place` of each distinct window."""
        return self._characters[place:][self._examples]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct window, over each word's windows."""
        return np.add.reduceat(
            values[self._codes], np.cumsum(self._counts) - self._counts
        )

    def uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the frequency of each distinct window, given the frequency of each word."""
        return np.bincount(
            self._codes, np.repeat(word_counts.astype(float), self._counts)
        )


@dataclass(frozen=True)
class BloomFilterConfig:
    """The n-gram orders to look up, the filter size and the number of hash functions."""

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)
    cells: int = 1 << 21
    hashes: int = 3

    def windows(self, words: Tokens) -> Iterator[tuple[slice, _CharWindows]]:
        """Yield vocabulary slices with their character windows, sized for the highest order."""
        for chunk in slice_by_bytes(words.vocabulary, _WORD_BYTES):
            yield chunk, _CharWindows(words.vocabulary[chunk], max(self.orders))

    def n_grams(self, windows: _CharWindows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per order, a validity mask and hashes for the distinct windows' leading n-grams."""
        hashes = np.uint64(0)
        for order in range(1, max(self.orders) + 1):
            last_chars = windows.character(order - 1)
            hashes = extend_hashes(hashes, last_chars)
            for _ in range(self.orders.count(order)):
                yield last_chars != ord(_FILLER if order > 1 else _BLANK), hashes

    def cells_of(self, n_grams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-grams' cell indices, one array per hash function."""
        size = np.uint64(self.cells)
        for seed in range(self.hashes):
            hashes = extend_hashes(n_grams, seed)
            # Equivalent to modulo; NumPy divides by a constant faster than it computes `%`.
            hashes -= hashes // size * size
            yield hashes.view(np.int64)


DEFAULT_SHAPE = BloomFilterConfig()


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bloom filters for all `languages`, in descending order of training data size.

    Bit `i` in each row of `masks` corresponds to language `i`.
    """

    shape: BloomFilterConfig
    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: ColumnOrName) -> Column:
        """Predict the language of the full text as a struct of `lang` and a `score` in [0, 1].

        The score is the fraction of the text's n-grams found in the language's filter, corrected
        for its false positive rate. Ties go to the language with more training data, then to the
        first by name. Returns `und` with score 0 if the text is null or has no letters, or if the
        model has no languages.
        """
        return map_texts(
            lambda batches: map(self._predict, batches),
            text,
            "struct<lang: string, score: double>",
        )

    def _predict(self, texts: TextBuffer) -> pa.StructArray:
        words = _words(texts)
        text_ids, word_ids, term_freqs = words.frequencies()
        counts = np.zeros((1 + len(self.languages), len(texts)))
        for chunk, windows in self.shape.windows(words):
            mask = (chunk.start <= word_ids) & (word_ids < chunk.stop)
            text_idx = text_ids[mask]
            word_idx = word_ids[mask] - chunk.start
            freqs = term_freqs[mask]
            for row, per_word in enumerate(self._tallies(windows)):
                counts[row] += np.bincount(
                    text_idx, per_word[word_idx] * freqs, len(texts)
                )
        totals, hits = counts[0], counts[1:]

        fp_rates = self.false_positive_rates[:, None]
        scores = np.clip(
            (hits / np.maximum(totals, 1) - fp_rates) / (1 - fp_rates), 0, 1
        )
        has_letter = texts.count(texts.is_kind(LETTER)) > 0
        scores = np.vstack([np.where(has_letter, scores, -1), np.zeros(len(texts))])
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=0))], ["lang", "score"]
        )

    def _tallies(self, windows: _CharWindows) -> Iterator[np.ndarray]:
        """Yield the n-gram count per word, followed by each language's hit count per word."""
        lookups = [
            (valid, self._containing(hashes))
            for valid, hashes in self.shape.n_grams(windows)
        ]
        is_n_gram, masks = map(np.stack, zip(*lookups))
        yield windows.total(is_n_gram.sum(axis=0))
        for lang_idx in range(len(self.languages)):
            byte, bit = divmod(lang_idx, 8)
            yield windows.total(
                (is_n_gram & (masks[..., byte] & (1 << bit) != 0)).sum(axis=0)
            )

    def _containing(self, n_grams: np.ndarray) -> np.ndarray:
        masks = [
            self.masks.take(cells, axis=0) for cells in self.shape.cells_of(n_grams)
        ]
        return np.bitwise_and.reduce(masks)


def train_language_filters(
    examples: DataFrame,
    shape: BloomFilterConfig = DEFAULT_SHAPE,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.1,
) -> LanguageFilters:
    """Build the filters from n-gram counts over every `text` labelled with a `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate`,
    which caps each filter at 1 / `min_rate` entries regardless of corpus size. To exclude foreign
    quotations, the rate must also reach `min_relative_rate` times its maximum across languages.

    Rows with a null `lang` or no letters are skipped, duplicate rows are counted each time, and
    other columns are ignored. Empty input produces a model with no languages.
    """
    labelled = examples.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    counts = materialize(
        labelled.mapInArrow(
            lambda batches: _count_n_grams(shape, batches),
            "lang string, n_gram bigint, n double",
        )
        .groupBy("lang", "n_gram")
        .agg(F.sum("n").alias("n")),
        "n-gram-counts",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    lang_totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_totals) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages")

    def build_filter(key: tuple, entries: pa.Table) -> pa.Table:
        cells = np.zeros(shape.cells, bool)
        for indices in shape.cells_of(entries["n_gram"].to_numpy().view(np.uint64)):
            cells[indices] = True
        return pa.table(
            {"lang": [key[0].as_py()], "bits": [np.packbits(cells).tobytes()]}
        )

    max_rate = F.max("rate").over(Window.partitionBy("n_gram"))
    filters = dict(
        counts.join(F.broadcast(totals), "lang")
        .select("lang", "n_gram", (F.col("n") / F.col("total")).alias("rate"))
        .where(F.col("rate") >= min_rate)
        .withColumn("least_rate", min_relative_rate * max_rate)
        .where(F.col("rate") >= F.col("least_rate"))
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    )
    return _build_bit_sliced_filters(
        shape, {row.lang: filters.get(row.lang, b"") for row in lang_totals}
    )


def _build_bit_sliced_filters(
    shape: BloomFilterConfig, filters: dict[str, bytes]
) -> LanguageFilters:
    """Transpose per-language bit arrays into per-cell language bitmasks."""
    masks = np.zeros((shape.cells, len(filters) // 8 + 1), np.uint8)
    fp_rates = np.zeros(len(filters))
    for lang_idx, (name, bits) in enumerate(filters.items()):
        cells = np.unpackbits(np.frombuffer(bits + b"\0", np.uint8), count=shape.cells)
        if cells.all():
            raise ValueError(f"The filter of {name!r} is full; give it more cells")
        masks[:, lang_idx // 8] |= cells << (lang_idx % 8)
        fp_rates[lang_idx] = cells.mean() ** shape.hashes
    return LanguageFilters(shape, tuple(filters), masks, fp_rates)


def _count_n_grams(
    shape: BloomFilterConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple[pa.Scalar, int], pa.RecordBatch] = {}
    n_buffered = 0
    for language, order, n_grams, counts in _iter_n_gram_counts(shape, batches):
        if previous := buffer.pop((language, order), None):
            n_grams = np.concatenate([previous["n_gram"], n_grams])
            counts = np.concatenate([previous["n"], counts])
            n_buffered -= len(previous)
        aggregated = _sum_n_gram_counts(language, n_grams, counts)
        if n_buffered + len(aggregated) > _HELD_COUNTS:
            yield aggregated
        else:
            buffer[language, order] = aggregated
            n_buffered += len(aggregated)
    yield from buffer.values()


def _iter_n_gram_counts(
    shape: BloomFilterConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Scalar, int, np.ndarray, np.ndarray]]:
    """Yield (language, order, n-gram hashes, counts) tuples. The hashes may contain duplicates."""
    for batch, texts in iter_text_batches(batches):
        for language in batch["lang"].unique():
            words = _words(
                TextBuffer(texts.array.filter(pc.equal(batch["lang"], language)))
            )
            word_counts = np.bincount(words.codes)
            for chunk, windows in shape.windows(words):
                counts = windows.uses(word_counts[chunk])
                for order, (is_n_gram, hashes) in zip(
                    sorted(shape.orders), shape.n_grams(windows)
                ):
                    yield language, order, hashes[is_n_gram].view(np.int64), counts[
                        is_n_gram
                    ]


def _sum_n_gram_counts(
    language: pa.Scalar, n_grams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    encoded = pa.array(n_grams).dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), counts).astype(float, copy=False)
    labels = pa.repeat(language, len(sums))
    return pa.record_batch({"lang": labels, "n_gram": encoded.dictionary, "n": sums})


def _words(texts: TextBuffer) -> Tokens:
    return texts.runs(texts.is_kind(LETTER | MARK))
