"""Byte-level BPE encoding and decoding, using DuckDB queries inside each Spark task.

Token ids are packed into a binary value as little-endian unsigned 32-bit integers, the format that
trainers memory-map. `unpack_ids` converts them to an array.

The column expressions here work row by row: duplicate rows give duplicate results, and an empty
table gives none. A null text or list of ids is treated as empty. Texts and words are never
truncated, and special token strings are encoded as ordinary text.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName
from fuelcast.llm.pre_tokens import pre_tokenize
from fuelcast.llm.texts import (
    TextBuffer,
    to_numpy_mask,
    lengths_to_offsets,
    map_texts,
    slice_by_bytes,
)

Ranks = Mapping[bytes, int]

# A task resets its cache of encoded words once it exceeds this many entries or bytes of token ids.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_BYTES = 32 << 20
# One merge per step is quadratic in word length, so longer words are encoded in windows.
WINDOW_BYTES = 64

_ID = np.dtype("<u4")
# Limit the input bytes per query and the ids per group to bound DuckDB's memory usage.
_QUERY_BYTES = 256 << 10
_LONGEST_RUN = 4096

# Each step unnests the unfinished words into (word, position, token, next token) rows, joins them
# to the merge table, and merges the lowest-ranked pair, breaking ties by leftmost position.
MERGE_TO_FIXPOINT_SQL = """
WITH RECURSIVE states(word, tokens, settled) AS (
    SELECT word, tokens, false FROM words
    UNION ALL
    SELECT
        word,
        if(rank IS NULL, tokens, list_concat(tokens[:place - 1], [rank], tokens[place + 2:])),
        rank IS NULL
    FROM states
    LEFT JOIN (
        SELECT word, min(rank) AS rank, min(rank::BIGINT << 32 | place) & 4294967295 AS place
        FROM (
            SELECT
                word,
                generate_subscripts(tokens, 1) AS place,
                unnest(tokens) AS token,
                unnest(tokens[2:]) AS next_token
            FROM states
            WHERE NOT settled
        )
        JOIN merges USING (token, next_token)
        GROUP BY word
    ) USING (word)
    WHERE NOT settled
)
SELECT tokens FROM states WHERE settled ORDER BY word
"""

JOIN_PIECES_SQL = """
SELECT unhex(string_agg(hex_bytes, '' ORDER BY place))
FROM placed_ids
JOIN pieces USING (id)
GROUP BY word
ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, where each line holds a base64 token and its rank (the token id)."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so not every text can be encoded"
        )
    return ranks


def encode(text: ColumnOrName, ranks: Ranks) -> Column:
    """Encode a text column as packed token ids."""
    return _apply_codec(_Codec.encode, text, ranks, "binary")


def decode(token_ids: ColumnOrName, ranks: Ranks) -> Column:
    """Decode packed token ids to bytes. An unknown id fails the query."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(ranks)) as codec:
            for batch in batches:
                yield from (
                    codec.decode(batch[chunk].fill_null(b""))
                    for chunk in slice_by_bytes(batch)
                )

    return F.arrow_udf(decode_batches, "binary")(token_ids)


def encode_and_decode(text: ColumnOrName, ranks: Ranks) -> Column:
    """Round-trip a text in one task, returning its packed `token_ids` and the `decoded` bytes."""

    def round_trip(codec: _Codec, texts: TextBuffer) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    return _apply_codec(
        round_trip, text, ranks, "struct<token_ids: binary, decoded: binary>"
    )


def unpack_ids(token_ids: ColumnOrName) -> Column:
    """Convert packed token ids to an array of integers."""

    def unpack(packed: pa.Array) -> pa.Array:
        ids, offsets = _unpack(packed.fill_null(b""), _ID)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return F.arrow_udf(unpack, "array<int>")(token_ids)


class _Codec:
    """A per-task BPE codec with an in-process DuckDB connection, merge table and word cache."""

    def __init__(self, ranks: Ranks):
        ids = np.fromiter(ranks.values(), np.int32, len(ranks))
        merges = [
            (ranks[piece[:split]], ranks[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ranks and piece[split:] in ranks
        ]
        token, next_token, rank = np.array(merges, np.int32).reshape(-1, 3).T
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._store("merges", token=token, next_token=next_token, rank=rank)
        self._store("pieces", id=ids, hex_bytes=[piece.hex() for piece in ranks])

        self._ids = ids
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._opening_ids = ids[[piece[:1].isspace() for piece in ranks]]
        # Pre-populate the cache so a word equal to a token gets its id, even if no merges produce it.
        self._words = pa.array(list(ranks), pa.binary())
        self._word_ids = _pack(ids.astype(_ID), np.arange(len(ids) + 1))

    def close(self) -> None:
        self._db.close()

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Encode each text as packed ids, reusing cached encodings of previously seen words."""
        words = pre_tokenize(texts)
        ids, offsets = _unpack(self._ids_of(words.vocabulary).take(words.codes), _ID)
        return _pack(ids, offsets[words.bounds])

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed ids to bytes, splitting into words so each distinct word is decoded once."""
        ids, offsets = _unpack(packed, _ID)
        if not np.isin(ids, self._ids).all():
            raise ValueError(f"No token has the id {np.setdiff1d(ids, self._ids)[0]}")
        is_boundary = np.append(np.isin(ids, self._opening_ids), True)
        is_boundary[offsets] = is_boundary[::_LONGEST_RUN] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _pack(ids, boundaries).dictionary_encode()
        data, word_offsets = _unpack(
            self._join_pieces(words.dictionary).take(words.indices)
        )
        return _pack(data, word_offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        if (
            len(self._words) > REMEMBERED_WORDS
            or self._word_ids.nbytes > REMEMBERED_BYTES
        ):
            initial_entries = slice(len(self._ids))
            self._words, self._word_ids = (
                self._words[initial_entries],
                self._word_ids[initial_entries],
            )
        vocabulary = vocabulary.cast(pa.binary())
        cache_hits = pc.index_in(vocabulary, self._words)
        cache_indices = cache_hits.fill_null(0).to_numpy().copy()
        is_long = pc.binary_length(vocabulary).to_numpy() > WINDOW_BYTES
        for mask, merge_fn in (
            (~is_long, self._merge),
            (is_long, self._merge_in_windows),
        ):
            if len(
                cache_misses := np.flatnonzero(
                    mask & to_numpy_mask(cache_hits.is_null())
                )
            ):
                words = vocabulary.take(cache_misses)
                cache_indices[cache_misses] = len(self._words) + np.arange(
                    len(cache_misses)
                )
                self._words = pa.concat_arrays([self._words, words])
                self._word_ids = pa.concat_arrays([self._word_ids, merge_fn(words)])
        return self._word_ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.Array:
        encoded = []
        for chunk in slice_by_bytes(words, _QUERY_BYTES):
            data, offsets = _unpack(words[chunk])
            tokens = pa.ListArray.from_arrays(
                offsets.astype(np.int32), self._byte_ids[data]
            )
            word_indices = np.arange(len(tokens), dtype=np.int32)
            merged = self._query(
                MERGE_TO_FIXPOINT_SQL, "words", word=word_indices, tokens=tokens
            )
            lengths = merged.value_lengths().to_numpy()
            encoded.append(
                _pack(
                    merged.flatten().to_numpy().astype(_ID), lengths_to_offsets(lengths)
                )
            )
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _merge_in_windows(self, words: pa.Array) -> pa.Array:
        pieces = dict(
            zip(self._ids.tolist(), self._words[: len(self._ids)].to_pylist())
        )
        encoded = []
        for chunk in slice_by_bytes(words, _QUERY_BYTES):
            encoded += _WindowMerger(self._merge, pieces).encode(
                words[chunk].to_pylist()
            )
        return pa.array(encoded, pa.binary())

    def _join_pieces(self, words: pa.Array) -> pa.Array:
        decoded = []
        for chunk in slice_by_bytes(words, _QUERY_BYTES):
            ids, offsets = _unpack(words[chunk], _ID)
            word_indices = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            columns = {
                "word": word_indices,
                "place": np.arange(len(ids)),
                "id": ids.astype(np.int32),
            }
            decoded.append(
                self._query(JOIN_PIECES_SQL, "placed_ids", **columns).cast(pa.binary())
            )
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    def _store(self, table: str, **columns) -> None:
        self._db.register("incoming", pa.table(columns))
        self._db.execute(f"CREATE TABLE {table} AS FROM incoming")

    def _query(self, sql: str, table: str, **columns) -> pa.Array:
        self._db.register(table, pa.table(columns))
        return self._db.sql(sql).to_arrow_table().column(0).combine_chunks()


class _WindowMerger:
    """Encodes long words exactly by combining the encodings of short windows.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (Berglund
    and van der Merwe, 2023). Each window is therefore encoded together with the last few preceding
    tokens, and the result is correct once the first overlapping token is unchanged.
    """

    _OVERLAP = 4

    def __init__(
        self, merge_fn: Callable[[pa.Array], pa.Array], pieces: Mapping[int, bytes]
    ):
        self._merge = merge_fn
        self._pieces = pieces
        self._known: dict[bytes, bytes] = {}

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as packed token ids."""
        word_windows = [
            [
                word[start : start + WINDOW_BYTES]
                for start in range(0, len(word), WINDOW_BYTES)
            ]
            for word in words
        ]
        # A window's last tokens rarely depend on its prefix, so two bulk queries cover most lookups.
        self._prepare(window for windows in word_windows for window in windows)
        self._prepare(
            self._spell(self._ids(left)[-self._OVERLAP :]) + right
            for windows in word_windows
            for left, right in pairwise(windows)
        )
        return [
            np.array(self._stitch(windows), _ID).tobytes() for windows in word_windows
        ]

    def _stitch(self, windows: list[bytes]) -> list[int]:
        ids: list[int] = []
        for window in windows:
            overlap = self._OVERLAP
            while True:
                reencoded = self._ids(self._spell(ids[-overlap:]) + window)
                if overlap >= len(ids) or reencoded[0] == ids[-overlap]:
                    break
                overlap *= 2
            ids[-overlap:] = reencoded
        return ids

    def _ids(self, window: bytes) -> list[int]:
        self._prepare([window])
        return np.frombuffer(self._known[window], _ID).tolist()

    def _prepare(self, windows: Iterable[bytes]) -> None:
        if uncached := [window for window in set(windows) if window not in self._known]:
            self._known.update(
                zip(uncached, self._merge(pa.array(uncached, pa.binary())).to_pylist())
            )

    def _spell(self, ids: list[int]) -> bytes:
        return b"".join(self._pieces[token_id] for token_id in ids)


def _apply_codec(
    func: Callable[[_Codec, TextBuffer], pa.Array],
    text: ColumnOrName,
    ranks: Ranks,
    data_type: str,
) -> Column:
    def process_batches(batches: Iterator[TextBuffer]) -> Iterator[pa.Array]:
        with closing(_Codec(ranks)) as codec:
            yield from (func(codec, texts) for texts in batches)

    return map_texts(process_batches, text, data_type)


def _pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between each pair of consecutive offsets into a binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat item array and offsets. Inverse of `_pack`."""
    values = values.cast(pa.large_binary())
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(values) + 1, 8 * values.offset
    )
    offsets, remainders = np.divmod(
        byte_offsets - byte_offsets[0], np.dtype(dtype).itemsize
    )
    if remainders.any():
        raise ValueError("Packed ids must be four bytes each")
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
            dtype
        ),
        offsets,
    )
