"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np

from fuelcast.llm.texts import (
    DIGIT,
    LETTER,
    SPACE,
    TextBuffer,
    Tokens,
    is_continuation_byte,
)

# The pre-tokenization regex of GPT-2-style tokenizers, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def pre_tokenize(texts: TextBuffer, special_tokens: Sequence[str] = ()) -> Tokens:
    """Split texts into `SPLIT_PATTERN` matches using vectorized character class checks.

    Each occurrence of a special token becomes a single pre-token, and the segments on either side
    are split independently.
    """
    special_spans = list(_find_occurrences(texts, special_tokens))
    is_boundary = texts.edges()
    is_boundary[np.array(special_spans, int).ravel()] = True

    char_classes = texts.kinds & (LETTER | DIGIT | SPACE)
    split_mask = is_boundary.copy()
    split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
    _split_trailing_spaces(texts.data, char_classes == SPACE, is_boundary, split_mask)
    _split_contractions(texts.data, is_boundary, split_mask)
    for start, end in special_spans:
        split_mask[start + 1 : end] = False
    offsets = np.flatnonzero(split_mask)
    return Tokens(texts, offsets[:-1], offsets[1:], texts.data)


def _split_trailing_spaces(
    data: np.ndarray,
    is_space: np.ndarray,
    is_boundary: np.ndarray,
    split_mask: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; a plain space attaches to the word."""
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    split_mask[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := is_continuation_byte(data[last_spaces])).any():
        last_spaces -= is_continuation
    split_mask[last_spaces] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, split_mask: np.ndarray
) -> None:
    """Make each contraction suffix its own pre-token, provided its apostrophe starts a pre-token."""
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True


def _find_occurrences(
    texts: TextBuffer, strings: Sequence[str]
) -> Iterator[tuple[int, int]]:
    if not strings:
        return
    longest_first = sorted(
        (string.encode() for string in strings), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
        yield from (match.span() for match in pattern.finditer(texts.data, start, end))
