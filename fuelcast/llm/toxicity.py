"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features are the densities of abusive terms, their proximity to a second-person pronoun, and the
rates of capitals, punctuation and obfuscated words. Apart from a short list of English insults, the
terms (words and prefixes) are learned from the labels, so the model can be trained on any language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName
from fuelcast.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from fuelcast.llm.sampling import bounded_sample
from fuelcast.llm.texts import (
    CAPITAL,
    DIGIT,
    LETTER,
    MARK,
    PUNCTUATION,
    SYMBOL,
    TextBuffer,
    to_numpy_mask,
    map_texts,
    iter_text_batches,
    sanitize_text,
)
from fuelcast.sources.scratch import materialize

# Common English insults and profanity.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumb",
    "dumbass",
    "fool",
    "fuck",
    "fucking",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "shit",
    "stupid",
    "ugly",
    "worthless",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "yours",
    "yourself",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
    "eres",
)
# Leetspeak characters used to evade filters, and the letters they map to.
_DISGUISES, _LETTERS = b"013457@$", b"oieastas"

THRESHOLD = 0.5
NUM_FOLDS = 5
STEM_LENGTHS = (4, 5, 7)
CONTEXT_WINDOW_WORDS = 5
MAX_TERM_BYTES = 64
# Minimum fraction of a term's occurrences in toxic texts, for each tier of a learned lexicon.
TERM_TOXICITY_THRESHOLDS = (0.45, 0.6, 0.8, 0.95)
# Non-toxic occurrences added to every term, so a rare term does not reach a threshold by chance.
SMOOTHING_PSEUDOCOUNT = 5


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Fixed `insults`, and learned `terms` with the fraction of their occurrences in toxic texts.

    A trailing hyphen marks a term as a prefix of a longer word.
    """

    insults: Sequence[str]
    terms: pa.Array
    toxic_shares: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A toxicity classifier made up of a feature lexicon, boosted trees and their calibration."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is toxic, or 0 if it is null or has no words."""
        return map_texts(lambda buffers: map(self._score, buffers), text, "double")

    def _score(self, texts: TextBuffer) -> pa.Array:
        words = _NormalisedWords(texts)
        scores = self.calibration(self.trees.margin(words.features(self.lexicon)))
        return pa.array(scores * (words.tokens.counts > 0))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 50_000,
    insults: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Fit a model to the `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Training samples at most `max_examples` labelled documents and learns at most `max_terms`
    terms. To avoid label leakage, features come from out-of-fold lexicons and calibration uses
    out-of-fold margins.

    Null ids, texts and labels are skipped. Duplicate labels and texts are merged by majority vote,
    with ties counted as toxic. Other columns are ignored. With no examples, all scores are 0.
    """
    examples = _examples(docs, labels, max_examples)
    *fold_lexicons, lexicon = _learn_lexicons(examples, max_terms, insults)

    def compute_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, fold_batch, words in _split_by_fold(batches):
            features = pa.array(
                list(words.features(fold_lexicons[fold])), pa.list_(pa.float64())
            )
            yield fold_batch.drop_columns("text").append_column("features", features)

    schema = "digest bigint, fold bigint, toxic boolean, features array<double>"
    sample = (
        examples.mapInArrow(compute_out_of_fold_features, schema)
        .toArrow()
        .sort_by("digest")
    )
    num_features = (
        _NormalisedWords(TextBuffer(pa.array([""]))).features(lexicon).shape[1]
    )
    x = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    y = sample["toxic"].to_numpy().astype(float)
    folds = sample["fold"].to_numpy()

    margins = np.zeros(len(y))
    for is_held_out in (folds == fold for fold in range(NUM_FOLDS)):
        margins[is_held_out] = fit_trees(x[~is_held_out], y[~is_held_out]).margin(
            x[is_held_out]
        )
    return ToxicityModel(lexicon, fit_trees(x, y), fit_isotonic(margins, y))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, unchanged and including duplicates."""
    return docs.where(model.score("text") < threshold)


class _NormalisedWords:
    """The words in a batch of texts, lowercased and with leetspeak mapped back to letters."""

    def __init__(self, texts: TextBuffer):
        self._texts = texts
        self.tokens = texts.runs(
            texts.is_kind(LETTER | MARK | DIGIT) | texts.is_any_of(b"@$*")
        )
        self._written = TextBuffer(
            pc.utf8_lower(pc.utf8_trim(self.tokens.vocabulary, "*"))
        )
        normalised = self._written.data.tobytes().translate(
            bytes.maketrans(_DISGUISES, _LETTERS)
        )
        buffers = map(pa.py_buffer, (self._written.offsets, normalised))
        self._plain = pa.LargeStringArray.from_buffers(len(self._written), *buffers)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its prefixes of each length (null where a word is too short)."""
        yield self._plain
        lengths = pc.utf8_length(self._plain)
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self._plain, length, 2**31, "-")
            yield pc.if_else(pc.greater(lengths, length), stems, None)

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return one feature row per text. Order matters: tied splits use the earliest feature."""
        toxic_shares = np.append(lexicon.toxic_shares, 0)
        word_scores, *stem_scores = (
            toxic_shares[pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()]
            for terms in self.terms()
        )
        is_insult = self._is_among(lexicon.insults)
        term_scores = np.max([word_scores, *stem_scores, is_insult], axis=0)
        word_masks = [
            is_insult,
            word_scores >= TERM_TOXICITY_THRESHOLDS[1],
            *(term_scores >= threshold for threshold in TERM_TOXICITY_THRESHOLDS),
        ]
        texts = self._texts
        char_classes = [CAPITAL, PUNCTUATION | SYMBOL]
        char_masks = [
            *map(texts.is_kind, char_classes),
            texts.is_any_of(b"!"),
            texts.is_any_of(b"?"),
        ]
        return np.column_stack(
            [
                *(density for mask in word_masks for density in self._densities(mask)),
                *self._second_person(term_scores >= TERM_TOXICITY_THRESHOLDS[1]),
                *(
                    texts.count(mask) / np.maximum(np.diff(texts.offsets), 1)
                    for mask in char_masks
                ),
                self._densities(self._is_obfuscated())[0],
                np.log1p(self.tokens.counts),
            ]
        )

    @cached_property
    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct (text, word) pairs and their occurrence counts."""
        return self.tokens.frequencies()

    def _densities(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word rates of all matches and of distinct matches beyond the first.

        Multiple distinct matches rarely occur by chance.
        """
        is_match = word_mask[self.frequencies[1]]
        text_ids, _, frequency = (column[is_match] for column in self.frequencies)
        total, distinct = (
            np.bincount(text_ids, w, len(self._texts)) for w in (frequency, None)
        )
        return self._per_word(total), self._per_word(np.maximum(distinct - 1, 0))

    def _second_person(self, is_abusive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word rates of second-person pronouns and of abusive words near them."""
        tokens = self.tokens
        pronoun_pos = np.flatnonzero(
            self._is_among(SECOND_PERSON_PRONOUNS)[tokens.codes]
        )
        abusive_pos = np.flatnonzero(is_abusive[tokens.codes])
        text_ids = tokens.text_of[abusive_pos]
        start = np.maximum(abusive_pos - CONTEXT_WINDOW_WORDS, tokens.bounds[text_ids])
        stop = np.minimum(
            abusive_pos + CONTEXT_WINDOW_WORDS + 1, tokens.bounds[text_ids + 1]
        )
        is_near_pronoun = np.searchsorted(pronoun_pos, start) < np.searchsorted(
            pronoun_pos, stop
        )
        matches = (tokens.text_of[pronoun_pos], text_ids[is_near_pronoun])
        return tuple(
            self._per_word(np.bincount(m, minlength=len(self._texts))) for m in matches
        )

    def _is_obfuscated(self) -> np.ndarray:
        """Flag words with mid-word leetspeak or `*` after a letter, or a letter 4 times in a row."""
        data = self._written.data
        offsets = self._written.offsets
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_inside = ~self._written.edges()[1:-1]
        is_substituted = (
            is_letter[:-1] & self._written.is_any_of(_DISGUISES + b"*")[1:] & is_inside
        )
        is_repeated = is_letter[:-1] & (data[1:] == data[:-1]) & is_inside
        positions = [
            np.flatnonzero(is_substituted[:-1] & is_inside[1:]),
            np.flatnonzero(is_repeated[:-2] & is_repeated[1:-1] & is_repeated[2:]),
        ]
        word_ids = np.searchsorted(offsets, np.concatenate(positions), "right") - 1
        return np.bincount(word_ids, minlength=len(self._written)) > 0

    def _is_among(self, words: Sequence[str]) -> np.ndarray:
        return to_numpy_mask(pc.is_in(self._plain, pa.array(words, pa.large_string())))

    def _per_word(self, counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(self.tokens.counts, 1)


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` distinct labelled texts, with `digest`, `fold` and `toxic`."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    votes = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("toxic").cast("int")).alias("vote")
    )
    sampled_votes = F.broadcast(bounded_sample(votes, F.col("doc_id"), max_examples))
    texts = docs.where(F.col("text").isNotNull()).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    digest = F.xxhash64("text")
    distinct_examples = materialize(
        texts.join(sampled_votes, "doc_id")
        .groupBy("text")
        .agg((F.avg("vote") >= 0.5).alias("toxic"))
        .select(
            digest.alias("digest"),
            F.pmod(digest, F.lit(NUM_FOLDS)).alias("fold"),
            "toxic",
            "text",
        )
        .sortWithinPartitions("fold"),
        "toxicity-examples",
    )
    # One `doc_id` can map to any number of texts, so apply the limit again.
    return bounded_sample(distinct_examples, F.col("digest"), max_examples)


def _learn_lexicons(
    examples: DataFrame, max_terms: int, insults: Sequence[str]
) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, followed by one from all folds."""

    def compute_toxic_share(held_out_fold: int) -> Column:
        toxic_count, total_count = (
            F.sum(F.when(F.col("fold") != held_out_fold, F.col(name)))
            for name in ("toxic", "uses")
        )
        return F.coalesce(
            toxic_count / (total_count + SMOOTHING_PSEUDOCOUNT), F.lit(0.0)
        )

    top_terms = (
        examples.mapInArrow(
            _count_terms, "term string, fold bigint, toxic double, uses double"
        )
        .where(F.octet_length("term") <= MAX_TERM_BYTES)
        .groupBy("term")
        .agg(F.array(*map(compute_toxic_share, range(NUM_FOLDS + 1))).alias("shares"))
        .where(F.array_max("shares") >= TERM_TOXICITY_THRESHOLDS[0])
        .orderBy(F.array_max("shares").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].combine_chunks().cast(pa.large_string())
    shares = (
        top_terms["shares"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return [Lexicon(tuple(insults), terms, column) for column in shares.T]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic counts per batch and fold. A word counts once per text."""
    for fold, fold_batch, words in _split_by_fold(batches):
        is_toxic = to_numpy_mask(fold_batch["toxic"])
        text_ids, word_ids, _ = words.frequencies
        for terms in words.terms():
            encoded = terms.dictionary_encode()
            term_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
            term_text_ids = text_ids[term_ids >= 0]
            term_ids = term_ids[term_ids >= 0]
            yield pa.record_batch(
                {
                    "term": encoded.dictionary.cast(pa.string()),
                    "fold": np.full(len(encoded.dictionary), fold),
                    "toxic": np.bincount(term_ids, is_toxic[term_text_ids]).astype(
                        float
                    ),
                    "uses": np.bincount(term_ids).astype(float),
                }
            )


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, _NormalisedWords]]:
    for batch, _ in iter_text_batches(batches):
        for fold in batch["fold"].unique():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            yield fold.as_py(), fold_batch, _NormalisedWords(
                TextBuffer(fold_batch["text"])
            )
