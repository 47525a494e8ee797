"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted and web text.

Web text is a mixture of positives (high quality) and negatives. Given the class prior, the risk on
negatives can be estimated as the loss on web text minus the prior times the loss on trusted texts.
That estimate is constrained to be non-negative to prevent overfitting (Kiryo et al., 2017).

The trusted texts must be a representative sample of the positives. If they cover only a narrow
domain, the prior is underestimated and should be passed explicitly.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName
from fuelcast.llm.boosting import sigmoid
from fuelcast.llm.sampling import bounded_sample
from fuelcast.llm.texts import (
    CAPITAL,
    DIGIT,
    LETTER,
    MARK,
    SPACE,
    TextBuffer,
    map_texts,
)

FEATURES = (
    "log_words",
    "word_length",
    "short_word_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
    "ornament_share",
    "separator_share",
    "word_variety",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
    "unfinished_line_share",
)
_SCORE_BINS = 1000


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression on each feature's deviation above and below the trusted-text median."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: ColumnOrName) -> Column:
        """Return the probability of high quality, given the output of `extract_quality_features`."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (self.design(_to_feature_matrix(batch)) * self.weights).sum(axis=1)
                )
            )

        return F.arrow_udf(score_batch, "double")(features)

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept, then positive and negative arcsinh deviations."""
        deviations = np.arcsinh((features - self.centre) / self.spread)
        return np.column_stack(
            [np.ones(len(features)), deviations.clip(0), (-deviations).clip(0)]
        )


def extract_quality_features(text: ColumnOrName) -> Column:
    """Compute the `FEATURES` array over the full text. Null or empty text yields all zeros."""
    return map_texts(
        lambda batches: map(_compute_features, batches), text, "array<float>"
    )


def train_quality_model(
    trusted_df: DataFrame,
    web_df: DataFrame,
    prior: float | None = None,
    max_examples: int = 50_000,
) -> QualityModel:
    """Fit a model on the `features` column of trusted and unlabelled texts.

    Weights are fitted on a sample of at most `max_examples` rows from each input. If `prior` is
    not given, it is estimated from all rows. Rows are deduplicated by features so that duplicates
    cannot skew the class balance. Null features and other columns are ignored. If either input is
    empty, every text scores 0.5.
    """
    feature_dfs = [
        df.select("features").dropna().distinct() for df in (trusted_df, web_df)
    ]
    positive, unlabelled = (_sample_features(df, max_examples) for df in feature_dfs)
    n_features = len(FEATURES)
    model = QualityModel(
        np.zeros(n_features), np.ones(n_features), np.zeros(2 * n_features + 1), 0.5
    )
    if not len(positive) or not len(unlabelled):
        return model

    p05, median, p95 = np.quantile(positive, [0.05, 0.5, 0.95], axis=0)
    model = replace(model, centre=median, spread=p95 - p05 + 0.02)
    positive = model.design(positive)
    unlabelled = model.design(unlabelled)
    if prior is None:
        ranker = replace(
            model, weights=minimise_pu_risk(positive, unlabelled, prior=0.5)
        )
        prior = estimate_prior(*(_score_histogram(df, ranker) for df in feature_dfs))
    return replace(
        model, weights=minimise_pu_risk(positive, unlabelled, prior), prior=prior
    )


def minimise_pu_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 400,
    l2_penalty: float = 1e-3,
) -> np.ndarray:
    """Fit logistic weights by minimising non-negative PU risk with Adam. Column 0 is the intercept.

    Whenever the estimated risk on negatives is below zero, take a gradient ascent step on it instead.
    """
    weights, moment1, moment2 = np.zeros((3, positive.shape[1]))
    for step in range(1, steps + 1):
        positive_logits, unlabelled_logits = positive @ weights, unlabelled @ weights
        correction_grad = prior * sigmoid(positive_logits) @ positive / len(positive)
        negative_risk_grad = (
            sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled) - correction_grad
        )
        losses = [
            np.logaddexp(0, logits).mean()
            for logits in (unlabelled_logits, positive_logits)
        ]
        if losses[0] - prior * losses[1] >= 0:
            grad = correction_grad - prior * positive.mean(axis=0) + negative_risk_grad
        else:
            grad = -negative_risk_grad
        grad[1:] += l2_penalty * weights[1:]
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - 0.1 * (1 - step / (steps + 1)) * direction
    return weights


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled rows from score histograms (Garg et al., 2021).

    Above a threshold that no negative reaches, the unlabelled tail mass equals the prior times the
    positive tail mass. Uses the threshold with the lowest upper confidence bound on that ratio.
    """
    counts = np.array([positive_hist, unlabelled_hist], float)
    sample_sizes = counts.sum(axis=1)
    positive_tail, unlabelled_tail = (
        counts[:, ::-1].cumsum(axis=1) / sample_sizes[:, None]
    )
    has_positives = positive_tail > 0
    margin = np.sqrt(np.log(40) / (2 * sample_sizes)).sum()
    ratios = unlabelled_tail[has_positives] / positive_tail[has_positives]
    best_idx = np.argmin(ratios + margin / positive_tail[has_positives])
    return float(ratios[best_idx].clip(0.01, 0.99))


def _sample_features(df: DataFrame, max_rows: int) -> np.ndarray:
    sample = bounded_sample(df, F.col("features"), max_rows).toArrow()
    return np.unique(_to_feature_matrix(sample["features"].combine_chunks()), axis=0)


def _score_histogram(df: DataFrame, model: QualityModel) -> np.ndarray:
    bins = df.select(F.floor(model.score("features") * _SCORE_BINS).alias("bin"))
    counts = np.zeros(_SCORE_BINS + 1)
    for index, count in bins.groupBy("bin").count().collect():
        counts[index] = count
    return counts


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, len(FEATURES))


def _compute_features(texts: TextBuffer) -> pa.ListArray:
    is_non_space = ~texts.is_kind(SPACE)
    words = texts.runs(is_non_space)
    lines = texts.runs(~texts.is_any_of(b"\r\n"))
    n_chars = texts.count(is_non_space)

    def per_char(mask: np.ndarray) -> np.ndarray:
        return texts.count(mask) / np.maximum(n_chars, 1)

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(words.counts, 1)

    def per_line(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(lines.counts, 1)

    def count_by_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    text_ids, word_ids, term_freqs = words.frequencies()
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_ids, term_freqs - 1)

    starts = np.flatnonzero(words.text_of[1:] == words.text_of[:-1])
    bigram_text_ids = words.text_of[starts]
    first = words.codes[starts]
    second = words.codes[starts + 1]
    first_term_idx = np.searchsorted(
        text_ids << 32 | word_ids, bigram_text_ids << 32 | first
    )
    bigrams = np.sort(first_term_idx << 32 | second)
    repeated_bigrams = bigrams[1:][bigrams[1:] == bigrams[:-1]]

    ends_with_alnum = texts.is_kind(LETTER | DIGIT)[lines.ends - 1]
    columns = {
        "log_words": np.log1p(words.counts),
        "word_length": per_word(n_chars),
        "short_word_share": per_word(words.total(words.ends - words.starts <= 3)),
        "letter_share": (n_chars > 0) - per_char(~texts.is_kind(LETTER | MARK | SPACE)),
        "capital_share": per_char(texts.is_kind(CAPITAL)),
        "digit_share": per_char(texts.is_kind(DIGIT)),
        "stop_share": per_char(texts.is_any_of(b".,;:")),
        "exclamation_share": per_char(texts.is_any_of(b"!?")),
        "ornament_share": per_char(texts.is_any_of(b"#*$%&@^~=_+{}")),
        "separator_share": per_char(texts.is_any_of(b"|<>/\\")),
        "word_variety": np.log1p(count_by_text(text_ids))
        / np.log1p(np.maximum(words.counts, 1)),
        "top_word_share": per_word(max_repeats),
        "stutter_share": per_word(count_by_text(bigram_text_ids[first == second])),
        "repeated_pair_share": per_word(
            count_by_text(text_ids[repeated_bigrams >> 32])
        ),
        "repeated_line_share": per_line(
            lines.counts - count_by_text(lines.frequencies()[0])
        ),
        "unfinished_line_share": per_line(lines.total(ends_with_alnum)),
    }
    values = np.column_stack([columns[name] for name in FEATURES]).astype(np.float32)
    offsets = np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())
