"""Tests for language identification: held-out accuracy, saturated Bloom filters and edge cases."""

import string
from collections import Counter
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from fuelcast.llm import language, queries
from fuelcast.llm.dataset import DOCUMENTS, fold
from fuelcast.llm.language import (
    BloomFilterConfig,
    LanguageFilters,
    train_language_filters,
)
from fuelcast.llm.texts import TextBuffer, extend_hashes
from tests.builders import make_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    make_df_with_conflicting_columns,
)

EXAMPLES_SCHEMA = "lang string, text string"


def collect_predictions(spark, filters, *texts) -> list[tuple]:
    predictions = make_df(spark, DOCS_SCHEMA, enumerate(texts)).withColumn(
        "best", filters.predict("text")
    )
    return [
        row[1:] for row in rows_of(predictions, "doc_id", "best.lang", "best.score")
    ]


def reference_ngram_hashes(text: str | None, orders: tuple[int, ...]) -> np.ndarray:
    words = [
        f" {word.lower()} " for word in regex.findall(r"[\p{L}\p{M}]+", text or "")
    ]
    ngrams = [
        word[i : i + n]
        for word in words
        for n in orders
        for i in range(len(word) - n + 1)
    ]
    initial_hash = np.zeros(1, np.uint64)
    hashes = [
        reduce(extend_hashes, map(ord, ngram), initial_hash)[0]
        for ngram in ngrams
        if ngram != " "
    ]
    return np.array(hashes, np.uint64)


def make_random_filters(config: BloomFilterConfig) -> LanguageFilters:
    masks = np.random.default_rng(0).integers(0, 4, (config.cells, 1), np.uint8)
    return LanguageFilters(config, ("a", "b"), masks, np.zeros(2))


def collect_partition_counts(
    config: BloomFilterConfig, examples: list[tuple]
) -> list[tuple]:
    schema = pa.schema({"lang": pa.string(), "text": pa.string()})
    batches = (
        pa.record_batch([[lang], [text]], schema=schema) for lang, text in examples
    )
    count_batches = language._count_n_grams(config, batches)
    return [tuple(row.values()) for batch in count_batches for row in batch.to_pylist()]


def test_identifies_language_of_held_out_documents(spark, medium_dataset):
    result = queries.document_languages(spark, medium_dataset)
    held_out = result.join(DOCUMENTS.read(spark, medium_dataset), "doc_id").where(
        "held_out"
    )
    pairs = rows_of(held_out, "lang", "lang_pred")
    assert len(pairs) > 250
    assert sum(label == predicted for label, predicted in pairs) >= 0.98 * len(pairs)


def test_held_out_labels_do_not_leak(spark, small_dataset, tmp_path):
    masked_lang = F.when(fold(3) == 1, "xx").otherwise(F.col("lang"))
    docs = DOCUMENTS.read(spark, small_dataset).withColumn("lang", masked_lang)
    docs.repartition(3).write.parquet(DOCUMENTS.path(str(tmp_path)))
    data_dirs = small_dataset, str(tmp_path)
    results = [
        rows_of(queries.document_languages(spark, data_dir)) for data_dir in data_dirs
    ]
    assert results[0] == results[1]


def test_supports_multi_byte_language_masks(spark):
    alphabets = {
        letter: f"{letter}x {letter}y z{letter}"
        for letter in string.ascii_lowercase[:20]
    }
    examples = [
        (name, generate_text(0, 200, syllables))
        for name, syllables in alphabets.items()
    ]
    filters = train_language_filters(make_df(spark, EXAMPLES_SCHEMA, examples))
    texts = [generate_text(1, 10, syllables) for syllables in alphabets.values()]
    assert [lang for lang, _ in collect_predictions(spark, filters, *texts)] == list(
        alphabets
    )


def test_prediction_corrects_for_saturated_filter_false_positives(spark):
    examples = [
        ("large", generate_text(0, 3000)),
        ("small", generate_text(0, 10, "zy xq wj")),
    ]
    filters = train_language_filters(
        make_df(spark, EXAMPLES_SCHEMA, examples), BloomFilterConfig(cells=3000)
    )
    assert filters.false_positive_rates[0] > 0.7
    half_unseen_text = f"{generate_text(1, 300, 'zy xq wj')} {generate_text(1, 300, 'α β γ δ ε ζ η θ')}"
    [(lang, score)] = collect_predictions(spark, filters, half_unseen_text)
    assert lang == "small" and score < filters.false_positive_rates[0]


def test_handles_edge_case_rows_and_ties(spark):
    examples = [
        ("b", "same"),
        ("a", "same"),
        (None, "other"),
        ("c", None),
        ("d", "123"),
    ] * 2
    filters = train_language_filters(
        make_df_with_conflicting_columns(spark, examples, EXAMPLES_SCHEMA)
    )
    assert filters.languages == ("a", "b")
    assert collect_predictions(
        spark, filters, "SAME", "漢字", "12 !\u0301", "", None
    ) == [
        ("a", pytest.approx(1.0)),
        ("a", 0.0),
        *[("und", 0.0)] * 3,
    ]
    scored = make_df_with_conflicting_columns(spark, make_edge_case_rows()).select(
        filters.predict("text")["score"]
    )
    assert [0 <= score <= 1 for (score,) in rows_of(scored)] == [True] * len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize(
    "orders", [(1, 2, 3, 4, 5), (1,), (2,), (7, 3), (4, 2, 2), (40,)]
)
@pytest.mark.parametrize("limit", [7, 10**6])
def test_ngram_counts_and_scores_match_reference(monkeypatch, orders, limit):
    for name in ("_WORD_BYTES", "_HELD_COUNTS", "_HASHED_AT_ONCE"):
        monkeypatch.setattr(language, name, limit)
    # The garbled texts are synthetic test data.
    edge_cases = [
        None,
        "",
        "12 !",
        "a",
        "a\0b\0\0",
        "Éa e\u0301\u0301 漢字😀𐐀",
        "ab" * 30,
        "Ab aB",
    ]
    texts = [*edge_cases, generate_text(0, 40), *edge_cases]
    config = BloomFilterConfig(orders, cells=1009, hashes=2)
    examples = [("ab"[i % 2], text) for i, text in enumerate(texts)]
    counts = Counter()
    for lang, ngram, n in collect_partition_counts(config, examples):
        counts[lang, ngram % 2**64] += n
    assert counts == Counter(
        (lang, ngram)
        for lang, text in examples
        for ngram in reference_ngram_hashes(text, orders).tolist()
    )

    filters = make_random_filters(config)
    for text, prediction in zip(
        texts, filters._predict(TextBuffer(pa.array(texts))).to_pylist()
    ):
        masks = filters._containing(reference_ngram_hashes(text, orders))
        hits = max(np.count_nonzero(masks & bit) for bit in (1, 2))
        assert prediction["score"] == hits / max(len(masks), 1)


def test_deduplicates_ngram_lookups_across_words(monkeypatch):
    lookup_sizes = []
    original_lookup = LanguageFilters._containing

    def lookup_spy(filters, ngrams):
        lookup_sizes.append(len(ngrams))
        return original_lookup(filters, ngrams)

    monkeypatch.setattr(LanguageFilters, "_containing", lookup_spy)
    words = ["".join(letters) for letters in product("ab", repeat=10)]
    make_random_filters(BloomFilterConfig())._predict(
        TextBuffer(pa.array([" ".join(words)]))
    )
    assert 0 < sum(lookup_sizes) < len(words)


def test_aggregates_ngram_counts_within_partition():
    single_counts = collect_partition_counts(
        BloomFilterConfig(), [("a", generate_text(0, 40))]
    )
    tripled_counts = collect_partition_counts(
        BloomFilterConfig(), [("a", generate_text(0, 40))] * 3
    )
    assert sorted(tripled_counts) == sorted(
        (lang, ngram, 3 * n) for lang, ngram, n in single_counts
    )


def test_handles_empty_inputs(spark):
    filters = train_language_filters(make_df(spark, EXAMPLES_SCHEMA, []))
    assert collect_predictions(spark, filters, "text") == [("und", 0.0)]
    assert not collect_predictions(spark, filters)
