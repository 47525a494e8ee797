"""Line-level text cleaning: remove non-prose lines, then filter documents by quality rules.

All rules are per-row Spark SQL expressions, so they need no shuffle and no Python UDFs. The cost
is at most O(n log n) in the text length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName
from fuelcast.llm.expressions import one_based_range, let, evaluate_once, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Terminal punctuation in common scripts, optionally followed by closing quotes or brackets.
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|\z)|[。！？]"""
# Decorative or emphasis characters that indicate noise when frequent.
_DECORATIVE_CHAR_PATTERN = r"[!?#*$%&@^~=_+{}\\]"
# Separators between menu or breadcrumb entries.
_SEPARATOR_PATTERN = r"[|>›•·]"

# Lowercase site navigation labels, matched against the whole line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "click here",
    "share",
    "share this",
    "skip to content",
    "skip to main content",
    "contact us",
    "about us",
)
# Lowercase phrases that identify legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "licensed under",
    "released under the",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "©",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line fails `navigation` if it is a menu entry, or has two or more separators with at most
    `menu_entry_words` words per separator. It fails `boilerplate` if it has at most `notice_words`
    words and contains a boilerplate phrase. It fails `punctuation` if it contains no sentence
    ending, or has more than two decorative characters and more than `max_ornaments_per_word` of
    them per word.

    A document fails the base check if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are covered by repeated n-grams of `repeat_window` words. It is
    also rejected if failed lines account for more than `max_lost_percent` of its line characters.
    """

    menu_entry_words: int = 5
    notice_words: int = 30
    max_ornaments_per_word: float = 0.5
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct with the text's quality metrics, its `clean_text` and the `kept` flag.

        Metrics describe the text before cleaning. Blank lines are preserved, so a text with no
        failed lines is unchanged. A null text is treated as empty: its metrics are 0 and it is
        rejected. A document exactly at a threshold passes.
        """

        def build_result(word_metrics: Column, lines: Column) -> Column:
            base_failed = (word_metrics["n_words"] < self.min_words) | (
                100 * word_metrics["n_repeat_words"]
                > self.max_repeat_percent * word_metrics["n_words"]
            )
            exceeds_max_loss = (
                100 * lines["lost_chars"] > self.max_lost_percent * lines["line_chars"]
            )
            return F.struct(
                *(word_metrics[name].alias(name) for name in _WORD_METRICS),
                base_failed.alias("base_failed"),
                (~base_failed & ~exceeds_max_loss).alias("kept"),
                *(lines[name].alias(name) for name in _LINE_METRICS),
            )

        full_text = F.coalesce(text, F.lit(""))
        word_metrics = let(
            F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0), self._measure_words
        )
        line_metrics = let(
            F.transform(F.split(full_text, "\n"), self._judge_line),
            _compute_line_metrics,
        )
        return let(
            word_metrics,
            lambda words: let(line_metrics, lambda lines: build_result(words, lines)),
        )

    def _measure_words(self, words: Column) -> Column:
        joined = F.array_join(words, "")
        metrics = [
            F.size(words),
            F.length(joined),
            F.regexp_count(joined, F.lit(SYMBOL_PATTERN)),
            _count_repeated_n_gram_words(words, self.repeat_window),
        ]
        return F.struct(
            *(m.cast("bigint").alias(n) for n, m in zip(_WORD_METRICS, metrics))
        )

    def _judge_line(self, line: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.regexp_count(line, F.lit(pattern))

        def classify(n_words: Column) -> Column:
            normalized = F.lower(F.btrim(line, F.lit(" \t\r.!…")))
            is_menu_entry = (n_words <= self.menu_entry_words) & normalized.isin(
                *self.navigation_lines
            )
            is_menu = count_matches(_SEPARATOR_PATTERN) >= F.greatest(
                F.lit(2), n_words / self.menu_entry_words
            )
            is_boilerplate = (n_words <= self.notice_words) & let(
                F.lower(line), self._has_notice_phrase
            )
            max_decorative_chars = F.greatest(
                F.lit(2), n_words * self.max_ornaments_per_word
            )
            is_noisy = count_matches(_DECORATIVE_CHAR_PATTERN) > max_decorative_chars
            failure = (
                F.when(is_menu_entry | is_menu, "navigation")
                .when(is_boilerplate, "boilerplate")
                .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
            )
            return F.struct(
                line.alias("text"),
                (n_words > 0).alias("has_word"),
                F.when(n_words > 0, failure).alias("failure"),
            )

        return let(count_matches(WORD_PATTERN), classify)

    def _has_notice_phrase(self, line: Column) -> Column:
        phrases = F.lit(list(self.boilerplate_phrases)).cast("array<string>")
        return F.exists(phrases, lambda phrase: line.contains(phrase))


DEFAULT_RULES = QualityRules()

_LINE_RULES = ("navigation", "boilerplate", "punctuation")
_WORD_METRICS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")
_LINE_METRICS = (
    "n_dup_lines",
    *(f"n_{rule}_lines" for rule in _LINE_RULES),
    "line_chars",
    "lost_chars",
    "clean_text",
)


def clean_documents(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the documents that pass the rules, with failed lines removed from `text`.

    All other columns pass through, regardless of name. Duplicate rows are evaluated independently,
    and empty input produces empty output.
    """
    assessed = docs.select(
        F.struct("*").alias("row"), evaluate_once(rules.assess("text")).alias("result")
    )
    cleaned = F.col("row").withField("text", F.col("result.clean_text"))
    return assessed.where("result.kept").select(cleaned.alias("row")).select("row.*")


def _compute_line_metrics(lines: Column) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return total(F.transform(selected_lines["text"], lambda text: F.length(text)))

    def count_failing(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failure"] == rule)).cast(
            "bigint"
        )

    non_blank_lines = F.filter(lines, lambda line: line["has_word"])
    metrics = [
        (
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines["text"]))
        ).cast("bigint"),
        *map(count_failing, _LINE_RULES),
        count_chars(non_blank_lines),
        count_chars(F.filter(lines, lambda line: line["failure"].isNotNull())),
        F.array_join(
            F.filter(lines, lambda line: line["failure"].isNull())["text"], "\n"
        ),
    ]
    return F.struct(
        *(metric.alias(name) for name, metric in zip(_LINE_METRICS, metrics))
    )


def _count_repeated_n_gram_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of `width` words that occur more than once."""

    def sort_with_positions(n_grams: Column) -> Column:
        return F.sort_array(
            F.transform(
                n_grams, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
            )
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(n_gram: Column, i: Column) -> Column:
            return n_gram["text"].isin(
                F.get(ordered, i - 1)["text"], F.get(ordered, i + 1)["text"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(width))

        return total(F.transform(starts, non_overlapping_length))

    def count_repeated_words(n_grams: Column) -> Column:
        count = let(
            let(sort_with_positions(n_grams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(n_grams)) < F.size(n_grams), count
        ).otherwise(0)

    starts = one_based_range(F.size(words) - width + 1)
    n_grams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )
    return let(n_grams, count_repeated_words)
