"""Full-text search for stations over served documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.documents import LINE_ORDER

# Fields that the serving index exposes for full-text search.
SEARCH_FIELDS = ["manager", "station_name", "address"]

_WORD_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """Split text into lowercase tokens of letters, marks and digits, preserving accents."""
    # Replace punctuation first, because the lowercase form of Greek sigma depends on what follows.
    normalized = F.lower(F.regexp_replace(text, _WORD_DELIMITER_PATTERN, " "))
    return F.array_remove(F.split(normalized, " "), "")


def search_documents(documents: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return one row per document and matching query (`search_text`).

    A query matches if each of its tokens appears in at least one search field. All queries share
    one scan, with no shuffle. Queries are deduplicated, and one without tokens matches every
    document.
    """

    def match_query(query: str) -> Column:
        missing_tokens = F.array_except(words(F.lit(query)), "words")
        return F.when(F.size(missing_tokens) == 0, F.lit(query))

    matched_queries = F.array(*map(match_query, dict.fromkeys(queries))).cast(
        "array<string>"
    )
    return (
        documents.withColumn("words", words(F.concat_ws(" ", *SEARCH_FIELDS)))
        .select(F.explode(matched_queries).alias("search_text"), *documents.columns)
        .where(F.col("search_text").isNotNull())
    )


def search_stations(documents: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return the match count (`documents`) and latest match's details per query and station."""
    sort_key = F.struct(
        "scored_at", *[name for name in LINE_ORDER if name in documents.columns]
    )
    details = F.struct(*SEARCH_FIELDS, "municipality", "scored_at")
    return (
        search_documents(documents, queries)
        .groupBy("search_text", "station_id")
        .agg(F.count("*").alias("documents"), F.max_by(details, sort_key).alias("last"))
        .select("search_text", "station_id", "documents", "last.*")
    )
