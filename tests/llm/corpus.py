"""Small test corpora. All texts, chat turns and insults here are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from fuelcast.llm.dataset import DOCUMENTS
from tests.builders import Rows, make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "result",
    "original",
    "key",
    "digest",
    "words",
    "size",
    "n_tokens",
    "kept",
    "pre_token",
    "features",
    "fold",
    "toxic",
    "group",
    "node",
    "set",
    "place",
    "turns",
    "trimmed",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "12345 67.89",
    "It's they're we've I'm he'll she'd 'tis ''s 'S don't' 'l",
    "a  b \n c\n\nd\u00a0\u00a0e \u2003f\u0085g\x1ch\u3000",
    "città ÀÉÎ straße İi e\u0301 😀👍🏽 漢字かな Привет ٣٤ \ufeff\x00",
    "before<|endoftext|>after <|endoftext|><|endoftext|> 's <|endoftext|",
    "back\\slash \\1 $1 </s> [INST] # * $ % & | < >",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    """Generate text from random pseudo-words, with about eight sentences per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return (
        "".join(
            "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
            + (".\n" if i % 64 == 0 else ". " if i % 8 == 0 else " ")
            for i in range(1, n_words + 1)
        ).rstrip(". \n")
        + "."
    )


def make_edge_case_rows() -> list[tuple]:
    """Build documents covering edge-case and long texts, null and duplicate ids, and duplicate rows."""
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 60_000)]
    duplicates = [
        (100, generate_text(1, 40)),
        (None, generate_text(2, 40)),
        (None, None),
    ]
    return [*enumerate(texts), *duplicates, *duplicates, (100, generate_text(3, 40))]


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Rows, schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with each of `CONFLICTING_COLUMNS` set to its own name."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return make_df(spark, schema, rows).repartition(3).selectExpr("*", *extra_columns)


def connect_documents_db(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view of the documents in `data_dir`."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{DOCUMENTS.path(str(data_dir))}'"
    )
    return connection


def assert_no_python(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
