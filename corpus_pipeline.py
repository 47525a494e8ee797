"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the corpus directory. Every stage except the last returns rows of `docs` and preserves its
columns, regardless of their names. Empty input produces empty output, and texts are never
truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.dataset import BENCHMARK, DOCUMENTS, training_labels
from fuelcast.llm.decontamination import drop_contaminated
from fuelcast.llm.jaccard_join import drop_near_duplicates
from fuelcast.llm.quality_rules import clean_documents
from fuelcast.llm.queries import encode_documents
from fuelcast.llm.texts import use_small_batches
from fuelcast.llm.toxicity import drop_toxic, train_toxicity_model
from fuelcast.session import build_session
from fuelcast.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled rows and drop the rows it flags.

    Null and empty texts are kept. If no row is labelled, nothing is dropped. Duplicate rows and
    rows with a null id get no special handling.
    """
    use_small_batches(spark)
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, drop rows that fail the quality rules, and recompute `n_chars`.

    Null and empty texts are dropped. Duplicate rows and rows with a null id get no special
    handling.
    """
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates.

    Null ids sort last. Null and empty texts are never treated as duplicates.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item.

    Null and empty texts are kept. Duplicate rows and rows with a null id get no special handling.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    use_small_batches(spark)
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
