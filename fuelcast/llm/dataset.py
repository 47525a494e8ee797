"""Table definitions for a corpus directory, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.sources.dataset import DatasetTable

DOCUMENTS = DatasetTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = DatasetTable("labels", "doc_id bigint, quality bigint, toxic bigint")
BENCHMARK = DatasetTable("benchmark", "item_id bigint, text string")
CONVERSATIONS = DatasetTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

TABLES = (DOCUMENTS, LABELS, BENCHMARK, CONVERSATIONS)


def fold(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` cast to a string. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from classifier training."""
    return fold(5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the holdout set."""
    return LABELS.read(spark, data_dir).where(~is_held_out())
