"""Reading and lineage helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsmith.config import checkpoint_root
from dealsmith.tables import read_table

# Documents per Arrow batch: texts of a few kB each keep a batch at a few MB.
ARROW_ROWS = 500


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the corpus, with settings for long texts."""
    table = read_table(spark, base_dir, name)
    tune_corpus(spark)
    return table


def tune_corpus(spark: SparkSession) -> None:
    """Settings for long texts.

    Python gets at most ``ARROW_ROWS`` rows at a time, since one row can hold a whole book, and a
    step's shuffle files go when it is done, not when the driver next collects its garbage.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, from where lost tasks read them again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
