"""Readers for text corpus tables, and the data cleaning rules shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from probelake.sources.dataset import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# Broadcast lookup tables whose measured size is at or below this threshold.
BROADCAST_BYTES = 32 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's known columns, dropping any others to avoid name collisions."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*(column for column in COLUMNS[name] if column in df.columns))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if it has too few partitions for the available cores."""
    docs_df = read_corpus(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs_df
        if 2 * docs_df.rdd.getNumPartitions() > parallelism
        else docs_df.repartition(parallelism, "doc_id")
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def lot(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(2**40)) / 2**40


def deduplicate_by_id(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per non-null id, for operators whose output references rows by id.

    Rows that share an id are treated as versions of one record, and the one whose values sort
    first is kept. Only the ids are shuffled unless there are duplicates.
    """
    non_null_df = rows.filter(isnotnull(id_column))
    if (
        non_null_df.groupBy(id_column)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return non_null_df
    return (
        non_null_df.groupBy(id_column)
        .agg(F.min(struct("*")).alias("_row"))
        .select("_row.*")
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a materialized lookup table if it is small enough, to avoid shuffling text."""
    (size_bytes,) = lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(lookup_df) if (size_bytes or 0) <= BROADCAST_BYTES else lookup_df


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
