"""Document and file jobs over ``documents`` and ``browse_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import text as T
from tidepool.plans._common import output_dir, table
from tidepool.sources.sinks import hadoop_list_files


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated word over all document texts."""
    return T.word_count(table(spark, base_dir, "documents"))


def export_by_key(spark: SparkSession, base_dir: str, key: str = "lang", compression: str = "gzip",
                  dest: str | None = None) -> DataFrame:
    """Documents written to one gzip-compressed folder per language; returns them read back."""
    docs = table(spark, base_dir, "documents")
    path = dest or output_dir(spark, "documents_by_lang")
    T.export_by_key(docs, key, path, compression)
    return spark.read.schema(docs.schema).parquet(path).select(*docs.columns)


def compact_files(spark: SparkSession, base_dir: str, n_files: int = 4, dest: str | None = None) -> DataFrame:
    """The click table rewritten into exactly ``n_files`` files at a new location."""
    clicks = table(spark, base_dir, "browse_log")
    path = dest or output_dir(spark, "browse_log_compacted")
    T.compact_files(clicks, path, n_files)
    written = hadoop_list_files(spark, path, ".parquet")
    if len(written) != n_files:
        raise RuntimeError(f"expected {n_files} files at {path}, found {len(written)}")
    return spark.read.schema(clicks.schema).parquet(path)
