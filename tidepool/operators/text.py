"""Text and file jobs: word counts, per-key export and file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sources.sinks import hadoop_list_files, spread_by_key

# Characters with the Unicode White_Space property.
WHITESPACE = ("\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
              "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each word, words being maximal runs of non-whitespace characters.

    Words keep case, punctuation and accents. Each task counts its own words before the
    shuffle, so a very common word is pre-summed per task.
    """
    words = docs.select(F.explode(F.split(F.col(text), f"[{WHITESPACE}]+")).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count("*").alias("occurrences"))


FOLDER = "export_key"


def export_by_key(df: DataFrame, key: str, path: str, compression: str | None = "gzip",
                  fmt: str = "parquet") -> None:
    """Write one output folder per value of ``key``, compressed, to a new ``path``.

    The folder column ``export_key`` holds the URL-encoded value after a ``v``, and ``none``
    for null, so an empty value and null stay apart; ``key`` itself stays in the files. Each
    value is spread over tasks in proportion to its size, so one frequent value is
    written by many tasks rather than one, and no folder receives another value's rows.
    """
    value = F.col(key).cast("string")
    named = df.withColumn(FOLDER, F.when(value.isNull(), "none").otherwise(F.concat(F.lit("v"), F.url_encode(value))))
    w = spread_by_key(named, FOLDER).write.mode("errorifexists").partitionBy(FOLDER)
    if compression:
        w = w.option("compression", compression)
    w.format(fmt).save(path)


def compact_files(df: DataFrame, dst: str, n_files: int) -> None:
    """Rewrite ``df`` into exactly ``n_files`` files at ``dst`` (round-robin, balanced).

    A table with fewer rows than files is completed with empty files.
    """
    spark = df.sparkSession
    (df.repartition(n_files).write.mode("errorifexists")
     .option("maxRecordsPerFile", 0).parquet(dst))
    for _ in range(n_files - len(hadoop_list_files(spark, dst, ".parquet"))):
        spark.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(dst)
