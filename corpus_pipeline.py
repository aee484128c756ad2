"""The corpus pipeline: from raw documents to a mixed training set, stage by stage.

Every stage takes the documents that its predecessor kept and returns documents again; the
last one adds each document's place in the training order. Stages are stored as Parquet in
the session's shared work folder, so a lost executor only costs the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontaminate, language_id, line_dedup, ngram_join, source_mix
from tidepool.sources.sinks import materialize
from tidepool.sources.tables import read_table


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """``changed`` reduced to the columns of ``docs``, with the new text and its length."""
    return changed.select(*[F.col(text).alias(c) if c == "text" else
                            F.length(text).cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c)
                            for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language can't be determined."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Free texts of lines that a source repeats over more than 1 % of its documents."""
    return _with_text(docs, line_dedup.drop_boilerplate(docs, site="source"), "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % or more of shared five-word runs."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that consist of them for the larger part."""
    found = decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return _with_text(docs, found.where(F.col("n_hit") * 2 <= F.col("n_words")), "clean_text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in the training order."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied one after the other to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs = materialize(docs, "corpus-" + name.replace(" ", "-"))
    return docs
