"""The corpus operators applied to a folder of tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import collocations, decontaminate, exact_dedup, hidden_markov, html_extract, labelled_pages, \
    language_id, line_dedup, ngram_join
from tidepool.llm import personal_data as personal_data_scan
from tidepool.llm import secret_scan, source_mix
from tidepool.sources.tables import read_table


def _part(key: str, parts: int):
    """A stable part number of a document, used to hold rows out of training."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def site_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that more than 1 % of their source's documents share."""
    return line_dedup.drop_boilerplate(read_table(spark, base_dir, "documents"), site="source")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their place in a training order that flattens source sizes to their square root."""
    return source_mix.mix_sources(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three of four documents; ``held_out`` marks the fourth."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _part("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words of every document lie in ten consecutive words of a benchmark item, and of which items."""
    found = decontaminate.decontaminate(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                                        read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "clean_text")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the document that stays among those of identical text."""
    return exact_dedup.dedup_exact(spark, f"{base_dir.rstrip('/')}/documents.parquet")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: links are 85 % of shared four-word runs or more."""
    found = ngram_join.near_duplicate_groups(read_table(spark, base_dir, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learned from nine of ten documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = _part("doc_id", 10) == 0
    found = hidden_markov.train_and_score(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _listed(spans):
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document: pattern matches, and strings that look random to the Markov models."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs))).drop("text")
    matched = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *[_count("secrets", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_listed(matched), 256).alias("base_sha256"), _listed("secrets").alias("spans"),
                        _count("secrets", secret_scan.RANDOM).alias("n_random"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data in every document, and the words next to it that give it away."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal_data_scan.find_personal_data(docs)
    return found.select("doc_id", *[_count("entities", k).alias(f"n_{k}") for k in personal_data_scan.KINDS],
                        F.sha2(_listed("entities"), 256).alias("base_sha256"),
                        _listed(F.concat("entities", "terms")).alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    labelled = spark.createDataFrame([(p,) for p in labelled_pages.labelled_pages()], "html string")
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_extract.extract(pages, html_extract.train(labelled))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language among phrases of two to five words."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))
