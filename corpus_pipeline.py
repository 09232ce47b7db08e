"""Prepare a training corpus: five stages over the table ``documents``.

Documents without a language go; runs of lines that others hold go; one document of each group of near
copies stays; documents that hold benchmark texts go; and the rest is mixed to target weights by
source. Each stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlake.llm import decontamination, language_id, line_dedup, mixing, ngram_join
from alertlake.operators.saved import saved
from alertlake.session import work_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in a known language; those without any letter go. Where no document
    names its language, all with a letter stay."""
    network = language_id.train(docs)
    if network is None:
        return docs.where(F.col("text").rlike(language_id.LETTER))
    found = language_id.identify_language(docs, network)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later copies of runs of lines; a document with nothing left goes."""
    found = line_dedup.dedup_lines(docs).where(F.col("text") != "")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of lowest doc_id of each group that shares four fifths of its five-word shingles."""
    copies = ngram_join.join_texts(docs, words=5, percent=80).where(F.col("component_id") != F.col("doc_id"))
    # Once written, the copies have a known size: Spark broadcasts their ids while they are few, and moves no text.
    return docs.join(saved(copies.select("doc_id"), "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a text of the table ``benchmark``."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the mix takes them: each row as often as it is to be trained on.

    Rows are told apart by all that they hold, so those without a doc_id, or that share one, are mixed like any others."""
    rows = docs.select(F.xxhash64(*docs.columns).alias("row"), F.struct("*").alias("doc"))
    mixed = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source"))
    taken = mixed.groupBy("doc_id").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0").withColumnRenamed("doc_id", "row")
    # Equal rows share their copies out. The join has put them side by side already.
    number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    share = F.expr("copies div rows").cast("int") + (number <= F.col("copies") % F.col("rows")).cast("int")
    return rows.join(taken, "row").select("doc", F.array_repeat(F.lit(0), share).alias("times")).select("doc", F.explode("times")).select("doc.*")


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing to target weights", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. What each stage keeps is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
