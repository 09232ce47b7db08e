"""Each operator bound to a folder of tables, with the parameters it runs with in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm import (decontamination, embedding_dedup, language_id, line_dedup, merkle, mixing, nearest, ngram_join,
                           quality, suffix_dedup, token_counts, url_filter, vectors, whitening)
from alertlake.llm.quality import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.train(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-duplicate embeddings of one label at a cosine of 0.93, and keep one of each group."""
    return embedding_dedup.link_vectors(_table(spark, folder, "embeddings"), least=0.93)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occur earlier."""
    found = suffix_dedup.remove_repeats(_table(spark, folder, "documents"), width=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return ngram_join.join_texts(_table(spark, folder, "documents"), words=3, percent=90)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens; the vocabulary is the one in the folder that TOKENIZER_DIR names."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), token_counts.load_vocabulary())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its url's rules, or else by its aliases'."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages.select("page_id", "url"), url_filter.page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark text, in order or not, with that text."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3.0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    network = language_id.train(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many runs of lines each document loses because another one holds them, and what remains."""
    found = line_dedup.dedup_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "removed_chunks", F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 8 leading whitened components of each embedding, whose entries are first made whole numbers: 1024ths from 100000 up.

    ``deviation`` is a vector's squared distance from the mean, times n squared, and null where a long cannot hold it."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.try_add(F.floor(c * 1024), F.lit(100_000)))
    every = _table(spark, folder, "embeddings").where(vectors.is_sound("embedding")).select("vec_id", whole.alias("x"))
    every = vectors.sound_vectors(every, "x")  # without entries beyond a long
    model = whitening.fit(every, "x", components=8)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = whitening.whiten(every, "x", model)
    n, sums = F.lit(model.n).cast("long"), F.lit(model.sums).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit((model.values / model.trace).tolist()).cast("array<double>")
    return (found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(found)).alias("identity_error")))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth embedding."""
    every = _table(spark, folder, "embeddings")
    return nearest.find_neighbours(every, every.where(F.col("vec_id") % 100 == 0), neighbours=10)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """One hash over all documents and the proof of each. As a trial, a seventh of the documents claim one character more than
    they have, and their proofs must not lead to the root."""
    docs = _table(spark, folder, "documents")
    more = F.when(fold(F.col("doc_id"), 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proven = merkle.prove_rows(docs, "doc_id", ["doc_id", "source", "lang", "n_chars", "text"], "lang", {"n_chars": more})
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
