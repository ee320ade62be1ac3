"""Ready-to-run jobs on text corpora; each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import alignment, chat, contamination, language, licenses, mixing, passages, quality, repetition, runs, similar, toxicity, urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The part a document belongs to when documents are dealt into ``parts`` for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes."""
    return repetition.repetition_report(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(5) == 0
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"), ~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out third of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(3) == 1
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out fifth of the documents."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(5) == 0
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are copies or near copies."""
    return similar.link_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, with a digest of the rest."""
    removed = F.aggregate("cuts", F.lit(0).cast("bigint"), lambda total, cut: total + cut["length"])
    return passages.cut_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("cuts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document. The folder of their files is
    taken from TOKENIZER_DIR if not given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")[0]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in every document, with the one that repeats most, and a digest of the
    text without the repetitions."""
    def column(name: str) -> Column:
        return F.when(F.size("runs") > 0, best[name])

    # the most repetitions first; lengths and periods are compared as fractions
    best = F.aggregate("runs", F.col("runs")[0], lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return runs.find_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), *(column(name).alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * column("length") / column("period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def formatted_replies(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of its trained parts, read from the formatted text."""
    read = chat.read_back(chat.format_replies(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(replies).cast("long").alias("loss_chars"), F.sha2(replies, 256).alias("loss_sha256"), "formatted_chars")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of the sources to their target weights takes of every document."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


#: Hosts with the beginning of a path, and what becomes of their pages.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or else by the look of its URL."""
    return urls.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)
