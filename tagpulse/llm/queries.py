"""Corpus jobs: each takes a Spark session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import bpe, language, line_templates, maxent, page_templates, personal_data, quality_rules, simhash, suffix_match
from tagpulse.llm.texts import held_out
from tagpulse.llm.token_counts import count_tokens


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines removed whose template recurs across documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", F.col("text").alias("original"))
    clean = line_templates.drop_recurring_lines(docs)
    lines = {c: F.coalesce(F.size(F.split(c, "\n")), F.lit(0)) for c in ("text", "original")}
    n_dropped = F.when(F.col("text") == F.col("original"), 0).when(F.col("text") == "", lines["original"]).otherwise(lines["original"] - lines["text"])
    return clean.select("doc_id", "text", F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped_lines"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and items they share verbatim with the benchmark (10-word windows)."""
    found = suffix_match.match_benchmark(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    longest = F.coalesce(F.array_max("matches.length"), F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), longest.alias("longest_match"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = language.train_language_model(docs.filter(~F.col("held_out")), language.tokenizer_path())
    return language.identify_languages(docs, ["doc_id", "held_out"], model)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    tokens = bpe.encode_texts(_read(spark, folder, "documents"), ["doc_id"])
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more tokens than ``limit``."""
    return count_tokens(_read(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 2 differing bits)."""
    groups = simhash.near_duplicates(_read(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it passes the fences of its language and source."""
    return quality_rules.apply_quality_rules(_read(spark, folder, "documents"), ["doc_id"])


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them."""
    docs = _read(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 5, 1))
    return maxent.score_texts(docs, ["doc_id", "held_out"], docs.filter(~F.col("held_out")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of mail and IP addresses, card and phone numbers in every document, and of what the trees add."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"), ["doc_id"])
    place = lambda kind: lambda s: F.concat_ws(":", kind, s["start"].cast("string"), s["end"].cast("string"))
    base = F.concat(*(F.transform(k, place(F.lit(k))) for k in personal_data.BASE))
    added = F.transform("added", lambda s: place(s["type"])(s))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.BASE),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(F.concat(base, added), ",").alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    texts = page_templates.extract_main_text(_read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
