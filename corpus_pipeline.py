"""Prepares a corpus for language-model training, one stage after another.

Every stage takes (spark, docs, folder), where folder holds the tables, and
returns the documents it keeps.  ``run`` writes each stage's result as Parquet
and reads it back, so a stage starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import bpe, language, line_templates, simhash, suffix_match
from tagpulse.llm.texts import numbered, text_column
from tagpulse.sources.workspace import run_folder


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, or no letters in it."""
    return language.drop_unidentified(docs, language.tokenizer_path())


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of the texts whose template recurs across documents."""
    return line_templates.drop_recurring_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by SimHash (3-word shingles, 2 bits)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table verbatim."""
    return suffix_match.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    rows = numbered(docs)
    tokens = bpe.encode_texts(rows, rows.columns, decode=False, text=text_column(docs))
    kept = (F.col(c).alias(name) for c, name in zip(rows.columns, docs.columns) if name != "token_ids")
    return tokens.select(*kept, "token_ids")


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", remove_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
