"""A corpus pipeline from raw documents to training tokens.

Each stage takes (spark, docs, folder of tables) and returns what it keeps.
``run`` writes every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import encode_documents
from shoplake.llm.decontamination import find_contamination, remove_spans
from shoplake.llm.graph import stored
from shoplake.llm.language_id import UNDETERMINED, identify_language, learn_languages
from shoplake.llm.line_dedup import remove_repeated_lines
from shoplake.llm.near_duplicates import group_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told.

    Where no document names its language, none can be learned, and every text with a letter stays.
    """
    samples = learn_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, samples)
    return found.where(found.lang_pred != UNDETERMINED).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep only the first occurrence of passages of three lines or more."""
    return remove_repeated_lines(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, that with the smallest id.

    A document without an id goes by a hash of its row, behind all small ids. Of
    rows that are equal in every column one stays. Different texts with the same
    id stay or go together.
    """
    row = F.shiftrightunsigned(F.xxhash64(*docs.columns), 1).bitwiseOR(1 << 62)
    id_ = F.coalesce("doc_id", row)
    classes = group_near_duplicates(docs.select(id_.alias("doc_id"), "text")).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id"))
    kept = stored(classes.distinct(), "kept-documents")
    repeated = stored(docs.groupBy(id_.alias("kept_id")).count().where("count > 1").select("kept_id"), "repeated-ids")
    once = kept.join(repeated, "kept_id", "left_anti")
    several = kept.join(repeated, "kept_id", "left_semi")
    alone = docs.join(once.hint("merge"), id_ == F.col("kept_id"), "left_semi")
    return alone.union(docs.join(several, id_ == F.col("kept_id"), "left_semi").distinct())


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.withColumn("text", remove_spans(found["text"], found["spans"])).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, ready for training."""
    found = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_text=False)
    return found.drop("decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", remove_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
