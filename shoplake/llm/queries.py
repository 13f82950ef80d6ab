"""The operators applied to whole tables; each job takes (spark, folder of tables)."""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe,
    decontamination,
    embedding_duplicates,
    language_id,
    line_dedup,
    merkle,
    near_duplicates,
    ppm,
    quality,
    surrogates,
    token_alignment,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold_of(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    samples = language_id.learn_languages(docs.where(_fold_of(4) != 2))
    found = language_id.identify_language(docs.drop("lang"), samples, keep_text=False)
    return found.select("doc_id", (_fold_of(4) == 2).alias("held_out"), "lang_pred", "score")


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate class of every embedding, at a cosine of 0.95."""
    return embedding_duplicates.link_embeddings(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and digests of their token ids and decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = bpe.encode_documents(docs, _vocabulary("word_bpe_49k.json"), keep_text=False)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _table(spark, root, "labels").where(_fold_of(3) != 1))
    found = quality.score_quality(docs, model, keep_text=False)
    return found.select("doc_id", (_fold_of(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by surrogates."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, secret="one key per release of the corpus")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without passages of three lines or more that an earlier place has."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in a benchmark item, and in which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, root, "benchmark"), keep_text=False)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _vocabulary("piece_bpe_32k.model"), keep_text=False)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under two models; a seventh is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    training = _fold_of(7) != 2
    words, scores = ppm.score_words(docs, training), ppm.score_text(docs, training).withColumnRenamed("doc_id", "id")
    found = words.join(scores, F.col("doc_id").eqNullSafe(F.col("id")))
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return found.select("doc_id", (_fold_of(7) == 2).alias("held_out"), *columns)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest() if text else ""


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def dataset_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle leaf and proof of every document, each checked against the root.

    A fifth of the documents is altered before the check (capital letters become
    small), which shows that the check notices it.
    """
    docs = _table(spark, root, "documents")
    altered = F.when(_fold_of(5) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", merkle.digest(*fields, F.col("text")).alias("leaf"), merkle.digest(*fields, altered).alias("presented")
    )
    manifest = merkle.build_manifest(leaves, "leaf", ["doc_id"], ["doc_id", "presented"], "source")
    found = merkle.prove(manifest).withColumn("folded_root", merkle.fold(F.col("row.presented"), F.col("proof")))
    return found.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_digests(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual these pairs are."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = token_alignment.align_tokens(docs, _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"), written=_sha256)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document with its nearest examples; a quarter of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, _table(spark, root, "labels").where(_fold_of(4) != 2))
    found = toxicity.score_toxicity(docs, model, keep_text=False)
    return found.select("doc_id", (_fold_of(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
