"""Ready-made corpus jobs: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.alignment import align_tokens, score_links
from farebox.llm.decontaminate import find_leaks
from farebox.llm.language import identify_language, train_language
from farebox.llm.licenses import find_licenses
from farebox.llm.line_dedup import remove_boilerplate
from farebox.llm.packing import pack
from farebox.llm.quality import score_quality, train_quality
from farebox.llm.scoring import score_texts
from farebox.llm.sketch_dedup import near_duplicates
from farebox.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from farebox.llm.vector_dedup import vector_links


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_fold(parts: int, part: int):
    """Whether a document belongs to the fold that is held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    labels = read(spark, folder, "labels").select("doc_id", F.col(label).alias("label")).where(~in_fold(5, 0))
    return read(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read(spark, folder, "documents"), width=2, percent=80)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return train_toxicity(_labelled(spark, folder, "toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    scores = score_toxicity(read(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out of training."""
    scores = score_quality(read(spark, folder, "documents"), train_quality(_labelled(spark, folder, "quality")))
    return scores.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = read(spark, folder, "documents")
    model = train_language(docs.where(~in_fold(4, 2)).select("doc_id", "text", F.col("lang").alias("label")))
    return identify_language(docs, model).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_links(read(spark, folder, "embeddings"), cosine=0.9)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that five or more sources share."""
    return remove_boilerplate(read(spark, folder, "documents"), min_sites=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices that documents hold."""
    return find_licenses(read(spark, folder, "documents"))


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# The special token of that vocabulary: its name in a text gives its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in windows of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(read(spark, folder, "documents"), vocabulary_file(), window=1024, special=SPECIAL_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document, with a checksum of its groups."""
    aligned = align_tokens(read(spark, folder, "documents"), vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", checksum, "links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the documents is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = in_fold(5, 1)
    scores = score_texts(docs, vocabulary_file(), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
