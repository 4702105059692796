"""Preparation of a training corpus: stages that filter, clean and encode the documents in turn.

Each stage takes the session, the documents that the one before it kept, and the folder of tables,
and returns the documents it keeps with their columns; the last returns token ids. ``run`` writes
each stage's result and reads it back, so a lost executor repeats one stage at most.

Documents need ``doc_id`` and ``text``; other columns, whatever their names, are kept as they are. A null
text counts as empty and stays null. An empty table passes every stage. Rows that repeat a doc_id are one
document delivered again: they have the same text, and near-duplicate removal keeps one of them. Rows
without a doc_id are all kept by the stages that compare documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipcast.llm import byte_bpe, decontamination, line_dedup, quality, shingle_join
from slipcast.llm.queries import BYTE_RANKS, tokenizer_path
from slipcast.session import fresh_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a quality ranking, learned from the labels, accepts."""
    return quality.accepted_documents(docs, quality.fit_ranking(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that several of them repeat; ``n_chars`` follows the new text."""
    # Names longer than any column's are free.
    counts = tuple(name.ljust(1 + max(map(len, docs.columns)), "_") for name in ("lines", "dropped"))
    cleaned = line_dedup.drop_repeated_lines(docs, counts=counts)
    if "n_chars" in docs.columns:
        changed = F.when(F.col(counts[1]) > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates. Documents without text are no duplicates of each other."""
    copies = shingle_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    # The join has dealt the documents by doc_id, so repeated ones lie together already.
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(hits.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` of each document."""
    return byte_bpe.encode_documents(docs, tokenizer_path(BYTE_RANKS))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
