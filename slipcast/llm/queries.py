"""The corpus jobs over a folder of tables: each takes a session and the folder and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipcast.llm import (
    byte_bpe, conversation_trie, decontamination, licenses, line_dedup, main_text, sharding, shingle_join, token_files, vector_search, warc, word_runs,
)
from slipcast.session import fresh_dir

#: Shards of the training set.
SHARDS = 40
#: Tasks that share the documents with one set of benchmark items.
SPREAD = 32
BYTE_RANKS, WORD_TOKENIZER = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"), keep=("page_id", "url"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards have near-equal bytes and equal texts stay together."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses because others repeat them, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), "id % 20 = 0", 20)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as compressed token files and lists each document's place in them, read back from the files."""
    path = f"{fresh_dir(spark, 'token_files')}/tokens"
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), path)
    return token_files.read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"), 4, 85)


def byte_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document as digests, and the digest of the text decoded from them."""
    ranks = tokenizer_path(BYTE_RANKS)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items, and those items."""
    leaks = decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = lambda items: F.sha2(F.array_join(items, ",").cast("binary"), 256)
    # Many documents can hold the same items, or none, so each digest goes to several tasks.
    items = leaks.items.select("found", F.size("items").cast("long").alias("n_items"), digest("items").alias("items_sha256"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    documents = leaks.documents.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(SPREAD)))
    return documents.join(items, ["found", "part"], "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", digest(F.array().cast("array<string>"))).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every web page to WARC archives, equal pages once, and lists the records from the archives' headers."""
    path = f"{fresh_dir(spark, 'warc')}/pages"
    pages = _table(spark, folder, "pages")
    warc.archive_pages(pages, path)
    kind = pages.schema["page_id"].dataType
    records = warc.read_archives(spark, path, ["record_id", "record_type", "payload_digest", "refers_to", "payload_bytes"])
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        warc.page_of(F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", warc.page_of(F.col("refers_to")).cast(kind).alias("refers_to"),
    )


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations share or have alone, with what reading it once would save."""
    trie = conversation_trie.build_trie(turns, conversations)
    nodes = trie.nodes.join(conversation_trie.end_digests(trie.ends), "node", "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"), ends)


def repeated_run_report(docs: DataFrame) -> DataFrame:
    """The stretches of every document that repeat the same words: their number, the longest, and digests of all of them and of what is left."""
    order = F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period")))
    found = word_runs.collapse_runs(docs).withColumn("longest", F.array_min(order))
    length, line = -F.col("longest.shorter"), lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(length * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
