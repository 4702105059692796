"""Structured Streaming versions of sample validation and probe scoring.

Both jobs read their table as a file stream in arrival order and keep their progress in a
checkpoint folder under the cluster's shared folder, so a restarted query resumes from the last
committed micro-batch:

- ``stream_quarantine`` filters bad samples and de-duplicates them on (run_id, sample_no) with
  streaming state. The state holds only the keys of bad samples, which are rare; no watermark
  is set because a late repeat must still be recognised. The Parquet file sink commits each
  batch exactly once, so a replayed batch adds no rows.
- ``stream_probe_scores`` appends each batch's samples to a sample store (one folder per batch,
  overwritten on replay) and re-scores only the segments the batch touched, from all of their
  samples so far. The store is partitioned by a hash of the segment, so a batch reads only the parts
  that hold its segments. Samples are ordered by file name and row, not by when a file was seen, so
  files may arrive late. Each batch writes its scores to its own folder; the current score of a
  segment is the one from the latest batch that touched it, so partial scores are revised,
  never duplicated.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipcast.functions.columns import invalid_reason, is_finite
from slipcast.operators import probes
from slipcast.operators.features import extract_features
from slipcast.session import fresh_dir


#: Parts of the sample store.
BUCKETS = 256
#: Bytes of files that a batch reads, unless its number of files is given.
BATCH_BYTES = 1 << 27


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file (its folder, filtered to it).

    A batch costs time of its own, for its commit and for the state of every partition, however little it
    reads. So it takes as many waiting files as fit into ``BATCH_BYTES``, or ``files_per_batch`` of them.
    """
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def stream_quarantine(spark: SparkSession, samples_path: str, work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Runs the quarantine stream over everything available, then returns the quarantine table.

    ``work_dir`` keeps the checkpoint and the sink; reuse it to resume after a restart.
    """
    work = work_dir or fresh_dir(spark, "stream_quarantine")
    bad = file_stream(spark, samples_path, files_per_batch).where(~is_finite(F.col("acoustic_data")))
    rows = bad.select(
        "run_id",
        "sample_no",
        invalid_reason(F.col("acoustic_data")).alias("reason"),
        F.col("time_to_failure").alias("label"),
        "received_at",
    ).dropDuplicates(["run_id", "sample_no"])
    query = (
        rows.writeStream.format("parquet")
        .option("path", f"{work}/quarantine")
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{work}/quarantine")


def stream_probe_scores(
    spark: SparkSession,
    probe_path: str,
    manifest: DataFrame,
    model_path: str,
    size: int = probes.DEFAULT_TAIL,
    work_dir: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Scores listed probe segments as their samples stream in; returns seg_name, prediction in manifest order."""
    work = work_dir or fresh_dir(spark, "stream_probe_scoring")
    model = PipelineModel.load(model_path)
    listed = manifest.select("seg_name").cache()
    arriving = file_stream(spark, probe_path, files_per_batch).select(
        "seg_name", F.col("acoustic_data").alias("x"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )

    stored = "seg_name string, x double, _file string, _row long"

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bucket = F.pmod(F.xxhash64("seg_name"), F.lit(BUCKETS)).cast("int").alias("bucket")
        batch.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{work}/samples/batch={batch_id}")
        arrived = session.read.schema(f"{stored}, bucket int").parquet(f"{work}/samples/batch={batch_id}")
        touched = arrived.select("seg_name", "bucket").distinct().join(listed, "seg_name", "left_semi")
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        store = session.read.schema(f"{stored}, batch long, bucket int").parquet(f"{work}/samples").where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
        positioned = probes.positions_in_file_order(store.join(touched.select("seg_name"), "seg_name", "left_semi"))
        lengths = positioned.groupBy("seg_name").agg(F.count(F.lit(1)).alias("n"))
        start = F.greatest(F.col("n") - F.lit(int(size)), F.lit(0))
        window = positioned.join(lengths, "seg_name").where(F.col("i") >= start).select("seg_name", (F.col("i") - start).alias("i"), "x")
        scored = model.transform(extract_features(window, ["seg_name"], None)).select(
            "seg_name", "prediction", F.lit(batch_id).cast("bigint").alias("revision")
        )
        scored.write.mode("overwrite").parquet(f"{work}/scores/batch={batch_id}")

    query = (
        arriving.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    scores = spark.read.parquet(f"{work}/scores")
    latest = scores.groupBy("seg_name").agg(F.max_by("prediction", "revision").alias("prediction"))
    probes.require_listed_present(manifest, latest)
    return manifest.join(latest, "seg_name", "inner").orderBy("ordinal").select("seg_name", "prediction")
