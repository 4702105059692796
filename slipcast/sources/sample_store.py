"""Clean samples stored so that later feature jobs read whole segments without a shuffle.

The store is a table bucketed by run and segment and sorted inside each bucket. Its number of buckets
follows from the number of samples, so a bucket, which one task reads, stays of the same size as the signal grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipcast.functions.registry import resolve
from slipcast.operators import segments
from slipcast.operators.segment_arrays import array_features

KEYS = segments.KEYS
#: Samples that a bucket holds on average: some 25 segments of the default length, about 50 MB.
BUCKET_SAMPLES = 1 << 22


def write_sample_store(samples: DataFrame, table: str, path: str, size: int = segments.DEFAULT_SIZE, bucket_samples: int = BUCKET_SAMPLES) -> None:
    """Writes the clean samples, each once, as the catalogue's ``table`` with its files under ``path``, both of them new."""
    buckets = 1 + samples.count() // bucket_samples
    clean = segments.valid_samples(samples, size).repartition(buckets, *KEYS).dropDuplicates([*KEYS, "sample_no"])
    clean.write.bucketBy(buckets, *KEYS).sortBy(*KEYS, "sample_no").option("path", path).saveAsTable(table)


def stored_features(spark: SparkSession, table: str, names: list[str] | None = None) -> DataFrame:
    """run_id, seg, n, target and the named features (all by default) of a stored signal's segments."""
    return array_features(spark.table(table), KEYS, resolve(names), "sample_no", "label")
