"""A stored feature table that new deliveries bring up to date, segment by segment.

Each stored row carries a fingerprint of the samples that it was computed from. A delivery touches the
segments that it has samples of; only their samples are read again, and a segment whose fingerprint has not
changed, because the delivery only repeated known samples, keeps its row. An update adds files and changes
none, so readers of the table are not disturbed and a failed update leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from slipcast.functions.registry import FEATURE_NAMES, resolve
from slipcast.operators import segments
from slipcast.operators.segment_arrays import output_schema, segment_solver

KEYS = segments.KEYS


def fingerprint(samples: pa.Table) -> int:
    """A hash of a segment's distinct samples and labels that does not depend on their order."""
    at, first = np.unique(samples.column("sample_no").to_numpy(), return_index=True)
    digest = blake2b(at.tobytes(), digest_size=8)
    for name in ("x", "label"):
        digest.update(np.ascontiguousarray(samples.column(name).to_numpy()[first], float).tobytes())
    return int.from_bytes(digest.digest(), "little", signed=True)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def update_features(samples: DataFrame, delivered: DataFrame, path: str, size: int = segments.DEFAULT_SIZE) -> None:
    """Brings the table under ``path`` up to date with ``samples``, all that are known, of which ``delivered`` are new.

    The first update creates the table. ``size`` must stay the same for all updates of a table. Updates of
    one table run one after the other.
    """
    spark, features = samples.sparkSession, resolve(None)
    touched = segments.valid_samples(delivered, size).select(*KEYS).distinct()
    rows = segments.valid_samples(samples, size).join(touched, KEYS, "left_semi")
    out = output_schema(rows, KEYS, features, "label")
    solve = segment_solver(out, KEYS, features, "sample_no", "label")

    def renewed(key: tuple, current: pa.Table, known: pa.Table) -> pa.Table:
        mark = fingerprint(current) if current.num_rows else None
        if mark is None or mark in known.column("fingerprint").to_pylist():
            return none
        return solve(key, current).append_column("fingerprint", pa.array([mark], pa.int64()))

    schema = StructType([*out.fields, StructField("fingerprint", LongType())])
    names = [f.name for f in schema.fields]
    none = pa.table({f.name: pa.array([], pa.int64() if f.dataType.typeName() == "long" else pa.float64()) for f in schema.fields})
    before = _stored(spark, path)
    known = spark.createDataFrame([], "run_id long, seg long, fingerprint long") if before is None else _latest(before).select(*KEYS, "fingerprint")
    revision = 0 if before is None else 1 + (before.agg(F.max("revision")).first()[0] or 0)
    changed = rows.groupBy(*KEYS).cogroup(known.groupBy(*KEYS)).applyInArrow(renewed, schema)
    changed.select(*names, F.lit(revision).cast("bigint").alias("revision")).write.parquet(f"{path}/update={revision}-{uuid.uuid4().hex}")


def _latest(stored: DataFrame) -> DataFrame:
    """The newest row of every segment."""
    columns = [c for c in stored.columns if c not in (*KEYS, "update")]
    newest = stored.groupBy(*KEYS).agg(F.max_by(F.struct(*columns), "revision").alias("row"))
    return newest.select(*KEYS, "row.*")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """run_id, seg, n, target, all features, and ``revision``, the number of the update that last changed the segment (from 0, counting those that changed any)."""
    return _latest(spark.read.parquet(path)).select(*KEYS, "n", "target", *FEATURE_NAMES, "revision")
