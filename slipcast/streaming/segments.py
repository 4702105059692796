"""Segments cut from a stream of labelled samples, with their features as soon as they are complete.

Every segment is a key of the stream's state. Its samples are kept there, packed, until each of its sample
numbers has arrived, in any order and any number of times; then its features are written once and only a
mark stays. Segments that are still open, such as the last one of a run or one with a dropout, are read from
the state of the last finished batch, so the table covers every sample that the stream has seen. The
checkpoint and the files are enough to go on after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from slipcast.functions.registry import resolve
from slipcast.operators import segments
from slipcast.operators.segment_arrays import output_schema, segment_solver
from slipcast.session import fresh_dir
from slipcast.streaming.jobs import file_stream

KEYS = segments.KEYS
#: A sample in the state. A missing value or label is not a number there.
PACKED = np.dtype([("sample_no", "<i8"), ("x", "<f8"), ("label", "<f8")])
#: The state store that keeps its data on disk, which stateful processors need.
STORE, STORE_CLASS = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def distinct(parts: list[np.ndarray]) -> np.ndarray:
    """The samples of all parts in order, each once."""
    rows = np.concatenate(parts)
    return rows[np.unique(rows["sample_no"], return_index=True)[1]]


class _Features:
    """Turns the packed samples of a segment into its row of the feature table; no row without finite samples."""

    def __init__(self, out: StructType) -> None:
        self.out = out

    def __call__(self, key: tuple, rows: np.ndarray) -> pa.Table | None:
        rows = rows[np.isfinite(rows["x"])]
        if not len(rows):
            return None
        table = pa.table({"sample_no": rows["sample_no"], "x": rows["x"], "label": pa.array(rows["label"], from_pandas=True)})
        solve = segment_solver(self.out, KEYS, resolve(None), "sample_no", "label")
        return solve(tuple(pa.scalar(k, pa.int64()) for k in key), table)


class SegmentCutter(StatefulProcessor):
    """Keeps the samples of open segments and gives out the features of each segment that becomes complete."""

    def __init__(self, size: int, out: StructType) -> None:
        self.size, self.features = size, _Features(out)

    def init(self, handle) -> None:
        self.held = handle.getValueState("held", "n long")  # samples in the state; -1 once the segment is written
        self.parts = handle.getListState("parts", "samples binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.held.get()[0] if self.held.exists() else 0
        if held < 0:
            return
        arrived = []
        for frame in rows:
            part = np.empty(len(frame), PACKED)
            for name in PACKED.names:
                part[name] = frame[name].to_numpy()
            arrived.append(part)
        new = distinct(arrived)
        held += len(new)
        if held < self.size:
            self.parts.appendValue((new.tobytes(),))
            self.held.update((held,))
            return
        # Repeated deliveries count above, so the samples themselves are looked at before the segment is closed.
        known = distinct([new, *(np.frombuffer(p[0], PACKED) for p in self.parts.get())])
        if len(known) < self.size:
            self.parts.put([(known.tobytes(),)])
            self.held.update((len(known),))
            return
        self.parts.clear()
        self.held.update((-1,))
        if (row := self.features(key, known)) is not None:
            yield row.to_pandas(integer_object_nulls=True)

    def close(self) -> None:
        pass


def stream_segment_features(
    spark: SparkSession, samples_path: str, size: int = segments.DEFAULT_SIZE, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Runs the stream over everything available; returns run_id, seg, n, target, all features and ``complete``.

    ``work_dir`` keeps the checkpoint and the written segments; give it again, with the same ``size``, to go on.
    A label that is not a number counts as missing.
    """
    work = work_dir or fresh_dir(spark, "stream_segments")
    arriving = file_stream(spark, samples_path, files_per_batch).select(
        F.col("run_id").cast("long").alias("run_id"), F.floor(F.col("sample_no") / F.lit(size)).cast("long").alias("seg"), F.col("sample_no").cast("long").alias("sample_no"),
        F.col("acoustic_data").cast("double").alias("x"), F.col("time_to_failure").cast("double").alias("label"),
    )
    out = output_schema(arriving, KEYS, resolve(None), "label")
    cut = arriving.groupBy(*KEYS).transformWithStateInPandas(SegmentCutter(size, out), out, "Append", "None")
    before = spark.conf.get(STORE, None)
    spark.conf.set(STORE, STORE_CLASS)
    try:
        writer = cut.writeStream.format("parquet").option("path", f"{work}/segments").option("checkpointLocation", f"{work}/checkpoint")
        writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.unset(STORE) if before is None else spark.conf.set(STORE, before)
    written = spark.read.schema(out).parquet(f"{work}/segments").withColumn("complete", F.lit(True))
    return written.unionByName(open_segments(spark, f"{work}/checkpoint", out).withColumn("complete", F.lit(False)))


def open_segments(spark: SparkSession, checkpoint: str, out: StructType) -> DataFrame:
    """The features of the segments that are still open, from the stream's state."""
    features = _Features(out)
    none = pa.table({f.name: pa.array([], pa.int64() if f.dataType.typeName() == "long" else pa.float64()) for f in out.fields})

    def solve(key: tuple, table: pa.Table) -> pa.Table:
        row = features(tuple(k.as_py() for k in key), distinct([np.frombuffer(p.as_py(), PACKED) for p in table.column("samples")]))
        return none if row is None else row

    state = spark.read.format("statestore").option("stateVarName", "parts").load(checkpoint)
    return state.select("key.*", "list_element.samples").groupBy(*KEYS).applyInArrow(solve, out)
