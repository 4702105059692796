"""Connected components of a graph that is kept in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipcast.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its edges reach, for the nodes of ``edges`` (long columns ``a`` and ``b``).

    Each round gives every node the smallest label among its neighbours and then that label's own
    label, so long chains shorten quickly. Every round is written to the shared folder, which keeps
    the lineage short. An edge with a null end is ignored; no edges give no rows.
    """
    spark, folder = edges.sparkSession, fresh_dir(edges.sparkSession, "components")
    # Both directions come from one reading of the edges: those that a task picks among equally good ones can differ the next time.
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("ends")
    edges.where("a <> b").select(ends).select("ends.a", "ends.b").distinct().write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    done = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{done}").select("node", "component")
        if not spark.read.parquet(f"{folder}/{done}").where("moved").limit(1).count():
            return labels
        heard = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, labels["node"] == heard["a"]).select("node", F.col("component").alias("old"), F.least("component", "heard").alias("near"))
        parents = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = nearer.join(parents, "near").select("node", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("old")).alias("moved"))
        done += 1
        moved.write.parquet(f"{folder}/{done}")
