"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for edges ``a``, ``b``.

    Every round a node takes the least root among its neighbours and then that
    root's own root, so the distance covered doubles.  Only the number of
    changed nodes reaches the driver.  Nodes without an edge are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    loops = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                              F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b")))
    both = edges.select(loops.alias("e")).select("e.a", "e.b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).checkpoint()
    while True:
        least = (both.join(roots, both["b"] == roots["node"])
                 .groupBy(F.col("a").alias("node"))
                 .agg(F.min("root").alias("near"), F.min(F.when(F.col("a") == F.col("b"), F.col("root"))).alias("old")))
        above = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        after = least.join(above, "near").select("node", F.least("near", "far").alias("root"), "old").checkpoint()
        changed = after.where("root <> old").count()
        roots = after.select("node", "root")
        if not changed:
            return roots
