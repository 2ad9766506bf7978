"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.session import write_once


def _to_least(links: DataFrame) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``links`` has (node, other). The least neighbour is combined before the
    shuffle and joined back, so that a node with very many links can be split.
    """
    least = links.groupBy("node").agg(F.min("other").alias("root")).withColumn("root", F.least("node", "root"))
    return links.join(least, "node")


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Least node of the component of every linked node, as (node, root).

    ``links`` has the columns ``a`` and ``b``. Two steps alternate until nothing
    changes: larger neighbours move to the least one, then smaller ones do. The
    number of links never grows, and the number of rounds grows with the logarithm
    of the number of nodes. Each round is written to the shared folder, so that a
    lost executor costs one round. Links with a null end are ignored.
    """
    now = write_once(spark, links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        smaller = _to_least(larger)
        now = write_once(spark, smaller.where("other <> root").select(F.col("other").alias("node"), F.col("root").alias("other"))
                         .unionByName(smaller.select("node", F.col("root").alias("other"))).distinct(), "links")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("root"))
        before = state
