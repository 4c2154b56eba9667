"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node of ``links`` (``a``, ``b``).

    Nodes are longs; links of a node with itself and nulls do not count.  In
    each round every node moves to the first node among itself and its
    neighbours, and links inside a node vanish.  "First" is by a hash that maps
    longs one to one, so that long chains shrink by a fixed share per round,
    whatever their numbering.  Nothing is gathered in one place.
    """
    scratch = Scratch(links.sparkSession, "components")
    links = scratch.store(links.where("a != b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"),
                                                       F.col("a").alias("x"), F.col("b").alias("y")).distinct())
    names = links.select(F.col("a").alias("node"), F.col("x").alias("name")).unionByName(
        links.select(F.col("b").alias("node"), F.col("y").alias("name"))).distinct()
    named = names.withColumn("component", F.col("node"))
    links = links.select("a", "b")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = scratch.store(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")))
        named = (named.join(moves.withColumnRenamed("a", "component"), "component", "left")
                 .select("node", "name", F.coalesce("to", "component").alias("component")))
        a, b = moves.withColumnRenamed("to", "a_to"), moves.withColumnsRenamed({"a": "b", "to": "b_to"})
        links = scratch.store(links.join(a, "a").join(b, "b").where("a_to != b_to")
                              .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
    smallest = named.groupBy("component").agg(F.min("name").alias("smallest"))
    return named.join(smallest, "component").select(F.col("name").alias("node"), F.col("smallest").alias("component"))
