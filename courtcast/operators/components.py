"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each id is linked to, over any number of links.

    ``links`` has columns a and b.  Returns id and root for ids with a link.
    Labels spread along links and jump along earlier labels until none changes.
    """
    both = materialize(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    roots = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = (
            both.join(roots.select(F.col("id").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        )
        spread = roots.join(near, "id").select("id", F.least("root", "near").alias("root"), F.col("root").alias("was"))
        jump = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        new = materialize(spread.join(jump, "root").select("id", F.least("root", "further").alias("root"), "was"))
        roots = new.select("id", "root")
        if new.where("root != was").isEmpty():
            return roots
