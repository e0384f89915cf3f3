"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that links reach from each linked document: doc_id, component.

    ``links`` has two columns of ids. In every step a document takes the smallest label among its
    own and its neighbours', and then the label of that label, so labels travel ever further. Each
    step is written to shared storage. Only the number of changed labels comes to the driver.
    """
    a, b = links.columns
    ways = F.explode(F.array(F.struct(F.col(a).alias("doc_id"), F.col(b).alias("other")), F.struct(F.col(b).alias("doc_id"), F.col(a).alias("other"))))
    edges = stored(links.select(ways.alias("way")).select("way.*").distinct(), "links")
    labels = stored(edges.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("component")), "labels")
    changed = labels
    while True:
        # Only a label that has changed can be news to the neighbours.
        seen = edges.join(changed.toDF("other", "near"), "other").groupBy("doc_id").agg(F.min("near").alias("near"))
        nearer = labels.join(seen, "doc_id", "left").select("doc_id", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        jumped = nearer.join(labels.toDF("label", "further"), "label").select("doc_id", "before", F.least("label", "further").alias("component"))
        step = stored(jumped, "labels")
        labels, changed = step.select("doc_id", "component"), step.filter("component <> before").select("doc_id", "component")
        if changed.isEmpty():
            return labels
