"""Connected components over links between documents, vectors or addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from annals.llm.frames import stored
from annals.operators.components import connected_components


def components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each linked ``node`` to its ``component``, the minimum reachable node. That node itself is omitted.

    Each task contracts a bounded share of the links into star graphs. Links in the same component tend to be
    co-located, so the distributed phase needs few iterations to merge the components that span tasks.
    """
    edges = stored(links.toDF("node", "lower").where("node != lower"), "links")
    return connected_components(
        edges.coalesce(edges.count() // links_per_task + 1), links_per_task
    )
