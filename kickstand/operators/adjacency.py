"""A materialized edge list for repeated joins in iterative graph algorithms."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from kickstand.operators.skew import SaltedRows, fits_broadcast, materialize_sized

_MIN_TASK_BYTES = 4 * 1024 * 1024
_MAX_TASK_BYTES = 32 * 1024 * 1024


class Adjacency:
    """Materialized ``(src, dst, ...)`` edges, which must include a self-loop for every node.

    If one row per node fits in a broadcast, joins do not shuffle the edges, regardless of their
    number. Otherwise a salted shuffle join spreads a high-degree node's edges across tasks.
    """

    def __init__(self, edges: DataFrame) -> None:
        self.links, self.size = materialize_sized(edges)
        n_edges, n_nodes = self.links.selectExpr(
            "count(*)", "count_if(src = dst)"
        ).first()
        # A node row is about the same size as an edge row.
        self.node_bytes = self.size * n_nodes // max(n_edges, 1)
        can_broadcast = fits_broadcast(edges.sparkSession, self.node_bytes)
        self._salted = (
            None if can_broadcast else SaltedRows(self.links, col("src"), F.hash("dst"))
        )

    @property
    def loops(self) -> DataFrame:
        """The self-loop edges."""
        return self.links.filter("src = dst")

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join each row of ``nodes`` to the outgoing edges of its ``node``."""
        if self._salted is None:
            return broadcast(nodes).join(self.links, expr("node = src"))
        return self._salted.join(nodes, "node", "inner")

    @contextmanager
    def held_by_destination(self) -> Iterator[None]:
        """Cache edges partitioned by ``dst``, so grouping ``follow`` output by it needs no shuffle.

        Only applies if the nodes fit in a broadcast, which also bounds any node's in-degree.
        """
        if self._salted is not None:
            yield
            return
        original_edges = self.links
        n_cores = original_edges.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            self.size // _MAX_TASK_BYTES, min(self.size // _MIN_TASK_BYTES, n_cores), 1
        )
        self.links = (
            original_edges.repartition(n_partitions, "dst")
            .sortWithinPartitions("dst")
            .persist()
        )
        try:
            # Spark's planner only uses a cache's partitioning once the cache is populated.
            self.links.count()
            yield
        finally:
            self.links.unpersist()
            self.links = original_edges
