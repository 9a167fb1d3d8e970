"""Connected components of a link table whose labels are kept as stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.llm.tables import cut
from quire.operators.graphs import connected_components


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is its smallest node."""
    return connected_components(links, cut)
