"""Label nodes with their connected component in the near-duplicate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import ScratchSpace


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``. An isolated node forms its own component."""
    joined = join_lookup(nodes, components, "node", how="left")
    return joined.withColumn("component", coalesce("component", "node"))


def with_component_min(
    scratch: ScratchSpace, nodes: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Add ``least``, the minimum of ``column`` per component, and materialize the result."""
    labeled_nodes = scratch.store(with_component(nodes, components))
    component_mins = labeled_nodes.groupBy("component").agg(
        F.min(column).alias("least")
    )
    return scratch.store(join_lookup(labeled_nodes, component_mins, "component"))
