"""Label each connected component with its smallest item id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhouse.operators.joins import attach


def with_component_ids(items: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `root` and `component_id`, the minimum `first_id` among items with the same root.

    `node` must be unique in `items`; `roots` contains only nodes that have an edge.
    """
    component_ids = (
        items.join(roots, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    return items.join(attach(roots, component_ids, "root"), "node", "left").withColumns(
        {
            "root": coalesce("root", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )
