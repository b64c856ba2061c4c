"""Map connected components of distinct items back to equivalence classes of their source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from levybook.operators.joins import build_lookup_table
from levybook.storage.scratch import materialize


def relabel_by_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` that matches a ``node`` in ``components`` with its ``component``."""
    joined = df.join(components.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def assign_component_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Replace ``label`` with ``component_id``, the minimum ID per label.

    Rows with that ID are flagged as ``kept``. A row with a null label forms its own component.
    """
    df = materialize(df)
    component_ids = build_lookup_table(
        df, ["label"], F.min(id_col).alias("component_id")
    )
    joined = df.join(component_ids, "label", "left").drop("label")
    joined = joined.withColumn("component_id", coalesce("component_id", id_col))
    return joined.withColumn("kept", col(id_col).eqNullSafe(col("component_id")))
