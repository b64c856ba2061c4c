"""Reproducible stratified sampling of receipts for auditors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from levybook.operators.ranking import top_n_per_group
from levybook.stages.receipts import DETAIL_KEY
from levybook.storage.scratch import materialize

STRATA_COLUMNS = ["week_date", "category"]


def draw_stratified_sample(
    receipts: DataFrame, seed: int, per_stratum: int = 25
) -> DataFrame:
    """Sample ``per_stratum`` receipts per run date and category, or all if there are fewer.

    Receipts with the lowest hash of seed and key are selected, so the sample depends only on those
    values. ``weight`` is the number of receipts that each sampled row represents.
    """
    population = materialize(receipts.select(*DETAIL_KEY, "category", "amount"))
    sample_hash = xxhash64(lit(seed).cast("bigint"), *DETAIL_KEY)
    selected = top_n_per_group(
        population, STRATA_COLUMNS, [sample_hash, *DETAIL_KEY], per_stratum
    )
    sizes = population.groupBy(*STRATA_COLUMNS).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    sample = selected.join(sizes, STRATA_COLUMNS).select(
        *population.columns, "stratum_size"
    )
    return sample.withColumn("weight", weight)
