"""Finding keys that hold a large share of a table's rows.

Operators that would send every row of a key to one task (a full outer join, a
window over a group) look for such keys first and handle them another way. The
search only chooses the plan: a key it misses, or one it wrongly flags, is still
processed exactly, so a sample is enough and costs one pass over a small fraction
of the rows instead of a shuffle of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 5_000_000
HOT_KEY_SAMPLE = 0.001


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS,
             fraction: float = HOT_KEY_SAMPLE) -> DataFrame | None:
    """Keys that a sample of ``df`` suggests hold more than ``hot_rows`` rows, as a
    small DataFrame, or None. At most ``1 / (fraction * hot_rows)`` of the sampled
    rows' keys can qualify, so the list is small."""
    threshold = max(1, int(hot_rows * fraction))
    sampled = (df.sample(fraction=fraction, seed=7).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") >= threshold)
               .select(*keys))
    found = sampled.collect()
    if not found:
        return None
    return df.sparkSession.createDataFrame(found, sampled.schema)
