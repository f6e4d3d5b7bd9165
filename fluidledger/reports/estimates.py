"""Approximate distinct counts and quantiles with sketches that stay small for common chemicals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.ingredients import is_disclosed
from fluidledger.schema import CAS, PURPOSE, WELL, YEAR
from fluidledger.sources.store import TableStore

# 2^14 registers take about 8 KB and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def store_well_sketches(clean_df: DataFrame, path: str) -> DataFrame:
    """Store a HyperLogLog sketch of the wells and an exact row count per CAS value and year."""
    # Hash the licence first: an all-zero licence has an empty key, which the sketch would skip.
    sketches = clean_df.groupBy(CAS, YEAR).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(WELL), _HLL_LG_CONFIG_K).alias("wells"),
    )
    store = TableStore(clean_df.sparkSession, path)
    stored_df = store.write(
        "well_sketches", project_with_barrier(sketches).dropna(subset=[CAS, YEAR])
    )
    store.commit()
    return stored_df


def estimate_wells_per_chemical(sketches: DataFrame) -> DataFrame:
    """Estimate distinct wells per CAS value and year, and for 'all' years by merging sketches."""
    period = explode(array(col(YEAR).cast("string"), lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy(CAS, "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("wells")).alias("approx_wells"),
        )
    )


def estimate_concentration_quantiles(normalized_df: DataFrame) -> DataFrame:
    """Estimate normalized concentration quantiles per purpose and disclosed chemical."""
    disclosed_df = normalized_df.filter(is_disclosed()).dropna(
        subset=[PURPOSE, "normalized_concentration"]
    )
    quantiles = percentile_approx(
        "normalized_concentration", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    aggregated_df = disclosed_df.groupBy(PURPOSE, CAS).agg(
        count("*").alias("row_count"), quantiles.alias("all")
    )
    quantile_columns = [
        col("all")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return aggregated_df.select(PURPOSE, CAS, "row_count", *quantile_columns)
