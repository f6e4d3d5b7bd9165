"""Entry points that run models and pattern mining on a raw data directory. Metrics are logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fluidledger.learning.combinations import find_frequent_itemsets
from fluidledger.learning.formations import predict_formations
from fluidledger.learning.purposes import predict_purposes
from fluidledger.learning.treatments import cluster_jobs
from fluidledger.learning.water import find_volume_outliers, predict_water
from fluidledger.preparation.folder import read_clean
from fluidledger.sources.scratch import scratch_folder
from fluidledger.sources.store import TableStore
from fluidledger.star.live import open_star

log = logging.getLogger(__name__)


def frequent_chemical_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of additive chemicals used in at least 2 percent of jobs and at least 20 jobs."""
    return find_frequent_itemsets(read_clean(spark, data_dir))


def predict_missing_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a formation for every well, training on wells with a known formation."""
    return predict_formations(open_star(spark, data_dir)).rows


def predict_additive_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a purpose for every additive in every job, training on labelled additives."""
    return predict_purposes(read_clean(spark, data_dir)).rows


def predict_water_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's water volume from its design."""
    return predict_water(read_clean(spark, data_dir)).rows


def implausible_water_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose reported and predicted water volumes differ by more than a factor of 10."""
    return find_volume_outliers(predict_water_volume(spark, data_dir))


def cluster_job_recipes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each job to one of five treatment types, and save the cluster sizes and centroids."""
    treatments = cluster_jobs(read_clean(spark, data_dir))
    store = TableStore(spark, output or scratch_folder(spark, "treatments"))
    store.write("clusters", treatments.clusters)
    store.commit()
    for cluster in treatments.describe():
        log.info("treatment type: %s", cluster)
    return treatments.jobs
