"""Queries that compute each star schema table independently from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluidledger.schema import (
    FACT_COLUMNS,
    PURPOSE,
    STAR_TABLES,
    SUPPLIER,
    WELL_COLUMNS,
)
from fluidledger.star.live import open_star
from fluidledger.star.model import purpose_dimension, supplier_dimension


def fact_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, product context, measures and flags for each ingredient of each job."""
    return open_star(spark, data_dir).facts(*FACT_COLUMNS)


def dim_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per well, with the attributes of its first disclosure row."""
    return open_star(spark, data_dir).wells(*WELL_COLUMNS)


def dim_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CAS value, with its cleaned, as-filed and display names."""
    return open_star(spark, data_dir).ingredients(*STAR_TABLES["dim_ingredient"])


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct suppliers in the fact table, numbered in name order."""
    return supplier_dimension(open_star(spark, data_dir).facts(SUPPLIER))


def dim_additive_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct additive purposes in the fact table, numbered in name order."""
    return purpose_dimension(open_star(spark, data_dir).facts(PURPOSE))
