"""Update canonical ingredient names incrementally from deliveries, without rescanning history.

The store holds `votes` (cumulative row counts per CAS and name), `names` (the current canonical
names) and `changes` (a change log of those names), plus the dates of the processed deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from fluidledger.operators.grouping import vote_sort_key
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.preparation.ingredients import (
    canonical_names,
    is_disclosed,
    count_name_votes,
)
from fluidledger.schema import CAS
from fluidledger.session import run_concurrently
from fluidledger.sources.scratch import materialize
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import empty_table

_CHANGE_LOG_SCHEMA = (
    f"delivered_on date, {CAS} string, old_name string, new_name string, votes bigint"
)


def initialize_names(disclosures: DataFrame, path: str) -> DataFrame:
    """Count name votes in a full export's raw rows, and return the initial canonical names."""
    store = TableStore(disclosures.sparkSession, path)
    store.start_over()
    _write_votes(
        store, count_name_votes(clean_rows(disclosures)).filter(is_disclosed())
    )
    store.commit(deliveries=[])
    return store.read("names")


def update_names(updates: DataFrame, path: str) -> DataFrame:
    """Add the votes from complete, unprocessed deliveries, and return the change log.

    All deliveries are processed in one pass, and changes are logged as if applied in date order.
    """
    store = TableStore(updates.sparkSession, path)
    stored_votes = store.read("votes")
    processed_dates = store.notes["deliveries"]
    delivery_date = col("delivered_on").cast("string")
    new_rows = clean_rows(updates.filter(~delivery_date.isin(processed_dates)))
    new_votes = materialize(
        count_name_votes(new_rows, "delivered_on").filter(is_disclosed())
    )
    new_dates = [
        date for (date,) in new_votes.select(delivery_date).distinct().collect()
    ]
    if new_dates:
        all_votes = stored_votes.unionByName(new_votes.drop("delivered_on"))
        totals = all_votes.groupBy(CAS, "name").agg(F.sum("votes").alias("votes"))
        run_concurrently(
            store.spark,
            lambda: store.append(
                "changes", _detect_name_changes(stored_votes, new_votes)
            ),
            lambda: _write_votes(store, totals),
        )
        store.commit(deliveries=sorted(processed_dates + new_dates))
    return (
        store.read("changes")
        if store.has("changes")
        else empty_table(store.spark, _CHANGE_LOG_SCHEMA)
    )


def _write_votes(store: TableStore, votes: DataFrame) -> None:
    store.write("names", canonical_names(store.write("votes", votes)))


def _detect_name_changes(stored_votes: DataFrame, new_votes: DataFrame) -> DataFrame:
    """Return a row for each CAS number and delivery where the canonical name changes.

    Vote counts only increase, so the running minimum of the sort key gives the canonical name.
    Stored votes get a null date, which sorts first. Each window partition has at most one row per
    delivery.
    """
    history = stored_votes.unionByName(new_votes, allowMissingColumns=True)
    cumulative_votes = F.sum("votes").over(
        Window.partitionBy(CAS, "name").orderBy("delivered_on")
    )
    candidates = history.withColumn(
        "standing", vote_sort_key(col("name"), cumulative_votes)
    )
    date_window = Window.partitionBy(CAS).orderBy("delivered_on")
    return (
        candidates.groupBy(CAS, "delivered_on")
        .agg(F.min("standing").alias("best"))
        .withColumn("winner", F.min("best").over(date_window))
        .select(
            "delivered_on",
            CAS,
            lag("winner.value").over(date_window).alias("old_name"),
            col("winner.value").alias("new_name"),
            (-col("winner.deficit")).alias("votes"),
        )
        .filter("delivered_on IS NOT NULL AND NOT (old_name <=> new_name)")
    )
