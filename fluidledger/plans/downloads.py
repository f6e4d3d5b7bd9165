"""Load a folder of landed exports into tables, tolerating malformed files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fluidledger.session import run_concurrently
from fluidledger.sources.exports import Exports
from fluidledger.sources.lines import read_lines
from fluidledger.sources.store import TableStore


def load_exports(spark: SparkSession, downloads_path: str, output: str) -> DataFrame:
    """Write the data rows of all downloads to the `rows` table, and return it.

    Two side tables capture what doesn't fit the 24-column schema: `extra_columns` holds the values
    under unexpected headers, and `report` lists those headers and the dropped lines of each file.
    """
    exports = Exports(read_lines(spark, downloads_path))
    tables = {
        "rows": exports.rows(),
        "extra_columns": exports.extra_columns(),
        "report": exports.report(),
    }
    store = TableStore(spark, output)
    run_concurrently(
        spark, *(partial(store.write, name, table) for name, table in tables.items())
    )
    store.commit()
    return store.read("rows")
