"""Formation prediction for wells that have no formation in the pool list.

Wells in the same formation have similar locations and depths, so the features are grid cells and
depth bins at several resolutions. The registers supply only the training labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    lit,
    log,
    nullif,
    rint,
    upper,
)

from fluidledger.learning.classifier import classify
from fluidledger.learning.holdout import (
    Predictions,
    held_out_mean,
    evaluate_predictions,
    assign_split,
)
from fluidledger.schema import CENTRE, DEPTH, FORMATION, WELL
from fluidledger.sources.scratch import materialize
from fluidledger.star.model import Star

_INPUT_COLUMNS = (
    "bottom_hole_latitude",
    "bottom_hole_longitude",
    DEPTH,
    "production_fluid_type",
    CENTRE,
)

# Cell sizes are in degrees and bin widths in log depth. Each grid is repeated at a half-step
# offset, so nearby wells are rarely separated by a boundary in both grids.
_CELL_DEGREES = (0.15, 0.4, 1.5)
_DEPTH_BANDS = (0.08, 0.2)
_GRID_OFFSETS = (0.0, 0.5)

# Tuned on a validation split of the training wells so that confidence approximates accuracy.
_DAMPING = 0.2


def predict_formations(star: Star) -> Predictions:
    """Return every well with its known `formation`, `predicted_formation` and `confidence`."""
    wells_df = materialize(
        star.wells(WELL, FORMATION, *_INPUT_COLUMNS).select(
            col(WELL).alias("example"),
            assign_split(FORMATION).alias("split"),
            col(FORMATION).alias("label"),
            array_compact(array(*_build_features())).alias("clues"),
        )
    )
    classified_df = classify(
        wells_df.drop("clues"), wells_df.withColumn("clue", explode("clues")), _DAMPING
    )
    predictions_df = classified_df.select(
        "example", "split", "label", "predicted", "confidence"
    ).toDF(WELL, "split", "formation", "predicted_formation", "confidence")
    is_correct = col("predicted_formation") == col("formation")
    return evaluate_predictions(
        "formation model", predictions_df, accuracy=held_out_mean(is_correct)
    )


def _build_features() -> list[Column]:
    def make_feature(prefix: str, *values: Column) -> Column:
        return concat(
            lit(prefix), *(concat(lit(" "), value.cast("string")) for value in values)
        )

    # Zero means a missing coordinate, and longitude is sometimes reported with the wrong sign.
    latitude = nullif("bottom_hole_latitude", lit(0.0))
    abs_longitude = nullif(F.abs("bottom_hole_longitude"), lit(0.0))
    log_depth = log(DEPTH)
    features = [
        make_feature("fluid", upper("production_fluid_type")),
        make_feature("centre", upper(CENTRE)),
    ]
    for offset in _GRID_OFFSETS:
        for cell_size in _CELL_DEGREES:
            cell = (
                rint(latitude / cell_size + offset),
                rint(abs_longitude / cell_size + offset),
            )
            features.append(make_feature(f"cell {cell_size} {offset}", *cell))
        for bin_width in _DEPTH_BANDS:
            features.append(
                make_feature(
                    f"depth {bin_width} {offset}", rint(log_depth / bin_width + offset)
                )
            )
    return features
