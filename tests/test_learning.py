"""Tests for the ML models: holdout performance, data leakage and edge-case input."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from fluidledger.learning import queries
from fluidledger.learning.combinations import find_frequent_itemsets
from fluidledger.learning.flags import with_multi_hot_flags
from fluidledger.learning.formations import predict_formations
from fluidledger.learning.purposes import predict_purposes
from fluidledger.learning.treatments import cluster_jobs
from fluidledger.learning.water import find_volume_outliers, predict_water
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.preparation.folder import read_clean
from fluidledger.schema import JOB_KEYS, PURPOSE
from fluidledger.star.live import open_star
from tests.support.awkward import write_edge_case_tables
from tests.support.build import make_disclosure_row, make_raw_table, write_tables
from tests.support.compare import collect_sorted_rows


def clean(spark, disclosures):
    return clean_rows(make_raw_table(spark, "disclosures", disclosures))


def split_train_test(rows, label_col):
    for row in rows:
        is_holdout = row.well_licence_number.endswith(("0", "5"))
        assert row.split == (
            "unknown" if row[label_col] is None else "test" if is_holdout else "train"
        )
    return ([row for row in rows if row.split == split] for split in ("train", "test"))


def test_formation_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = predict_formations(open_star(spark, sample_dir))
    rows = predictions.rows.collect()
    train, test = split_train_test(rows, "formation")
    label_counts = Counter(row.formation for row in train)
    baseline_accuracy = np.mean(
        [row.formation == label_counts.most_common(1)[0][0] for row in test]
    )
    accuracy = np.mean([row.formation == row.predicted_formation for row in test])
    assert accuracy >= baseline_accuracy + 0.3 and predictions.scores[
        "accuracy"
    ] == pytest.approx(accuracy)
    assert all(
        row.predicted_formation in label_counts and 0 < row.confidence <= 1
        for row in rows
    )


def test_purpose_model_is_accurate_on_holdout_wells(spark, sample_dir):
    predictions = predict_purposes(read_clean(spark, sample_dir))
    rows = predictions.rows.collect()
    train, test = split_train_test(rows, "purpose")
    accuracy = np.mean([row.purpose == row.predicted_purpose for row in test])
    assert accuracy >= 0.9 and predictions.scores["accuracy"] == pytest.approx(accuracy)
    assert {row.predicted_purpose for row in rows} <= {row.purpose for row in train}


def test_purpose_model_never_predicts_holdout_only_label(spark_at_scale):
    disclosures = [
        make_disclosure_row(well="1", purpose=purpose, start=None)
        for purpose in ("b", "a", None)
    ]
    disclosures += [
        make_disclosure_row(well="5", purpose="Held out", product="New", cas="9")
    ] * 3
    disclosures += [
        make_disclosure_row(well="6", purpose=None, product="New", cas="9"),
        make_disclosure_row(kind="Proppant"),
    ]
    predictions_df = predict_purposes(clean(spark_at_scale, disclosures)).rows
    assert collect_sorted_rows(
        predictions_df, "first_row_no", "split", "purpose", "predicted_purpose"
    ) == [
        (1, "train", "a", "a"),
        (4, "test", "Held out", "a"),
        (7, "unknown", None, "a"),
    ]


def test_water_model_halves_rmse_of_mean_baseline(spark, sample_dir):
    predictions = predict_water(read_clean(spark, sample_dir))
    train, test = split_train_test(predictions.rows.collect(), "water_m3")
    log_actual, log_predicted = np.log(
        [[row.water_m3, row.predicted_m3] for row in test]
    ).T
    rmse = np.sqrt(np.mean((log_actual - log_predicted) ** 2))
    baseline_rmse = np.sqrt(
        np.mean((log_actual - np.log([row.water_m3 for row in train]).mean()) ** 2)
    )
    assert rmse <= 0.5 * baseline_rmse and predictions.scores[
        "log_rmse"
    ] == pytest.approx(rmse)


def test_flags_litres_reported_as_cubic_metres(spark):
    # Well 15 is in the holdout set, and its water volume is inflated 1000x.
    disclosures = [
        make_disclosure_row(
            well=str(n),
            number_of_stages=str(n),
            water=str(n * (100_000 if n == 15 else 100)),
        )
        for n in range(1, 40)
    ]
    outliers_df = find_volume_outliers(predict_water(clean(spark, disclosures)).rows)
    assert collect_sorted_rows(outliers_df, "well_licence_number", "ratio") == [
        ("15", pytest.approx(1000, rel=0.1))
    ]


@pytest.mark.parametrize(("well", "expected"), [("5", None), ("1", pytest.approx(40))])
def test_water_model_handles_zero_or_one_training_job(spark, well, expected):
    predictions = predict_water(
        clean(
            spark,
            [make_disclosure_row(well=well, water="40"), make_disclosure_row(well="2")],
        )
    )
    assert collect_sorted_rows(predictions.rows, "predicted_m3") == [(expected,)] * 2


def test_clusters_explain_variance_and_report_centroid_distances(spark, sample_dir):
    clean_df = read_clean(spark, sample_dir)
    treatments = cluster_jobs(clean_df)
    purposes_by_job = {
        (well, start_date): names
        for well, start_date, names in clean_df.groupBy(*JOB_KEYS)
        .agg(collect_set(PURPOSE))
        .collect()
    }
    purposes = sorted({name for names in purposes_by_job.values() for name in names})
    jobs = treatments.jobs.collect()
    vectors = np.array(
        [[name in purposes_by_job[job[1:3]] for name in purposes] for job in jobs],
        dtype=float,
    )
    clusters = np.array([job.cluster for job in jobs])
    centroids = np.array(
        [vectors[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(vectors - centroids[clusters], axis=1)

    assert len(jobs) == sum(map(bool, purposes_by_job.values())) and set(
        clusters
    ) == set(range(5))
    assert [job.purposes for job in jobs] == list(vectors.sum(axis=1))
    assert [job.distance for job in jobs] == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.55 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    for cluster_id, size, purpose, share in treatments.clusters.collect():
        assert size == (clusters == cluster_id).sum()
        assert share == pytest.approx(centroids[cluster_id, purposes.index(purpose)])


def test_clustering_handles_fewer_recipes_than_clusters(spark):
    disclosures = [
        make_disclosure_row(well=well, purpose=purpose)
        for well, purpose in zip("1234", ["A", "A", "B", None])
    ]
    jobs_df = cluster_jobs(clean(spark, disclosures)).jobs
    assert collect_sorted_rows(jobs_df, "first_row_no", "cluster", "distance") == [
        (1, 0, 0.0),
        (2, 0, 0.0),
        (3, 1, 0.0),
    ]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.predict_missing_formation, "predicted_formation"),
        (queries.predict_additive_purpose, "predicted_purpose"),
        (queries.predict_water_volume, "predicted_m3"),
        (queries.cluster_job_recipes, "distance"),
    ],
)
def test_models_handle_edge_case_and_empty_input(spark, tmp_path, query, column):
    result_df = query(spark, write_edge_case_tables(tmp_path / "awkward"))
    values = [value for (value,) in collect_sorted_rows(result_df, column)]
    assert values and all(
        isinstance(value, str) or 0 <= value < math.inf for value in values
    )
    empty_df = query(spark, write_tables(tmp_path / "empty"))
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_multi_hot_encoding_assigns_unique_indices_and_enforces_vocabulary_limit(spark):
    names_df = spark.range(700).selectExpr("array(string(id)) AS names")
    encoded_rows = with_multi_hot_flags(names_df, "names", "flags").collect()
    assert len({row.flags.indices[0] for row in encoded_rows}) == 700
    with pytest.raises(ValueError, match="700 different"):
        with_multi_hot_flags(names_df, "names", "flags", most_names=699)


def test_water_model_extrapolates_beyond_training_range(spark, tmp_path):
    jobs = [
        make_disclosure_row(well=f"{n}1", number_of_stages=str(n), water=f"{n}00")
        for n in range(1, 21)
    ]
    jobs += [make_disclosure_row(well="10", number_of_stages="400", water="40000")]
    jobs += [make_disclosure_row(well="20", number_of_stages="10", water="1000000")]
    outliers_df = queries.implausible_water_volumes(
        spark, write_tables(tmp_path, disclosures=jobs)
    )
    assert collect_sorted_rows(outliers_df, "well_licence_number") == [("20",)]


def test_itemset_support_counts_distinct_jobs(spark_at_scale):
    baskets = ["abc", "abc", "abcd", "ab", "ad", "e"]
    rows = [
        make_disclosure_row(well=str(n), cas=cas)
        for n, basket in enumerate(baskets, 1)
        for cas in basket * 2
    ]
    assert collect_sorted_rows(
        find_frequent_itemsets(clean(spark_at_scale, rows), min_jobs=3)
    ) == [
        ("a + b", 2, 4, 4 / 6),
        ("a + b + c", 3, 3, 0.5),
        ("a + c", 2, 3, 0.5),
        ("b + c", 2, 3, 0.5),
    ]


def test_purpose_predictions_match_with_and_without_salting(
    spark, spark_at_scale, tmp_path
):
    data_dir = write_edge_case_tables(tmp_path)
    unsalted, salted = (
        collect_sorted_rows(queries.predict_additive_purpose(session, data_dir))
        for session in (spark, spark_at_scale)
    )
    assert unsalted == salted != []
