"""Post-treatment well production reports, used to compare recipes by outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    asc_nulls_last,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from fluidledger.functions.arithmetic import exact, exact_sum, to_double
from fluidledger.functions.filed_numbers import (
    filed_sum,
    parts_to_double,
    negate_parts,
    parts_of,
    sum_parts,
)
from fluidledger.operators.grouping import first_per_key
from fluidledger.operators.joins import join_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.operators.ranking import ranking_order, with_row_number, top_k
from fluidledger.preparation.amounts import job_water, pumped_amount
from fluidledger.preparation.cleaning import filter_valid_licences
from fluidledger.schema import (
    CONCENTRATION,
    FORMATION,
    JOB_KEYS,
    PRODUCT,
    PURPOSE,
    QUANTITY,
    SUPPLIER,
    WATER,
    WELL,
)
from fluidledger.sources.scratch import materialize

_OUTPUT_COLUMNS = {"oil": "oil_m3", "gas": "gas_e3m3"}
_CATEGORY_COLUMNS = {"purpose": PURPOSE, "supplier": SUPPLIER, "product": PRODUCT}
_MAX_RECIPE_PURPOSES = 3
_FIRST_YEAR_MONTHS = 12


def monthly_production(production_df: DataFrame) -> DataFrame:
    """Return the latest filing per well and calendar `month`, with non-finite volumes set to null.

    Filings without a numeric licence or a month are dropped. Negative adjustments are kept.
    """
    volume_columns = [
        when(F.abs(name) < float("inf"), col(name)).alias(name)
        for name in _OUTPUT_COLUMNS.values()
    ]
    valid_df = filter_valid_licences(production_df).filter(isnotnull("month"))
    filings_df = valid_df.select(
        "row_no", WELL, trunc("month", "month").alias("month"), *volume_columns
    )
    return first_per_key(filings_df, [WELL, "month"], [bitwise_not("row_no")]).drop(
        "row_no"
    )


def job_outcomes(
    clean_df: DataFrame, production_df: DataFrame, months: int = _FIRST_YEAR_MONTHS
) -> DataFrame:
    """Return each dated job with its recipe, water volume and subsequent oil and gas production.

    Up to `months` months of `monthly_production` after a job's start month are attributed to it.
    Attribution ends at the well's next treatment, so no month is double-counted. `reported_months`
    counts the attributed months with a filing; a volume is null if none of them reports it.
    `recipe` lists the job's top three additive purposes by pumped amount.
    """
    usage_df = materialize(
        project_with_barrier(
            clean_df, *JOB_KEYS, PURPOSE, WATER, QUANTITY, CONCENTRATION
        )
        .filter(isnotnull("start_date"))
        .groupBy(*JOB_KEYS, PURPOSE)
        .agg(
            F.max(WATER).alias(WATER),
            to_double(exact_sum(exact(pumped_amount()))).alias("pumped"),
        )
    )
    jobs_df = usage_df.groupBy(*JOB_KEYS).agg(job_water().alias("water_m3"))
    top_purposes_df = top_k(
        usage_df.dropna(subset=[PURPOSE]),
        _MAX_RECIPE_PURPOSES,
        ranking_order("pumped", PURPOSE),
        JOB_KEYS,
    )
    recipes_df = top_purposes_df.groupBy(*JOB_KEYS).agg(
        array_join(sort_array(collect_list(PURPOSE)), " + ").alias("recipe")
    )
    volume_sums = [
        when(F.count(name) > 0, filed_sum(name)).alias(name)
        for name in _OUTPUT_COLUMNS.values()
    ]
    job_production_df = (
        _explode_attribution_months(jobs_df, months)
        .join(monthly_production(production_df), [WELL, "month"])
        .groupBy(*JOB_KEYS)
        .agg(F.count("*").alias("reported_months"), *volume_sums)
    )
    outcomes_df = jobs_df.join(recipes_df, list(JOB_KEYS), "left").join(
        job_production_df, list(JOB_KEYS), "left"
    )
    return outcomes_df.fillna(0, ["reported_months"])


def compare_outcomes_by_usage(
    outcomes_df: DataFrame, wells_df: DataFrame, disclosures_df: DataFrame
) -> DataFrame:
    """Compare production of jobs with and without each purpose, supplier or product, per formation.

    Only jobs with a full first year in `job_outcomes` and a formation in `wells_df` are included,
    each counted once. `disclosures_df` holds clean rows with canonical suppliers. Totals for the
    other jobs are derived by subtracting each group's total from the formation's, and medians are
    computed from ranks, so a formation is never collected into a single task.
    """
    formations_df = wells_df.select(WELL, col(FORMATION).alias("formation")).dropna()
    full_year_df = outcomes_df.filter(
        col("reported_months") == _FIRST_YEAR_MONTHS
    ).join(formations_df, WELL)
    fluid_columns = [
        col(column).alias(fluid) for fluid, column in _OUTPUT_COLUMNS.items()
    ]
    production_df = materialize(
        full_year_df.unpivot([*JOB_KEYS, "formation"], fluid_columns, "fluid", "value")
    )
    category_columns = [
        col(column).alias(category) for category, column in _CATEGORY_COLUMNS.items()
    ]
    additives_df = project_with_barrier(
        disclosures_df, *JOB_KEYS, *_CATEGORY_COLUMNS.values()
    ).filter(isnotnull(PURPOSE))
    usage_df = (
        additives_df.unpivot(list(JOB_KEYS), category_columns, "kind", "name")
        .dropna()
        .distinct()
    )
    group_keys = ["formation", "kind", "name", "fluid"]
    ranked_df = materialize(
        with_row_number(
            usage_df.join(production_df, list(JOB_KEYS)),
            "rank",
            [asc_nulls_last("value"), *JOB_KEYS],
            group_keys,
        )
    )

    def aggregate_totals(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        job_count = F.count("*").alias("jobs")
        non_null_count = F.count("value").alias("filled")
        total = sum_parts(parts_of("value")).alias("total")
        return df.groupBy(*keys).agg(
            struct(job_count, non_null_count, total).alias(alias)
        )

    formation_keys = ["formation", "fluid"]
    group_totals_df = aggregate_totals(ranked_df, group_keys, "users")
    formation_totals_df = aggregate_totals(production_df, formation_keys, "overall")
    totals_df = materialize(
        join_lookup(
            group_totals_df, formation_totals_df, formation_keys, place="xxhash64(name)"
        )
    )
    is_median_row = F.abs(2 * col("rank") - col("users.filled") - 1) <= 1
    median_rows_df = join_lookup(
        ranked_df, totals_df, group_keys, "inner", "rank"
    ).filter(is_median_row)
    medians_df = median_rows_df.groupBy(*group_keys).agg(
        _mean(filed_sum("value"), F.count("value"), "median")
    )
    signed_total = explode(array("overall.total", negate_parts(col("users.total"))))
    other_non_null_count = expr("overall.filled - users.filled")
    means_df = (
        totals_df.withColumn("term", signed_total)
        .groupBy(*group_keys, "users", "overall")
        .agg(
            _mean(
                parts_to_double(sum_parts(col("term"))),
                other_non_null_count,
                "other_mean",
            ),
            _mean(parts_to_double(col("users.total")), col("users.filled"), "mean"),
        )
    )

    def pivot_metric(fluid: str, metric: str) -> Column:
        return F.max(when(col("fluid") == fluid, col(metric)))

    group_metrics = [
        pivot_metric(fluid, metric).alias(f"{fluid}_{metric}")
        for fluid in _OUTPUT_COLUMNS
        for metric in ("mean", "median")
    ]
    return (
        means_df.join(medians_df, group_keys, "left")
        .groupBy(*group_keys[:3])
        .agg(
            F.max("users.jobs").alias("jobs"),
            F.max(expr("overall.jobs - users.jobs")).alias("other_jobs"),
            *group_metrics,
            *(
                pivot_metric(fluid, "other_mean").alias(f"other_{fluid}_mean")
                for fluid in _OUTPUT_COLUMNS
            ),
        )
    )


def _mean(total: Column, count: Column, alias: str) -> Column:
    return try_divide(total, count).alias(alias)


def _explode_attribution_months(jobs_df: DataFrame, months: int) -> DataFrame:
    """Explode jobs into one row per attributed month, turning the as-of join into an equi-join.

    The window function runs over jobs, before the explode.
    """
    start_month = trunc("start_date", "month")
    next_treatment_month = lead(start_month).over(
        Window.partitionBy(WELL).orderBy("start_date")
    )
    return (
        jobs_df.withColumn("treated_again", next_treatment_month)
        .withColumn("later", explode(sequence(lit(1), lit(months))))
        .withColumn("month", add_months(start_month, col("later")))
        .filter("treated_again IS NULL OR month <= treated_again")
        .select(*JOB_KEYS, "month")
    )
