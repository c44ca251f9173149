"""Tests for ML jobs: held-out accuracy, data leakage and prediction coverage."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, expr, isnan, isnull, when

from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    to_sorted_rows,
)
from tests.deliveries import at
from tests.frames import create_df
from wardflow import schemas
from wardflow.catalog import get_area_jobs
from wardflow.definitions import get_reference_sql, inline_dependencies
from wardflow.models import evaluation, gap_filling, item_mapping, jobs, matching, risks
from wardflow.operators.unions import concatenate
from wardflow.plans.dataset import Dataset

JOBS = get_area_jobs("models")

# Maps each job to its prediction columns and the reference SQL for its remaining columns.
STATED_PARTS = {
    "predict_mortality": (["risk"], "mortality_labels"),
    "predict_long_stay": (["risk"], "long_stay_labels"),
    "predict_vasopressor_onset": (["risk"], "vasopressor_onset_labels"),
    "learned_gap_filling": (["estimate"], "observed_vital_signs"),
    "stay_phenotypes": (["cluster_no", "distance"], "cohort_stay_ids"),
    "ventilation_matched_controls": (
        ["propensity", "match_icustay_id"],
        "ventilation_labels",
    ),
}


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def fitted(spark, awkward, empty, sample):
    """Yield a function that returns a job's result for a delivery.

    Jobs run concurrently because a single job leaves cores idle.
    """
    pool = ThreadPoolExecutor(4)
    futures = {
        (name, source): pool.submit(JOBS[name], spark, source)
        for source in (awkward, empty, sample)
        for name in STATED_PARTS
    }
    yield lambda name, source: futures[name, source].result()
    pool.shutdown(cancel_futures=True)


def area_under_curve(scored_pdf: pd.DataFrame) -> float:
    n_positive = scored_pdf.label.sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.label == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(scored_pdf) - n_positive)
    )


def first_day_table(source: str, statistic: str, variables, stay_ids) -> pd.DataFrame:
    summary_pdf = connect(source).sql(get_reference_sql("first_day_summary")).df()
    wide_pdf = summary_pdf.pivot(
        index="icustay_id", columns="variable", values=statistic
    )
    return wide_pdf.reindex(index=stay_ids, columns=variables)


@pytest.mark.parametrize("delivery", ["awkward", "empty"])
@pytest.mark.parametrize("name", STATED_PARTS)
def test_predicts_every_row_with_little_or_no_training_data(
    fitted, request, name, delivery
):
    source, (prediction_cols, query_name) = (
        request.getfixturevalue(delivery),
        STATED_PARTS[name],
    )
    result_df = fitted(name, source)
    assert_matches_sql(
        result_df.drop(*prediction_cols), source, get_reference_sql(query_name)
    )
    assert result_df.where(
        isnull(prediction_cols[0]) | isnan(prediction_cols[0])
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "least_area"),
    [
        ("predict_mortality", 0.68),
        ("predict_long_stay", 0.72),
        ("predict_vasopressor_onset", 0.88),
    ],
)
def test_held_out_risks_meet_min_auc_and_are_calibrated(
    fitted, sample, name, least_area
):
    held_out_pdf = fitted(name, sample).where("held_out").toPandas()
    assert held_out_pdf.risk.between(0, 1).all()
    assert area_under_curve(held_out_pdf) >= least_area
    assert held_out_pdf.risk.mean() == pytest.approx(
        held_out_pdf.label.mean(), abs=0.06
    )


def test_evaluation_report_matches_pairwise_auc_and_brier_score(spark):
    rng = random.Random(4)
    cases = [
        (int(rng.random() < risk), risk)
        for risk in rng.choices([0.0, 0.25, 0.5, 0.75], k=90)
    ]
    positives, negatives = (
        [risk for label, risk in cases if label == target] for target in (1, 0)
    )
    auc = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )
    brier = np.mean([(risk - label) ** 2 for label, risk in cases])
    rows = [("mixed", *case) for case in cases] + [(None, 1, 0.5)]
    report_df = evaluation.evaluate_risk_scores(
        create_df(spark, "unit string, label int, risk double", rows), ["unit"]
    )
    expected_mixed = (
        "mixed",
        90,
        len(positives) / 90,
        np.mean(positives + negatives),
        brier,
        auc,
    )
    assert_rows_equal(report_df, [expected_mixed, (None, 1, 1.0, 0.5, 0.25, None)])


@pytest.mark.usefixtures("either_size")
def test_tiny_risks_are_ranked_exactly(spark):
    rows = [
        ("rare", int(risk > 2e-7), risk)
        for risk in (0.0, 1e-300, 2e-7, 2.0000001e-7, 9e-5)
    ]
    scored_df = create_df(spark, "unit string, label int, risk double", rows)
    assert_rows_equal(
        evaluation.evaluate_risk_scores(scored_df, ["unit"]).select("roc_area"),
        [(1.0,)],
    )


def test_mortality_report_covers_every_scored_stay(spark, awkward):
    report_df = jobs.mortality_model_report(spark, awkward).selectExpr(
        "sum(row_count) AS n"
    )
    assert_matches_sql(
        report_df,
        awkward,
        f"SELECT count(*) AS n FROM ({get_reference_sql('mortality_labels')})",
    )


def test_held_out_stays_do_not_leak_into_training(spark):
    rng = random.Random(1)
    feature_values = [rng.gauss(0, 1) for _ in range(200)]
    stay_schema = "icustay_id long, subject_id long, label int, age_adjusted double, "
    stay_schema += ", ".join(f"{name} string" for name in risks.CATEGORICAL_COLUMNS)
    summary_schema = "icustay_id long, variable string, " + ", ".join(
        f"{statistic} double" for statistic in risks.STATISTICS
    )

    def predict_risks(perturb: bool):
        stays = [
            (n, n, int((x > 0) != (perturb and n % 5 == 0)), 60.0)
            for n, x in enumerate(feature_values)
        ]
        summaries = [
            (n, "v", *[1e6 if perturb and n == 0 else x] * 4)
            for n, x in enumerate(feature_values[:-1])
        ]
        scored_df = risks.predict_first_day_risk(
            create_df(spark, stay_schema, stays),
            create_df(spark, summary_schema, summaries),
            ["v"],
        )
        return scored_df.where("icustay_id > 0").select("icustay_id", "risk")

    assert_rows_equal(
        predict_risks(perturb=True), to_sorted_rows(predict_risks(perturb=False))
    )


def test_hourly_models_do_not_leak_current_or_future_hours(spark):
    rng = random.Random(2)
    base_schema = "icustay_id long, subject_id long, intime timestamp, icudur long, age_adjusted double"
    cohort_df = create_df(
        spark,
        f"{base_schema}, gender string",
        [(n, n, at(0), 12, 50.0 + n) for n in range(20)],
    )
    means = [(n, "v", hour, n + rng.random()) for n in range(20) for hour in range(13)]
    hourly_df = create_df(
        spark,
        "icustay_id long, variable string, hour_in long, value_mean double",
        means,
    )
    perturbed_df = hourly_df.withColumn(
        "value_mean", expr("if(icustay_id = 5 AND hour_in >= 6, 0, value_mean)")
    )
    onsets_df = create_df(
        spark, "icustay_id long, starttime timestamp", [(n, at(9.5)) for n in range(12)]
    )
    bounds = {"v": Row(impute=10.0, valid_low=0.0, valid_high=30.0)}

    for model in (
        lambda df: risks.predict_onset_risk(cohort_df, df, {"v": 10.0}, onsets_df),
        lambda df: gap_filling.fill_gaps(cohort_df, df, bounds, ["v"]).drop("observed"),
    ):
        before_df = model(hourly_df)
        after_df = model(perturbed_df)
        assert_rows_equal(
            after_df.where("hour_in <= 6"),
            to_sorted_rows(before_df.where("hour_in <= 6")),
        )
        next_hour_filter = "icustay_id = 5 AND hour_in = 7"
        assert after_df.where(next_hour_filter).first()[-1] != pytest.approx(
            before_df.where(next_hour_filter).first()[-1]
        )


def test_gap_filling_halves_error_of_default_imputation(spark, fitted, sample):
    bounds_df = Dataset(spark, sample).variables()
    estimates_df = fitted("learned_gap_filling", sample).join(bounds_df, "variable")
    model_error = "sum(abs(estimate - observed)) FILTER (WHERE held_out)"
    baseline_error = "sum(abs(impute - observed)) FILTER (WHERE held_out)"
    checks_df = estimates_df.groupBy("variable").agg(
        expr(f"{model_error} < {baseline_error} / 2 AS better"),
        expr("bool_and(estimate BETWEEN valid_low AND valid_high) AS in_range"),
    )
    assert_rows_equal(
        checks_df, [(variable, True, True) for variable in jobs.GAP_TARGETS]
    )


def test_phenotype_inertia_is_close_to_best_of_ten_kmeans_runs(fitted, sample):
    result_pdf = fitted("stay_phenotypes", sample).toPandas()
    means_pdf = first_day_table(
        sample, "value_mean", jobs.PHENOTYPE_VARIABLES, result_pdf.icustay_id
    )
    points = (
        ((means_pdf - means_pdf.mean()) / means_pdf.std(ddof=0)).fillna(0).to_numpy()
    )

    def compute_distances(centroids):
        return np.linalg.norm(points[:, None] - np.array(centroids), axis=2)

    def compute_centroids(assignments):
        return [
            points[assignments == cluster_no].mean(axis=0)
            for cluster_no in np.unique(assignments)
        ]

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(100):
            centroids = compute_centroids(compute_distances(centroids).argmin(axis=1))
        return (compute_distances(centroids).min(axis=1) ** 2).sum()

    centroid_distances = compute_distances(compute_centroids(result_pdf.cluster_no))
    assert np.allclose(
        result_pdf.distance, centroid_distances[result_pdf.index, result_pdf.cluster_no]
    )
    assert (centroid_distances.argmin(axis=1) == result_pdf.cluster_no).mean() >= 0.97
    assert (result_pdf.distance**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(10))
    )


def test_matching_balances_covariates_between_ventilated_stays_and_controls(
    fitted, sample
):
    result_pdf = fitted("ventilation_matched_controls", sample).toPandas()
    covariates_pdf = first_day_table(
        sample, "value_first", jobs.PROPENSITY_VARIABLES, result_pdf.icustay_id
    )
    ages_sql = inline_dependencies(
        "-- uses: cohort\nSELECT icustay_id, age_adjusted FROM cohort"
    )
    covariates_pdf = covariates_pdf.join(
        connect(sample).sql(ages_sql).df().set_index("icustay_id")
    )
    pairs_pdf = result_pdf.dropna()
    assert len(pairs_pdf) >= 0.95 * result_pdf.treated.sum()
    mean_diffs = (
        covariates_pdf.loc[pairs_pdf.icustay_id].mean()
        - covariates_pdf.loc[pairs_pdf.match_icustay_id].mean()
    )
    assert (mean_diffs.abs() <= 0.15 * covariates_pdf.std()).all()


@pytest.mark.usefixtures("either_size")
def test_nearest_control_matches_brute_force_search(spark):
    rng = random.Random(3)
    stays = [
        (n, rng.random() < 0.85, rng.randint(0, 64) / 64)
        for n in rng.sample(range(999), 120)
    ]

    def find_nearest_control(propensity):
        distance, control_id = min(
            (abs(p - propensity), n) for n, treated, p in stays if not treated
        )
        return control_id if distance <= 0.05 else None

    scored_df = create_df(
        spark, "icustay_id long, treated boolean, propensity double", stays
    )
    expected = [
        (n, treated, p, find_nearest_control(p) if treated else None)
        for n, treated, p in stays
    ]
    assert_rows_equal(matching.match_nearest_controls(scored_df, 0.05), expected)


def test_maps_items_with_misspelled_or_masked_labels_to_variables(spark, samples):
    dataset = Dataset(spark, str(samples / "sf0.01"))
    masked_labels = dict(
        to_sorted_rows(
            dataset.ranged_items.where("NOT is_label_pick").select("itemid", "label")
        )
    )
    label_col = when(~col("itemid").isin(*masked_labels), col("label"))
    suggestions_pdf = item_mapping.suggest_variables(
        concatenate(dataset.chart_events(), dataset.lab_events()),
        dataset.raw["d_items"].withColumn("label", label_col),
        dataset.raw["variable_ranges"],
    ).toPandas()

    likely_pdf = suggestions_pdf[suggestions_pdf.confidence == "likely"].dropna(
        subset="label"
    )
    assert dict(zip(likely_pdf.label, likely_pdf.variable, strict=True)) == {
        "Pulse Rate": "Pulse rate",
        "Breathing rate ": "Breathing rate",
        "Blood  sugar": "Blood sugar",
        "BODY WEIGHT": "Body weight",
    }
    eval_pdf = suggestions_pdf[
        suggestions_pdf.itemid.isin(masked_labels) & (suggestions_pdf.value_count >= 30)
    ]
    assert len(eval_pdf) >= 15
    assert (eval_pdf.variable == eval_pdf.itemid.map(masked_labels)).mean() >= 0.9
    assert (
        suggestions_pdf[~suggestions_pdf.itemid.isin(masked_labels)]
        .variable.notna()
        .mean()
        < 0.02
    )


@pytest.mark.usefixtures("at_scale")
def test_replaced_share_counts_exact_values_across_all_units(spark):
    readings = (
        [(1, "hPa", 1005.5)] * 50 + [(2, "hPa", 1000.0)] * 51 + [(2, "HPA", -1.0)] * 49
    )
    suggestions_df = item_mapping.suggest_variables(
        create_df(spark, "itemid long, valueuom string, value double", readings),
        create_df(spark, schemas.ITEMS, [(1, "Air Pressure"), (2, "AIR PRESSURE")]),
        create_df(spark, schemas.RANGES, [("Air pressure", 0, 900, 1000, 1006, 2000)]),
    )
    assert_rows_equal(
        suggestions_df.select("itemid", "replaced_share", "confidence"),
        [(1, 0.0, "possible"), (2, 0.49, "conflict")],
    )


def test_suggestions_include_every_item_without_a_range(spark, awkward, empty):
    suggestions_df = jobs.suggest_item_variables(spark, awkward).select(
        "itemid", "variable"
    )
    assert [itemid for itemid, _ in to_sorted_rows(suggestions_df)] == [3, 8, 9]
    assert_rows_equal(
        suggestions_df.where("itemid <> 8"), [(3, "Pulse rate"), (9, "Pulse rate")]
    )
    assert jobs.suggest_item_variables(spark, empty).isEmpty()
