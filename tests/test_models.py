"""Validate models against dense reference solutions or by their error on held-out studies."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from herdpool.models import diet_types, efficiency, intake, methane, mixed, visits
from herdpool.models.store import load_model
from herdpool.queries import analysis
from herdpool.queries.definitions import with_views
from herdpool.sources.tables import read_pool, read_table
from herdpool.storage.versions import read_published
from herdpool.template import FEEDER_SHEET, NUTRIENT_SHEET
from tests.support import (
    assert_same_table,
    utc_timestamp,
    make_df,
    collect_sorted,
    run_sql,
    table,
)

ANIMAL_MEANS_SQL = """-- uses: readings, intakes
SELECT study_seq, animal_id, ((study_seq % 5 + 5) % 5)::INT AS fold, ch4_observed, dmi_mean
FROM (SELECT study_seq, animal_id, avg(ch4) AS ch4_observed FROM readings GROUP BY ALL)
JOIN (SELECT study_seq, animal_id, avg(dmi_kg) AS dmi_mean FROM intakes GROUP BY ALL) USING (study_seq, animal_id)
"""

MILK_DAYS_SQL = """-- uses: intakes
SELECT study_seq, animal_id, record_date, avg(dmi_kg) AS dmi_observed, avg(dmi_kg) IS NULL AS imputed
FROM production_records p LEFT JOIN intakes USING (study_seq, animal_id, record_date)
WHERE p.sheet = 'Milk' AND milk_kg > 0 AND milk_kg <= 100 AND animal_id IS NOT NULL AND record_date IS NOT NULL
GROUP BY ALL
"""

GROWING_ANIMALS_SQL = """-- uses: weighings
WITH eaten AS (
  SELECT study_seq, animal_id, record_date, arg_max(dmi_kg, row_id) AS dmi_kg FROM intake_records
  WHERE sheet = 'IntakePerDay' AND dmi_kg > 0 AND dmi_kg <= 50 AND record_date IS NOT NULL GROUP BY ALL
), milked AS (
  SELECT study_seq, animal_id, record_date, arg_max(milk_kg, row_id) AS milk_kg FROM production_records
  WHERE sheet = 'Milk' AND milk_kg > 0 AND milk_kg <= 100 AND record_date IS NOT NULL GROUP BY ALL
)
SELECT study_seq, animal_id, dmi_mean, coalesce(milk_mean, 0) AS milk_mean, metabolic_weight, gain_kg_per_day
FROM (
  SELECT study_seq, animal_id, avg(weight_kg) ** 0.75 AS metabolic_weight,
    regr_slope(weight_kg, record_date - DATE '2024-01-01') AS gain_kg_per_day
  FROM weighings GROUP BY ALL HAVING count(*) > 1
)
JOIN (SELECT study_seq, animal_id, avg(dmi_kg) AS dmi_mean FROM eaten GROUP BY ALL) USING (study_seq, animal_id)
LEFT JOIN (SELECT study_seq, animal_id, avg(milk_kg) AS milk_mean FROM milked GROUP BY ALL) USING (study_seq, animal_id)
"""


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def area_under_curve(labelled) -> float:
    is_positive = labelled.reviewer_ok.astype(bool)
    return (labelled.p_ok.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("source", ["data_dir", "messy_dir"])
def test_time_adjustment_matches_penalised_least_squares(spark, request, source):
    source_dir = request.getfixturevalue(source)
    sql = f"-- uses: readings\nSELECT *, hour(utc_time) AS hour FROM readings WHERE sheet = '{FEEDER_SHEET}'"
    expected = []
    for study, pdf in (
        run_sql(source_dir, with_views(sql)).to_pandas().groupby("study_seq")
    ):
        animals, index = np.unique(pdf.animal_id, return_inverse=True)
        design = np.block(
            [
                [np.eye(len(animals))[index], np.eye(24)[pdf.hour]],
                [np.zeros((24, len(animals))), np.eye(24)],
            ]
        )
        coefficients = np.linalg.lstsq(design, np.append(pdf.ch4, np.zeros(24)))[0]
        for animal, intercept in zip(animals, coefficients):
            animal_ch4 = pdf.ch4[pdf.animal_id == animal]
            expected.append(
                (
                    study,
                    animal,
                    len(animal_ch4),
                    pytest.approx(animal_ch4.mean()),
                    pytest.approx(intercept, rel=1e-9),
                )
            )
    assert (
        collect_sorted(analysis.time_adjusted_emissions(spark, source_dir)) == expected
    )


def dense_fit(
    pdf, study_variance: float, residual_variance: float
) -> tuple[float, np.ndarray]:
    """Return the restricted log-likelihood and the generalised least-squares coefficients."""
    studies = pdf.study_seq.to_numpy()
    y = pdf.ch4_observed.to_numpy()
    design = np.column_stack([np.ones(len(y)), pdf.dmi_mean])
    covariance = study_variance * (
        studies[:, None] == studies
    ) + residual_variance * np.eye(len(y))
    precision = np.linalg.inv(covariance)
    information = design.T @ precision @ design
    coefficients = np.linalg.solve(information, design.T @ precision @ y)
    residuals = y - design @ coefficients
    penalty = np.linalg.slogdet(covariance)[1] + np.linalg.slogdet(information)[1]
    return -(penalty + residuals @ precision @ residuals) / 2, coefficients


def test_mixed_model_maximises_restricted_likelihood(spark, data_dir, folder):
    estimates = analysis.methane_mixed_model(spark, data_dir, folder)
    pdf = run_sql(data_dir, with_views(ANIMAL_MEANS_SQL)).to_pandas()
    model = load_model(spark, f"{folder}/model")
    assert collect_sorted(estimates) == sorted(
        (term, model[term], len(pdf), pdf.study_seq.nunique()) for term in mixed.TERMS
    )
    variances = np.array([model["study_variance"], model["residual_variance"]])
    max_log_likelihood, coefficients = dense_fit(pdf, *variances)
    assert [model["intercept"], model["slope"]] == pytest.approx(coefficients, rel=1e-8)
    for step in 1e-4 * np.array([[1, 0], [-1, 0], [0, 1], [0, -1]]):
        assert dense_fit(pdf, *(variances * (1 + step)))[0] < max_log_likelihood


def test_mixed_model_reduces_to_ols_without_between_study_variance(spark):
    values = [
        (study, x, 10 + 2 * x + error)
        for study in range(4)
        for x, error in [(1.0, 1), (2.0, -2), (3.0, 1)]
    ]
    model = mixed.fit_random_intercepts(
        make_df(spark, "study_seq int, x double, y double", values), "x", "y"
    )
    assert [model[term] for term in mixed.TERMS] == pytest.approx([10, 2, 0, 24 / 10])


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([(1, x, x * x) for x in range(9)], id="one study"),
        pytest.param([(x, x, x * x) for x in range(9)], id="one animal per study"),
        pytest.param([(x % 3, 20.1, x * x) for x in range(9)], id="constant intake"),
        pytest.param([(x % 3, x, 2 * x + 1) for x in range(9)], id="exact line"),
        pytest.param(
            [(x % 3, x, 2 * x + x % 3) for x in range(9)],
            id="exact line within studies",
        ),
        pytest.param(
            [(x % 2, x % 2, x * x) for x in range(9)],
            id="slope confounded with two studies",
        ),
    ],
)
def test_mixed_model_estimates_are_null_for_degenerate_data(spark, values):
    model = mixed.fit_random_intercepts(
        make_df(spark, "study_seq int, x double, y double", values), "x", "y"
    )
    assert [model[term] for term in mixed.TERMS] == [None] * 4 and model[
        "n_animals"
    ] == 9


def test_methane_model_outperforms_linear_intake_baseline(spark, data_dir, folder):
    predictions = analysis.methane_prediction(spark, data_dir, folder)
    assert_same_table(
        predictions.drop("ch4_predicted").toArrow(),
        run_sql(data_dir, with_views(ANIMAL_MEANS_SQL)),
    )
    pdf, baseline_errors = predictions.toPandas(), []
    for fold, n_rows, reported_rmse, _ in collect_sorted(
        read_published(spark, folder, "fold_errors")
    ):
        held_out = pdf[pdf.fold == fold]
        train = pdf[pdf.fold != fold]
        baseline = np.polyfit(train.dmi_mean, train.ch4_observed, 1)
        baseline_errors += list(
            np.polyval(baseline, held_out.dmi_mean) - held_out.ch4_observed
        )
        assert (n_rows, reported_rmse) == (
            len(held_out),
            pytest.approx(rmse(held_out.ch4_predicted - held_out.ch4_observed)),
        )
    assert rmse(pdf.ch4_predicted - pdf.ch4_observed) < 0.95 * rmse(baseline_errors)

    profiles = methane.build_animal_profiles(read_pool(spark, data_dir))
    saved_model = load_model(spark, f"{folder}/model"), read_published(
        spark, f"{folder}/model", "treatment_effects"
    )
    scored = methane.apply_methane_model(profiles, *saved_model).toPandas()
    joined = pdf.drop(columns="ch4_predicted").merge(
        scored, on=["study_seq", "animal_id"]
    )
    assert rmse(joined.ch4_predicted - joined.ch4_observed) < rmse(
        pdf.ch4_predicted - pdf.ch4_observed
    )


@pytest.mark.parametrize(
    ("predict", "source", "label", "altered"),
    [
        (
            lambda pool: methane.predict_methane(pool)[0].select(
                "fold", "animal_id", "ch4_predicted"
            ),
            "gas_measurements",
            "ch4",
            "if(ch4 <= 1500, ch4 / 2, ch4)",
        ),
        (
            lambda pool: visits.score_visits(pool["gas_measurements"])[0].drop(
                "reviewer_ok"
            ),
            "gas_measurements",
            "reviewer_ok",
            "NOT reviewer_ok",
        ),
        (
            lambda pool: intake.impute_intake(
                pool["production_records"], pool["intake_records"]
            ).select("fold", "animal_id", "record_date", "dmi_predicted"),
            "intake_records",
            "dmi_kg",
            "NULL",
        ),
    ],
)
def test_no_label_leakage_from_held_out_fold(
    spark, messy_dir, predict, source, label, altered
):
    pool = read_pool(spark, messy_dir)
    perturbed = pool[source].withColumn(
        label, expr(f"if(study_seq % 5 = 0, {altered}, {label})")
    )
    before = predict(pool)
    after = predict(pool | {source: perturbed})
    assert_same_table(
        after.where("fold = 0").toArrow(), before.where("fold = 0").toArrow()
    )
    assert collect_sorted(after.where("fold = 1")) != collect_sorted(
        before.where("fold = 1")
    )


def test_visit_scores_meet_auc_and_calibration_thresholds(spark, data_dir, folder):
    scored = analysis.visit_review_classifier(spark, data_dir, folder)
    sql = f"""SELECT DISTINCT row_id, (study_seq % 5)::INT AS fold, reviewer_ok
        FROM gas_measurements WHERE sheet = '{FEEDER_SHEET}'"""
    assert_same_table(scored.drop("p_ok").toArrow(), run_sql(data_dir, sql))
    pdf = scored.toPandas()
    labelled = pdf.dropna()
    is_positive = labelled.reviewer_ok.astype(bool)
    assert pdf.p_ok.between(0, 1).all()
    assert (
        area_under_curve(labelled) > 0.82
        and abs(labelled.p_ok.mean() - is_positive.mean()) < 0.01
    )

    gas = read_table(spark, data_dir, "gas_measurements")
    joined = pdf.merge(
        visits.apply_visit_model(gas, load_model(spark, f"{folder}/model")).toPandas(),
        on="row_id",
    )
    assert len(joined) == len(pdf) and rmse(joined.p_ok_x - joined.p_ok_y) < 0.05


def test_folds_without_training_rows_use_fallback_predictions(spark):
    visit_records = [{"study_seq": 1, "reviewer_ok": True}, {"study_seq": 2}]
    scored, _ = visits.score_visits(
        table(spark, "gas_measurements", visit_records, sheet=FEEDER_SHEET)
    )
    assert collect_sorted(scored, "row_id", "p_ok") == [(1, 0.5), (2, pytest.approx(1))]

    animal_day = {"animal_id": 1, "record_date": date(2024, 1, 1)}
    milk = table(
        spark,
        "production_records",
        [{"study_seq": 1}, {"study_seq": 2}],
        sheet="Milk",
        milk_kg=30.0,
        **animal_day,
    )
    intakes = table(
        spark,
        "intake_records",
        [{"study_seq": 1}],
        sheet="IntakePerDay",
        dmi_kg=24.0,
        **animal_day,
    )
    assert collect_sorted(
        intake.impute_intake(milk, intakes), "study_seq", "dmi_predicted"
    ) == [(1, 20.0), (2, 24.0)]


def test_intake_imputation_fills_nulls_and_outperforms_mean_baseline(spark, data_dir):
    imputed = analysis.intake_imputation(spark, data_dir)
    expected = run_sql(data_dir, with_views(MILK_DAYS_SQL))
    assert_same_table(imputed.select(expected.column_names).toArrow(), expected)
    pdf = imputed.toPandas()
    observed = pdf.dropna()
    assert pdf.dmi_predicted.between(0, 50, inclusive="right").all()
    assert (pdf.dmi_filled == pdf.dmi_observed.fillna(pdf.dmi_predicted)).all()
    assert (
        rmse(observed.dmi_predicted - observed.dmi_observed)
        < 0.8 * observed.dmi_observed.std()
    )


def test_diet_clusters_are_compact_deterministic_and_saved(spark, data_dir, folder):
    clustered = analysis.diet_clusters(spark, data_dir, folder)
    pdf = clustered.toPandas()
    nutrients = pdf[["cp", "ee", "starch"]]
    standardised = (nutrients - nutrients.mean()) / nutrients.std(ddof=0)
    centroids = standardised.groupby(pdf.cluster_no).mean()
    distances = np.linalg.norm(
        standardised.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert list(distances.argmin(axis=1) + 1) == list(pdf.cluster_no)
    assert list(pdf.distance) == pytest.approx(distances.min(axis=1))
    assert (pdf.distance**2).sum() < 0.1 * (standardised**2).to_numpy().sum()
    assert np.allclose(load_model(spark, f"{folder}/model")["centres"], centroids)

    repartitioned, _ = diet_types.cluster_diets(
        read_table(spark, data_dir, "diet_entries").repartition(5)
    )
    assert_same_table(repartitioned.toArrow(), clustered.toArrow())


@pytest.mark.parametrize(
    "proteins",
    [[15.0] * 3, [10.0, 20.0, 20.0], [15.0] * 200 + [15.1, 15.2, 15.3, 39.0]],
)
def test_up_to_k_distinct_diets_get_separate_clusters(spark, proteins):
    records = [
        {"diet_code": str(i), "component": component, "amount": amount}
        for i, protein in enumerate(proteins)
        for component, amount in (("CP", protein), ("EE", 0.1), ("starch", 20.0))
    ]
    clustered, _ = diet_types.cluster_diets(
        table(spark, "diet_entries", records, study_seq=1, sheet=NUTRIENT_SHEET)
    )
    expected = [
        (i, protein) for i, protein in enumerate(sorted(set(proteins)), start=1)
    ]
    assert collect_sorted(clustered.select("cluster_no", "cp").distinct()) == expected


def test_diet_clustering_raises_if_not_converged(spark):
    nutrients = np.random.default_rng(0).uniform(1, 15, (400, 3)).tolist()
    records = [
        {"diet_code": str(i), "component": component, "amount": amount}
        for i, amounts in enumerate(nutrients)
        for component, amount in zip(("CP", "EE", "starch"), amounts)
    ]
    with pytest.raises(RuntimeError, match="not settled"):
        diet_types.cluster_diets(
            table(spark, "diet_entries", records, study_seq=1, sheet=NUTRIENT_SHEET),
            max_passes=1,
        )


def test_estimates_separate_effects_for_200_treatments(spark):
    day = date(2024, 1, 1)
    yields = {str(i): 20.0 + (8 if i % 2 else -8) for i in range(200)}
    animals = [
        {
            "study_seq": study,
            "animal_id": i,
            "treatment_group": name,
            "treatment": name,
            "ch4": 20 * yields[name],
        }
        for study in range(10)
        for i, name in enumerate(yields)
    ]
    pool = {
        "animals": table(spark, "animals", animals),
        "trial_periods": table(spark, "trial_periods", animals, period_start=day),
        "intake_records": table(
            spark,
            "intake_records",
            animals,
            sheet="IntakePerDay",
            record_date=day,
            dmi_kg=20.0,
        ),
        "gas_measurements": table(
            spark, "gas_measurements", animals, measured_at=utc_timestamp("2024-01-01")
        ),
        **{
            name: table(spark, name, [])
            for name in ("diet_entries", "production_records")
        },
    }
    predictions, _, effects = methane.predict_methane(pool)
    # The shrinkage factor is n / (n + 5), with n = 10 animals per treatment, or 8 when a fold is held out.
    assert dict(collect_sorted(effects)) == pytest.approx(
        {name: (ch4_yield - 20) * 10 / 15 for name, ch4_yield in yields.items()}
    )
    pdf = predictions.toPandas()
    assert list(pdf.ch4_predicted) == pytest.approx(
        list(400 + (pdf.ch4_observed - 400) * 8 / 13)
    )


def test_visit_classifier_is_robust_to_feature_rescaling(spark, data_dir):
    gas = read_table(spark, data_dir, "gas_measurements")
    rescaled = gas.withColumns(
        {"airflow": col("airflow") * 60, "duration_s": col("duration_s") + 180}
    )
    assert area_under_curve(visits.score_visits(rescaled)[0].toPandas().dropna()) > 0.82


def test_mixed_model_fits_when_between_study_variance_dominates(spark):
    errors = [(1.0, 1e-3), (2.0, -2e-3), (3.0, 1e-3)]
    values = [
        (study, x, 100.0 * study + 2 * x + error)
        for study in range(4)
        for x, error in errors
    ]
    model = mixed.fit_random_intercepts(
        make_df(spark, "study_seq int, x double, y double", values), "x", "y"
    )
    assert [model[term] for term in mixed.TERMS] == pytest.approx(
        [150, 2, 50_000 / 3, 24e-6 / 7], rel=1e-4
    )


@pytest.mark.parametrize("source", ["data_dir", "messy_dir"])
def test_residual_intake_matches_dense_least_squares(spark, request, source):
    source_dir = request.getfixturevalue(source)
    actual = analysis.feed_efficiency(spark, source_dir)
    expected = run_sql(source_dir, with_views(GROWING_ANIMALS_SQL))
    assert_same_table(actual.select(expected.column_names).toArrow(), expected)
    pdf = actual.toPandas()
    study_dummies = pdf.study_seq.to_numpy()[:, None] == pdf.study_seq.unique()
    design = np.column_stack(
        [study_dummies, pdf[["milk_mean", "metabolic_weight", "gain_kg_per_day"]]]
    )
    fitted = design @ np.linalg.lstsq(design, pdf.dmi_mean)[0]
    assert np.allclose(pdf.dmi_expected, fitted) and np.allclose(
        pdf.residual_intake, pdf.dmi_mean - fitted
    )


def test_expected_intake_is_computed_when_slopes_are_unidentifiable(spark):
    weight_records = [
        {"animal_id": animal, "record_date": date(2024, 1, day)}
        for animal in (1, 2)
        for day in (1, 8)
    ]
    production = table(
        spark,
        "production_records",
        weight_records,
        study_seq=1,
        sheet="BodyWeight",
        weight_kg=600.1,
    )
    intake_records = [
        {**row, "dmi_kg": 20.0 + 2 * row["animal_id"]} for row in weight_records
    ]
    actual = efficiency.residual_feed_intake(
        table(
            spark, "intake_records", intake_records, study_seq=1, sheet="IntakePerDay"
        ),
        production,
    )
    assert collect_sorted(actual, "animal_id", "dmi_expected", "residual_intake") == [
        (1, 23.0, -1.0),
        (2, 23.0, 1.0),
    ]
