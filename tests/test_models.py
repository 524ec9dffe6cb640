"""Test the models on simulated data against dense reference implementations and the true parameters."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aidloom.analysis import effects, patterns
from aidloom.errors import ConvergenceError
from aidloom.models import fit as fits
from aidloom.models.bootstrap import bootstrap_differences, resample_clusters
from aidloom.models.components import Components, fit_components
from aidloom.models.imputation import generate_imputations, pool_fits
from aidloom.models.linear import fit_with_entity_effects, remove_two_way_effects
from aidloom.models.logit import fit_logit
from aidloom.models.multilevel import fit_multilevel
from aidloom.models.shares import fit_inflated_share
from aidloom.operators.series import Series
from aidloom.storage.scratch import materialize
from tests import dense
from tests.support import at, source

SERIES = Series(["id"])


@pytest.fixture
def random():
    return np.random.default_rng(11)


def simulate_panel(rng, n_entities, n_years):
    """Simulate an unbalanced panel with two predictors, where ``a`` correlates with the entity effect ``level``."""
    panel = pd.DataFrame(
        itertools.product(range(n_entities), range(n_years)), columns=["id", "year"]
    )
    panel["level"] = rng.normal(size=n_entities)[panel.id]
    panel["a"] = 0.5 * panel.level + rng.normal(size=len(panel))
    panel["b"] = 0.5 * panel.a + rng.normal(size=len(panel))
    return panel[rng.random(len(panel)) < 0.85].reset_index(drop=True)


def test_entity_effects_match_dummy_variable_regression(spark, random):
    panel = simulate_panel(random, 30, 8)
    panel["y"] = (
        3 * panel.level + 2 * panel.a - panel.b + random.normal(size=len(panel))
    )
    fit = fit_with_entity_effects(spark.createDataFrame(panel), "y", ["a", "b"], SERIES)
    estimates, std_errors = dense.least_squares_with_dummies(
        panel[["a", "b"]].to_numpy(), panel.y.to_numpy(), panel.id
    )
    assert fit.estimates == pytest.approx(estimates)
    assert np.sqrt(np.diag(fit.covariance)) == pytest.approx(std_errors)
    assert (fit.n_obs, fit.n_groups) == (len(panel), 30)


def test_aid_regression_drops_non_finite_values_and_respects_year_gaps(spark, random):
    terms = list(effects.TERMS_WITH_TREND)
    keys = simulate_panel(random, 25, 12)
    panel = pd.DataFrame(
        random.normal(size=(len(keys), 11)), columns=[*terms, "total_oda_log"]
    )
    panel = panel.mask(random.random(panel.shape) < 0.01).mask(
        random.random(panel.shape) < 0.01, -np.inf
    )
    panel = panel.assign(gwcode=keys.id, year=keys.year + 2014)
    lead_outcomes = panel[["gwcode", "year", "total_oda_log"]].assign(
        year=panel.year - 1
    )
    sample = (
        panel.drop(columns="total_oda_log").merge(lead_outcomes).query("year <= 2023")
    )
    sample = sample[np.isfinite(sample).all(axis=1)]

    actual = (
        effects.fit_total_aid_regression(spark.createDataFrame(panel))
        .rows.toPandas()
        .set_index("term")
        .loc[terms]
    )
    x = sample[terms].to_numpy()
    y = sample.total_oda_log.to_numpy()
    expected = dense.least_squares_with_dummies(x, y, sample.gwcode)
    assert actual[["estimate", "std_error"]].to_numpy().T == pytest.approx(
        np.array(expected)
    )
    assert set(actual.n_obs) == {len(sample)}


def test_rank_deficient_design_returns_no_estimates(spark, random):
    df = spark.createDataFrame(simulate_panel(random, 10, 7)).withColumn(
        "c", F.col("a") * 0.3 + F.col("level")
    )
    for input_df, terms in [
        (df, ["a", "level"]),
        (df, ["a", "c"]),
        (df.limit(0), ["a"]),
    ]:
        fit = fit_with_entity_effects(input_df, "b", terms, SERIES)
        assert fit.status == fits.NOT_UNIQUE
        assert fit.coefficients(spark).first()[1:3] == (None, None)


def test_two_way_residuals_match_dummy_variable_regression(spark, random):
    staggered_keys = [
        (entity, entity + offset) for entity in range(6) for offset in range(3)
    ]
    edge_case_keys = [(20, 50), (20, 51), (21, 50), (21, 51), (22, 60), (23, 3)]
    panel = pd.DataFrame(staggered_keys + edge_case_keys, columns=["id", "year"])
    panel["x"] = random.random(len(panel))
    result = remove_two_way_effects(
        spark.createDataFrame(panel), "x", SERIES
    ).toPandas()
    design = np.hstack(
        [dense.one_hot_encode(result.id), dense.one_hot_encode(result.year)]
    )
    assert result.fitted.to_numpy() == pytest.approx(
        design @ np.linalg.pinv(design) @ result.x, abs=1e-8
    )
    with pytest.raises(ConvergenceError):
        remove_two_way_effects(
            spark.createDataFrame(panel), "x", SERIES, max_iterations=1
        )
    assert (
        remove_two_way_effects(
            spark.createDataFrame(panel).limit(0), "x", SERIES
        ).count()
        == 0
    )


def test_logit_converges_for_fractional_outcomes(spark, random):
    panel = simulate_panel(random, 40, 8)
    panel["y"] = dense.logistic(
        panel.a - panel.b - 2 + random.normal(size=len(panel))
    ).round(1)
    panel["b"] = 2000 + 100 * panel.b
    fit = fit_logit(spark.createDataFrame(panel), "y", ["a", "b"])
    assert dense.logit_gradient(
        panel[["a", "b"]].to_numpy(), panel.y, fit.estimates
    ) == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize(
    "x, y, status",
    [
        ([1, 2, 3, 4], [0, 0, 1, 1], fits.NO_FINITE_MAXIMUM),
        ([0, 0, 1, 1], [0, 1, 1, 1], fits.NO_FINITE_MAXIMUM),
        ([1, 2, 3, 4], [0, 0, 0, 0], fits.NO_FINITE_MAXIMUM),
        ([3, 3, 3, 3], [0, 1, 0, 1], fits.NOT_UNIQUE),
    ],
    ids=["separated", "partly separated", "one outcome", "constant term"],
)
def test_logit_reports_no_unique_finite_maximum(spark, x, y, status):
    fit = fit_logit(
        spark.createDataFrame(pd.DataFrame({"x": x, "y": y}, dtype=float)), "y", ["x"]
    )
    assert (fit.status, fit.estimates) == (status, None)


def test_resampling_preserves_cluster_count_for_small_and_large_groups(spark):
    clusters_df = materialize(
        spark.range(120_003).select("id", (F.col("id") < 3).alias("few"))
    )
    resamples = resample_clusters(
        clusters_df, "few", "id", resamples=3, seed=0
    ).groupBy("few", "resample")
    stats = resamples.agg(F.count("*"), F.count_distinct("id") / F.count("*")).collect()
    assert (
        sorted((is_small, size) for is_small, _, size, _ in stats)
        == [(False, 120_000)] * 3 + [(True, 3)] * 3
    )
    assert [ratio for is_small, *_, ratio in stats if not is_small] == pytest.approx(
        [1 - 1 / np.e] * 3, abs=0.01
    )


def test_bootstrap_matches_numpy_reference(spark, random):
    panel = simulate_panel(random, 80, 6).assign(
        y=lambda df: df.level + df.b, kind="mixed"
    )
    input_df = spark.createDataFrame(
        pd.concat([panel, panel.assign(kind="all treated", a=1.0)])
    )

    def run_bootstrap(n_partitions):
        args = (input_df.repartition(n_partitions), "kind", "id", "y", F.col("a") > 0)
        return sorted(bootstrap_differences(*args).collect())

    weights = random.multinomial(80, np.full(80, 1 / 80), 20_000)[:, panel.id]
    masks = (panel.a > 0, panel.a <= 0)
    treated, control = (
        weights[:, mask] @ panel.y[mask] / weights[:, mask].sum(axis=1)
        for mask in masks
    )
    all_treated, mixed = run_bootstrap(1)
    assert all_treated == ("all treated", 80, None, None, None, None)
    assert mixed.difference == pytest.approx(
        panel.y[panel.a > 0].mean() - panel.y[panel.a <= 0].mean()
    )
    assert mixed.std_error == pytest.approx((treated - control).std(), rel=0.1)
    assert 0.01 < (treated - control < mixed.ci_low).mean() < 0.045
    assert 0.01 < (treated - control > mixed.ci_high).mean() < 0.045
    assert run_bootstrap(5)[1][1:] == pytest.approx(mixed[1:])


def make_governance_profiles(spark, points):
    rows = [
        dict(zip(patterns.PROFILE_FEATURES, point), country_id=i)
        for i, point in enumerate(points)
    ]
    return source(
        spark,
        "governance",
        [*rows, {"country_id": -1, "v2x_polyarchy": 0.5}],
        year=2000,
    )


def test_clustering_detects_small_cluster_in_imbalanced_data(spark, random):
    sizes = [2500, 2000, 1500, 6]
    centres = [0.2, 0.4, 0.6, 0.95]
    clusters = [
        centre + 0.02 * random.normal(size=(size, 5))
        for size, centre in zip(sizes, centres)
    ]
    result = patterns.cluster_regimes(
        make_governance_profiles(spark, np.vstack(clusters).tolist())
    ).rows.toPandas()
    true_inertia = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert (result.centre_distance**2).sum() <= 1.25 * true_inertia
    assert result.groupby("cluster_no").size().tolist() == sizes


def test_clustering_matches_brute_force_optimum(spark, random):
    points = random.random((8, 5))

    def compute_inertia(labels):
        return sum(
            ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
            for k in set(labels)
        )

    min_inertia = min(
        compute_inertia(np.array([0, *labels]))
        for labels in itertools.product(range(4), repeat=7)
    )
    result = patterns.cluster_regimes(
        make_governance_profiles(spark, points.tolist())
    ).rows.toPandas()
    assert (result.centre_distance**2).sum() == pytest.approx(min_inertia)
    assert result.groupby("cluster_no").v2x_polyarchy.mean().is_monotonic_increasing


def test_outliers_form_separate_clusters(spark, random):
    points = [
        *(random.random((12_000, 5)) * 0.01).tolist(),
        [50.0] * 5,
        [100.0] * 5,
        [200.0] * 5,
    ]
    sizes_df = (
        patterns.cluster_regimes(make_governance_profiles(spark, points))
        .rows.groupBy("cluster_no")
        .count()
    )
    assert sorted(sizes_df.collect()) == [(1, 12_000), (2, 1), (3, 1), (4, 1)]


@pytest.mark.parametrize("levels", [[], [0.1] * 3, [0.7, 0.1, 0.1, 0.1]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, levels):
    rows = patterns.cluster_regimes(
        make_governance_profiles(spark, [[level] * 5 for level in levels])
    ).rows.collect()
    assert sorted(row.cluster_no for row in rows) == sorted(
        1 + (level > 0.5) for level in levels
    )


def test_principal_components_match_svd(spark, random):
    panel = simulate_panel(random, 20, 5).assign(constant=0.1)
    features = ["level", "a", "b", "constant"]
    df = spark.createDataFrame(panel)
    restored_model = Components.from_table(
        fit_components(df, features, ["a", "b"]).to_table(spark)
    )
    scores = restored_model.score(df).toPandas().sort_values(["id", "year"])
    standardized = ((panel - panel.mean()) / panel.std())[features[:3]].to_numpy()
    loadings = np.linalg.svd(standardized, full_matrices=False)[2][:2]
    loadings *= np.sign([[loadings[0, 1]], [loadings[1, 2]]])
    assert scores[["pc1", "pc2"]].to_numpy() == pytest.approx(standardized @ loadings.T)
    assert fit_components(df.limit(2), features, ["a", "b"]) is None


def test_classifier_handles_no_usable_training_data(spark):
    rows = [{"activity_id": 1, "project_title": "Made-up title"}, {"activity_id": 2}]
    scored_df = patterns.predict_contentious_from_text(
        source(spark, "aid_activities", rows, reported_at=at("2000-01-01"))
    ).rows
    assert [row.probability for row in scored_df.collect()] == pytest.approx([0.5, 0.5])


@pytest.mark.parametrize("binary", [False, True], ids=["amount", "yes or no"])
def test_multilevel_model_recovers_fixed_and_random_effects(spark, random, binary):
    panel = simulate_panel(random, 300, 35)
    intercepts = random.normal(0, 1.0, 300)
    slopes = random.normal(0, 0.5, 300)
    linear_predictor = (
        0.5 + intercepts[panel.id] + (slopes[panel.id] - 0.8) * panel.a + 0.3 * panel.b
    )
    noise = (
        random.logistic(size=len(panel))
        if binary
        else random.normal(0, 0.7, len(panel))
    )
    panel["y"] = linear_predictor + noise > 0 if binary else linear_predictor + noise
    result = fit_multilevel(
        spark.createDataFrame(panel), "y", "id", ["a"], ["b"], binary
    ).toPandas()

    summary = result[result.level != "entity"].set_index(["level", "term"])
    expected = {
        ("population", "a"): -0.8,
        ("population", "b"): 0.3,
        ("spread", "intercept"): 1.0,
        ("spread", "a"): 0.5,
    }
    for key, value in (
        expected if binary else expected | {("spread", "residual"): 0.7}
    ).items():
        assert abs(summary.estimate[key] - value) < 3 * summary.posterior_sd[key] < 0.2
    entity_slopes = result[
        (result.level == "entity") & (result.term == "a")
    ].sort_values("id")
    assert (
        0.9
        < ((entity_slopes.ci_low < slopes) & (slopes < entity_slopes.ci_high)).mean()
        < 0.99
    )


def test_multilevel_estimates_are_finite_for_degenerate_data(spark, random):
    df = spark.createDataFrame(simulate_panel(random, 2, 4).assign(y=True, b=1.0))
    result = fit_multilevel(df, "y", "id", ["a"], ["b"], binary=True).toPandas()
    assert np.isfinite(result[["estimate", "posterior_sd"]].to_numpy()).all()
    assert (
        fit_multilevel(df.limit(0), "y", "id", ["a"], ["b"], binary=True).count() == 0
    )


def test_inflated_share_model_recovers_components_and_marginal_effect(spark, random):
    panel = simulate_panel(random, 300, 30)

    def compute_components(a):
        return dense.logistic(0.5 * a), dense.logistic(a - 1), dense.logistic(-0.4 * a)

    def compute_expected_share(a):
        p_boundary, p_one, beta_mean = compute_components(a)
        return (p_boundary * p_one + (1 - p_boundary) * beta_mean).mean()

    p_boundary, p_one, beta_mean = compute_components(panel.a)
    draws = random.random((2, len(panel)))
    panel["y"] = np.where(
        draws[0] < p_boundary,
        draws[1] < p_one,
        random.beta(8 * beta_mean, 8 * (1 - beta_mean)),
    )
    result = fit_inflated_share(spark.createDataFrame(panel), "y", ["a"], ["id"])
    marginal_effect = (
        compute_expected_share(panel.a + 1e-4) - compute_expected_share(panel.a)
    ) / 1e-4
    for fit, expected in zip(
        result.values(), [0.5, 1.0, -0.4, marginal_effect], strict=True
    ):
        assert (
            abs(fit.estimates[-1] - expected)
            < 3 * np.sqrt(fit.covariance[-1, -1])
            < 0.2
        )


def test_imputation_removes_complete_case_bias(spark, random):
    panel = simulate_panel(random, 150, 34)
    panel["y"] = 3 * panel.level + panel.a - panel.b + random.normal(size=len(panel))
    high_y = panel.y > panel.groupby("id").y.transform("mean")
    incomplete = panel.assign(
        a=panel.a.mask(high_y & (random.random(len(panel)) < 0.8)),
        b=panel.b.mask(panel.id == 0),
    )
    df = spark.createDataFrame(incomplete).replace(float("nan"), None)

    imputed_df = generate_imputations(df, ["a", "b"], ["y"], SERIES, copies=4)
    merged = imputed_df.toPandas().merge(
        incomplete, on=["id", "year"], suffixes=("", "_given")
    )
    assert (
        len(merged) == 4 * len(panel)
        and np.isfinite(merged[["a", "b"]].to_numpy()).all()
    )
    assert (merged.a == merged.a_given)[merged.a_given.notna()].all()

    def fit_model(input_df):
        return fit_with_entity_effects(input_df, "y", ["a", "b"], SERIES)

    pooled = pool_fits(
        spark,
        [fit_model(imputed_df.where(F.col("imputation") == i)) for i in range(1, 5)],
    ).first()
    assert (
        abs(pooled.estimate - 1)
        < 3 * pooled.std_error
        < abs(fit_model(df.dropna()).estimates[0] - 1)
    )
    assert 0 < pooled.missing_information < 1


def test_pooling_follows_rubins_rules(spark):
    models = [
        fits.Fit(("a",), 9, fits.CONVERGED, np.array([value]), np.array([[2.0]]))
        for value in (1.0, 2.0, 3.0)
    ]
    pooled = pool_fits(spark, models).first()
    assert (
        pooled.estimate,
        pooled.std_error**2,
        pooled.missing_information,
    ) == pytest.approx((2, 2 + 4 / 3, 0.4))
    # Student's t with 2 / 0.4^2 = 12.5 degrees of freedom has its 97.5th percentile at 2.169.
    assert (pooled.ci_high - 2) / pooled.std_error == pytest.approx(2.169, abs=1e-3)
