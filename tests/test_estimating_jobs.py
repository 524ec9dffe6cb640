"""Check jobs with no SQL equivalent against dense reference fits and exact counts on the sample data."""

import numpy as np
import pytest

from aidloom.analysis import effects, patterns, sketches
from aidloom.jobs.analysis import aid as aid_analysis
from aidloom.jobs.definitions import render_sql
from aidloom.jobs.models import aid, governance
from aidloom.models.text import score_reports
from aidloom.sources.schemas import MEASURE_COLUMNS
from aidloom.storage.results import read_model, read_result
from tests import dense
from tests.support import assert_rows, data_dir, connect_duckdb, source


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def panel(folder):
    """Build the SQL reference panel for the analysis years, with next-year columns suffixed ``_next``."""
    df = connect_duckdb(folder).sql(render_sql("assemble_panel")).df()
    df = df.merge(
        df.assign(year=df.year - 1), "left", ["gwcode", "year"], suffixes=("", "_next")
    )
    return df[df.year.between(1990, 2023)]


def filter_finite_rows(df, columns):
    return df[np.isfinite(df[list(columns)].astype(float)).all(axis=1)]


def to_matrix(df, columns):
    return df[list(columns)].to_numpy(float)


def test_aid_regression(spark, folder, panel):
    df = filter_finite_rows(panel, [*effects.TERMS_WITH_TREND, "total_oda_log_next"])
    actual = aid.aid_barrier_regression(spark, folder).toPandas()
    estimates, std_errors = dense.least_squares_with_dummies(
        to_matrix(df, actual.term), df.total_oda_log_next.to_numpy(), df.gwcode
    )
    assert len(actual) == 10 and (actual.n_obs[0], actual.n_states[0]) == (
        len(df),
        df.gwcode.nunique(),
    )
    assert to_matrix(actual, ["estimate", "std_error"]) == pytest.approx(
        np.c_[estimates, std_errors]
    )


def test_contentious_share_model(spark, folder, panel, tmp_path):
    df = filter_finite_rows(
        panel[(panel.total_oda_next > 0) & panel.prop_contentious_next.between(0, 1)],
        effects.TERMS,
    )
    actual = (
        aid.contentious_share_model(spark, folder, tmp_path)
        .toPandas()
        .set_index("term")
    )
    estimates = actual.estimate[["intercept", *effects.TERMS]].to_numpy()
    gradient = dense.logit_gradient(
        to_matrix(df, effects.TERMS), df.prop_contentious_next.to_numpy(), estimates
    )
    assert gradient == pytest.approx(0, abs=1e-9) and set(actual.n_obs) == {len(df)}
    assert (
        read_result(spark, tmp_path, "contentious_share_model", "convergence")
        .first()
        .converged
    )


def test_propensity_weights(spark, folder, panel):
    df = filter_finite_rows(panel, [*effects.TIGHTENING_TERMS, "barriers_total_next"])
    actual = (
        aid.barrier_propensity_weights(spark, folder)
        .toPandas()
        .merge(df, "outer", ["gwcode", "year"])
    )
    assert (
        actual.tightened == (actual.barriers_total_next > actual.barriers_total)
    ).all() and len(actual) == len(df)
    residuals = actual.tightened - actual.propensity
    rate = actual.tightened.mean()
    assert [
        residuals.sum(),
        *(residuals @ to_matrix(actual, effects.TIGHTENING_TERMS)),
    ] == pytest.approx([0] * 4, abs=1e-6)
    weights = np.where(
        actual.tightened, rate / actual.propensity, (1 - rate) / (1 - actual.propensity)
    )
    assert actual.stable_weight.to_numpy() == pytest.approx(weights)


def test_propensity_balance(spark, folder, panel):
    weighted = (
        aid.barrier_propensity_weights(spark, folder)
        .toPandas()
        .merge(panel, on=["gwcode", "year"])
    )
    groups = [weighted[weighted.tightened], weighted[~weighted.tightened]]
    expected = []
    for term in effects.TIGHTENING_TERMS:
        means = np.array(
            [
                [
                    group[term].mean(),
                    np.average(group[term], weights=group.stable_weight),
                ]
                for group in groups
            ]
        )
        pooled_std = np.sqrt(np.mean([group[term].var() for group in groups]))
        expected.append((term, *((means[0] - means[1]) / pooled_std).tolist()))
    assert_rows(aid.propensity_balance(spark, folder), expected)


def test_bootstrap(spark, folder, panel):
    actual = aid.cluster_bootstrap(spark, folder).collect()
    assert len(actual) == 3
    for row in actual:
        df = panel[(panel.total_oda > 0) & panel[row.barrier].notna()]
        means = df.groupby(df[row.barrier] > 0).prop_contentious.mean()
        assert (row.n_states, row.difference) == pytest.approx(
            (df.gwcode.nunique(), means[True] - means[False])
        )
        assert row.ci_low < row.difference < row.ci_high


def test_multilevel_model_has_effects_for_every_observed_state(spark, folder, panel):
    df = filter_finite_rows(panel, [*effects.TERMS, "total_oda_next"])
    actual = aid.multilevel_aid_model(spark, folder).toPandas()
    states = actual[actual.level == "entity"].groupby("part").gwcode.agg(set)
    assert states.to_dict() == {
        "any_aid": set(df.gwcode),
        "log_amount": set(df.gwcode[df.total_oda_next > 0]),
    }
    assert (
        (actual.ci_low < actual.estimate) & (actual.estimate < actual.ci_high)
    ).all()


def test_channel_model_splits_observations_across_submodels(spark, folder):
    actual = aid.cso_channel_model(spark, folder).toPandas()
    counts = actual.groupby("part").n_obs.first()
    assert counts.all_or_nothing == counts.all_given_extreme + counts.mixed_share > 0
    assert (actual.std_error > 0).all()


def test_imputation_uses_incomplete_state_years(spark, folder, panel):
    actual = aid.multiple_imputation(spark, folder).toPandas()
    assert set(actual.n_obs) == {len(filter_finite_rows(panel, ["total_oda_log_next"]))}
    assert actual.n_obs[0] > len(filter_finite_rows(panel, effects.TERMS))
    assert (actual.std_error > 0).all() and actual.missing_information.between(
        0, 1
    ).all()


def test_classifier_outperforms_base_rate_on_held_out_years(spark, folder, tmp_path):
    job_name = "contentious_text_classifier"
    scored = aid.contentious_text_classifier(spark, folder, tmp_path).toPandas()
    assert scored.probability.between(0, 1).all() and scored.activity_id.is_unique
    test_df = scored[scored.subset == "test"]
    base_rate = scored.is_contentious[scored.subset == "train"].mean()
    labels = test_df.is_contentious.to_numpy(bool)
    probabilities = test_df.probability.to_numpy()
    auc = (
        1 + np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean()
    ) / 2
    assert (
        auc > 0.85
        and ((probabilities - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()
    )
    assert read_result(
        spark, tmp_path, job_name, "quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)

    # These titles are synthetic test data.
    titles = ["Rights and justice", "RIGHTS AND JUSTICE", "Vaccine clinic"]
    new_df = source(
        spark, "aid_activities", [{"project_title": title} for title in titles]
    )
    first, second, third = (
        row.probability
        for row in score_reports(
            read_model(spark, tmp_path, job_name), new_df
        ).collect()
    )
    assert first == second > third


def test_clusters_converge_to_fixed_point(spark, folder, tmp_path):
    actual = governance.governance_clusters(spark, folder, tmp_path).toPandas()
    centroids = (
        actual.groupby("cluster_no")[list(patterns.PROFILE_FEATURES)].mean().to_numpy()
    )
    stored = (
        read_result(spark, tmp_path, "governance_clusters", "centres")
        .toPandas()
        .sort_values("cluster_no")
    )
    assert (
        to_matrix(stored, patterns.PROFILE_FEATURES) == pytest.approx(centroids)
        and len(centroids) == 4
    )
    distances = np.linalg.norm(
        to_matrix(actual, patterns.PROFILE_FEATURES)[:, None] - centroids, axis=2
    )
    assert actual.centre_distance.to_numpy() == pytest.approx(
        distances[actual.index, actual.cluster_no - 1]
    )
    assert (actual.centre_distance - distances.min(axis=1)).max() < 0.01


def test_principal_component_variances_match_top_two_eigenvalues(spark, folder):
    df = filter_finite_rows(
        connect_duckdb(folder).sql("FROM governance WHERE year >= 1980").df(),
        MEASURE_COLUMNS,
    )
    actual = governance.governance_components(spark, folder).toPandas()
    top_eigenvalues = np.linalg.eigvalsh(df[list(MEASURE_COLUMNS)].corr())[::-1][:2]
    assert len(actual) == len(df)
    assert actual[["pc1", "pc2"]].cov().to_numpy() == pytest.approx(
        np.diag(top_eigenvalues), abs=1e-9
    )


def test_two_way_demeaning(spark, folder):
    actual = governance.two_way_demeaning(spark, folder).toPandas()
    design = np.hstack(
        [dense.one_hot_encode(actual.country_id), dense.one_hot_encode(actual.year)]
    )
    assert actual.fitted.to_numpy() == pytest.approx(
        design @ np.linalg.lstsq(design, actual.observed)[0], abs=1e-8
    )


def test_partner_counts_approximate_exact_counts(spark, folder, tmp_path):
    exact_counts = connect_duckdb(folder).sql(
        """SELECT de_donorcode, grouping(year) = 1, year, count(*),
            count(DISTINCT nullif(lower(trim(channel_name)), '')), count(DISTINCT de_recipientcode)
        FROM aid_activities GROUP BY de_donorcode, ROLLUP (year)"""
    )
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.04) for row in exact_counts.fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in aid_analysis.partner_counts(spark, folder, tmp_path).collect()
    } == expected

    year_filter = "year BETWEEN 2000 AND 2009"
    decade_sketches = read_result(spark, tmp_path, "partner_sketches").where(
        year_filter
    )
    recipients = connect_duckdb(folder).sql(
        f"SELECT DISTINCT de_recipientcode FROM aid_activities WHERE {year_filter}"
    )
    assert sketches.estimate_partner_counts(
        decade_sketches, []
    ).first().n_recipients == len(recipients.df().dropna())


def test_quantiles_are_within_rank_error_bound(spark, folder):
    amounts = connect_duckdb(folder).sql(
        """SELECT de_recipientcode, list(usd_commitment_defl ORDER BY usd_commitment_defl) FROM aid_activities
        WHERE usd_commitment_defl > 0 AND isfinite(usd_commitment_defl) GROUP BY 1"""
    )
    amounts = dict(amounts.fetchall())
    actual = aid_analysis.commitment_quantiles(spark, folder).collect()
    assert {row[0]: row.n_values for row in actual} == {
        code: len(values) for code, values in amounts.items()
    }
    for code, count, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(np.array(amounts[code]) == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1
