"""Check the gravity model against a dense Poisson fit with one dummy column per fixed effect."""

import numpy as np
import pandas as pd
import pytest

from aidloom.analysis.effects import TERMS
from aidloom.jobs.definitions import render_sql
from aidloom.jobs.models.aid import aid_gravity_model
from aidloom.models.fit import NO_FINITE_MAXIMUM, NOT_UNIQUE
from aidloom.models.gravity import fit_gravity
from aidloom.storage.results import read_result
from tests.support import data_dir, connect_duckdb

FIXED_EFFECT_KEYS = (["donor", "state"], ["donor", "year"])


def drop_all_zero_groups(df):
    return df[
        np.all(
            [df.groupby(keys).y.transform("max") > 0 for keys in FIXED_EFFECT_KEYS],
            axis=0,
        )
    ]


def fit_dense_poisson(df, terms):
    dummies = (pd.get_dummies(df.groupby(keys).ngroup()) for keys in FIXED_EFFECT_KEYS)
    design = np.hstack([df[list(terms)] - df[list(terms)].mean(), *dummies]).astype(
        float
    )
    y = df.y.to_numpy() / df.y.mean()
    log_mean = np.log(y + 0.1)
    for _ in range(25):
        weighted = design.T * np.exp(log_mean)
        information = weighted @ design + 1e-10 * np.eye(len(weighted))
        estimates = np.linalg.solve(information, weighted @ (log_mean - 1) + y @ design)
        log_mean = design @ estimates
    return estimates[: len(terms)]


@pytest.fixture
def rows():
    rng = np.random.default_rng(0)
    keys = pd.MultiIndex.from_product(
        [list("ABC"), range(15), range(8)], names=["donor", "state", "year"]
    )
    df = keys.to_frame(index=False)
    df = df.assign(
        a=rng.normal(size=len(df)) + df.year / 4,
        b=2000.0 + rng.integers(2, size=len(df)),
    )
    donor_scale = df.donor.map({"A": 1, "B": 1e3, "C": 0.3})
    mean = np.exp(0.5 * df.a - (df.b - 2000) + df.state / 5 - df.year / 3) * donor_scale
    aid = 1e6 * rng.poisson(mean) * (df.state != 3) * (df.year != 5)
    return df.assign(y=aid).sample(frac=0.8, random_state=0)


def fit(spark, df):
    return fit_gravity(
        spark.createDataFrame(df), "y", ["a", "b"], "donor", "state", "year"
    )


def test_estimates_converge_when_fixed_effects_diverge(spark, rows):
    # This donor's only aid in year 1 goes to a state observed in no other year, so two fixed effects diverge.
    donor_data = {
        "state": [0, 0, 1],
        "year": [0, 1, 1],
        "a": [0.0, 1, 2],
        "y": [5e7, 0, 5e7],
    }
    separated_df = pd.DataFrame({"donor": "D", "b": 2000.0, **donor_data})
    actual = fit(spark, pd.concat([rows, separated_df]))
    estimation_df = drop_all_zero_groups(rows)
    assert (actual.n_obs, actual.n_groups) == (
        len(estimation_df) + 3,
        estimation_df.groupby(FIXED_EFFECT_KEYS[0]).ngroups + 2,
    )
    assert actual.estimates == pytest.approx(
        fit_dense_poisson(estimation_df, ["a", "b"]), abs=1e-6
    )
    assert actual.estimates == pytest.approx([0.5, -1], abs=0.05)


@pytest.mark.parametrize(
    ("change", "status"),
    [
        ("b = state / 3", NOT_UNIQUE),
        ("b = year / 3", NOT_UNIQUE),
        ("b = 1.0 * (y == 0)", NO_FINITE_MAXIMUM),
        ("y = 0.0", NOT_UNIQUE),
    ],
)
def test_no_estimates_unless_unique_and_finite(spark, rows, change, status):
    actual = fit(spark, rows[rows.donor != "B"].eval(change))
    assert (actual.status, actual.estimates) == (status, None)


def test_job_fits_next_year_aid_for_donor_recipient_pairs(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    pairs, panel = (
        connect_duckdb(input_dir).sql(render_sql(name)).df()
        for name in ("donor_recipient_panel", "analysis_panel")
    )
    next_year_aid = pairs.assign(
        year=pairs.year - 1, y=pairs.commitment * (pairs.commitment >= 0.5)
    )
    df = next_year_aid.merge(panel, on=["gwcode", "year"]).rename(
        columns={"donor_iso3": "donor", "gwcode": "state"}
    )
    df = drop_all_zero_groups(
        df[np.isfinite(df[["y", *TERMS]].astype(float)).all(axis=1)]
    )
    actual = (
        aid_gravity_model(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index("term")
        .loc[list(TERMS)]
    )
    assert set(zip(actual.n_obs, actual.n_pairs)) == {
        (len(df), df.groupby(FIXED_EFFECT_KEYS[0]).ngroups)
    }
    assert (
        read_result(spark, tmp_path, "aid_gravity_model", "convergence")
        .first()
        .converged
    )
    assert actual.estimate.to_numpy() == pytest.approx(
        fit_dense_poisson(df, TERMS), abs=1e-5
    )
