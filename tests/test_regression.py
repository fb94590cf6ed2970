"""Test log-log regression, model selection and prediction against NumPy least squares."""

import itertools
import math
from datetime import date

import numpy as np
import pytest

from riverflow import Period
from riverflow.operators import regression
from riverflow.operators.timeseries import unpack_vectors
from tests.support import assert_close, make_df, collect_sorted_rows

MODELS_SCHEMA = (
    "target string, predictors array<string>, slopes array<double>, intercept double"
)
GAUGED_FLOWS = [2.1, 2.7, 3.6, 3.9, 4.6, 5.0, 5.2, 5.8]
INCREASING_PREDICTOR = [1, 2, 3, 4, 5, 6, 7, 8]
NOISY_PREDICTOR = [3, 1, 4, 1, 5, 9, 2, 6]


def make_aligned_df(spark, y, **predictors):
    rows = [
        ("t", name, list(range(len(y))), list(y), list(x))
        for name, x in predictors.items()
    ]
    return make_df(
        spark,
        "target string, predictor string, slot array<int>, y array<double>, x array<double>",
        rows,
    )


def fit_least_squares(y, *predictors):
    """Return the design matrix, log target and coefficients of a log-log fit on days with all-positive predictors."""
    x = np.array(predictors, float).T
    is_valid = (x > 0).all(1)
    design = np.c_[np.ones(is_valid.sum()), np.log(x[is_valid])]
    log_y = np.log(np.array(y)[is_valid])
    return design, log_y, np.linalg.lstsq(design, log_y)[0]


def test_worked_example_selects_two_predictor_model(spark):
    (single_predictor_fit,) = collect_sorted_rows(
        regression.fit_one_predictor(
            make_aligned_df(spark, GAUGED_FLOWS, a=INCREASING_PREDICTOR), 8
        ),
        "intercept",
        "slope",
        "f_value",
    )
    assert single_predictor_fit == pytest.approx(
        (0.709764, 0.494219, 630.936), rel=1e-5
    )
    best_model = regression.best_models(
        make_aligned_df(spark, GAUGED_FLOWS, b=NOISY_PREDICTOR, a=INCREASING_PREDICTOR),
        8,
    ).first()
    assert best_model.predictors == ["a", "b"]
    assert (
        best_model.intercept,
        *best_model.slopes,
        best_model.f_value,
    ) == pytest.approx((0.688551, 0.47687, 0.040298, 1330.674), 2e-5)


@pytest.mark.parametrize("block_size", [128, 3, 1])
def test_each_predictor_pair_is_fitted_once_on_its_valid_days(spark, block_size):
    rng = np.random.default_rng(10)
    y = rng.lognormal(size=16)
    series = {
        name: rng.lognormal(size=16) * rng.choice([0, -1, 1], 16, p=[0.15, 0.1, 0.75])
        for name in "abcdefgé"
    }
    series["a"] = [None, *series["a"][1:]]
    expected = []
    for first, second in itertools.combinations(series, 2):
        design, log_y, coefficients = fit_least_squares(
            y, series[first], series[second]
        )
        n = len(log_y)
        r2 = 1 - (log_y - design @ coefficients).var() / log_y.var()
        if n >= 8:
            expected.append(
                (
                    "t",
                    first,
                    second,
                    n,
                    *coefficients,
                    r2,
                    r2 * (n - 3) / (2 * (1 - r2)),
                )
            )
    assert 0 < len(expected) < 28
    assert_close(
        collect_sorted_rows(
            regression.fit_two_predictors(
                make_aligned_df(spark, y, **series), 8, block_size=block_size
            )
        ),
        expected,
    )


def test_constant_collinear_and_short_series_have_no_fit(spark):
    y = [*GAUGED_FLOWS, 6.0]
    increasing = [*INCREASING_PREDICTOR, 0]
    aligned_df = make_aligned_df(
        spark,
        y,
        a=increasing,
        scaled=[3 * x for x in increasing],
        stuck=[0.1] * 8 + [7],
        short=[0, *increasing[1:]],
        dry=[0] * 9,
    )
    assert collect_sorted_rows(
        regression.fit_one_predictor(aligned_df, 8), "predictor"
    ) == [("a",), ("scaled",), ("stuck",)]
    assert regression.fit_two_predictors(aligned_df, 8).isEmpty()
    assert regression.best_models(
        make_aligned_df(spark, [0.3] * 8, a=INCREASING_PREDICTOR, b=NOISY_PREDICTOR), 8
    ).isEmpty()


def test_perfect_fit_ties_are_broken_by_predictor_count_then_name(spark):
    aligned_df = make_aligned_df(
        spark,
        [2 * math.sqrt(x) for x in INCREASING_PREDICTOR],
        a=NOISY_PREDICTOR,
        c=INCREASING_PREDICTOR,
        b=INCREASING_PREDICTOR,
    )
    assert collect_sorted_rows(
        regression.fit_two_predictors(aligned_df, 8), "f_value"
    ) == [(math.inf,), (math.inf,)]
    assert collect_sorted_rows(
        regression.best_models(aligned_df, 8), "predictors", "f_value"
    ) == [(["b"], math.inf)]


def test_f_values_within_relative_tolerance_are_tied(spark):
    candidates = [
        ("t", ["a", "b"], 100 + 1e-8),
        ("t", ["z"], 100),
        ("u", ["a", "b"], 100 + 1e-6),
        ("u", ["z"], 100),
    ]
    selected_df = regression.select_model(
        make_df(
            spark, "target string, predictors array<string>, f_value double", candidates
        )
    )
    assert collect_sorted_rows(selected_df, "target", "predictors") == [
        ("t", ["z"]),
        ("u", ["a", "b"]),
    ]


def test_prediction_floors_only_non_positive_values(spark):
    period = Period(date(2020, 1, 1), date(2020, 1, 4))
    days = [date(2020, 1, day) for day in (1, 2, 3, 4)]
    vectors_df = make_df(
        spark,
        "predictor string, x array<double>",
        [("a", [4, -1, 0.0005, None]), ("b", [2, 0, None, 1])],
    )
    models_df = make_df(
        spark,
        MODELS_SCHEMA,
        [("one", ["a"], [1.0], math.log(2)), ("two", ["a", "b"], [2.0, -1.0], 0.0)],
    )
    expected = [("one", days[0], 8.0), ("one", days[1], 0.002), ("one", days[2], 0.001)]
    expected += [("two", days[0], 8.0), ("two", days[1], 0.001)]
    assert_close(
        collect_sorted_rows(
            regression.predict_from_vectors(models_df, vectors_df, period),
            "target",
            "obs_date",
            "y",
        ),
        expected,
    )
    assert_close(
        collect_sorted_rows(
            regression.predict(models_df, unpack_vectors(vectors_df, period, "x"))
        ),
        expected,
    )


@pytest.mark.parametrize(
    "predictors",
    [{"a": INCREASING_PREDICTOR}, {"a": INCREASING_PREDICTOR, "b": NOISY_PREDICTOR}],
)
def test_leave_one_out_equals_refitting(spark, predictors):
    design, log_y, _ = fit_least_squares(GAUGED_FLOWS, *predictors.values())
    errors = np.array(
        [
            log_y[i]
            - design[i]
            @ np.linalg.lstsq(np.delete(design, i, 0), np.delete(log_y, i))[0]
            for i in range(8)
        ]
    )
    aligned_df = make_aligned_df(spark, GAUGED_FLOWS, **predictors)
    scores_df = regression.leave_one_out(
        regression.best_models(aligned_df, 8), aligned_df
    )
    assert_close(
        collect_sorted_rows(scores_df),
        [("t", 8, math.sqrt((errors**2).mean()), 1 - (errors**2).mean() / log_y.var())],
    )


def test_leave_one_out_returns_null_when_fit_depends_on_one_observation(spark):
    aligned_df = make_aligned_df(spark, GAUGED_FLOWS, a=[0.3] * 7 + [5])
    assert collect_sorted_rows(
        regression.leave_one_out(regression.best_models(aligned_df, 8), aligned_df)
    ) == [("t", 8, None, None)]
