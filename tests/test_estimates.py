"""Test approximate results against their error bounds, and models against held-out data and simple baselines."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from meritatlas.definitions import load_sql_definition
from meritatlas.functions.colors import PALETTE
from meritatlas.plans import geocoding, maps, merit, models
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    latest_output_path,
    collect_rows,
    run_sql,
    write_schools,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, name):
    return run_sql(data_dir, load_sql_definition(name)).to_pandas()


def read_report(work_dir, name):
    return json.loads((latest_output_path(work_dir, name) / "report.json").read_text())


def rmse(predictions, targets):
    return math.sqrt(np.mean((predictions - targets) ** 2))


def test_approx_deciles_are_within_rank_error_bound(spark, data_dir):
    schools = run_reference_query(data_dir, "clean_school_results")
    actual = (
        merit.approx_merit_deciles(spark, data_dir).toPandas().sort_values("decile")
    )
    assert len(actual) == 9 * (schools.municipality.nunique() + 1)
    for (level, municipality), deciles in actual.groupby(
        ["area_level", "municipality"], dropna=False
    ):
        merits = np.sort(
            schools.merit_value
            if level == "nation"
            else schools.merit_value[schools.municipality == municipality]
        )
        assert list(deciles.decile) == list(range(1, 10)) and set(deciles.schools) == {
            len(merits)
        }
        assert deciles.merit_value.is_monotonic_increasing
        for decile, value in zip(deciles.decile, deciles.merit_value):
            ranks = np.flatnonzero(merits == value) + 1
            assert (
                np.abs(ranks - decile * len(merits) / 10).min()
                <= 0.01 * len(merits) + 1
            )


def assert_close_query_counts(spark, data_dir):
    calls = run_sql(
        data_dir, "SELECT provider, query_text, requested_at FROM geocoder_calls"
    ).to_pandas()
    calls["day"] = calls.requested_at.dt.tz_convert("UTC").dt.date
    actual = geocoding.approx_distinct_queries(spark, data_dir).collect()
    assert len(actual) == len(calls.groupby(["provider", "day"]))
    for provider, day, daily_count, cumulative_count in actual:
        provider_calls = calls[calls.provider == provider]
        assert daily_count == pytest.approx(
            provider_calls.query_text[provider_calls.day == day].nunique(), rel=0.05
        )
        assert cumulative_count == pytest.approx(
            provider_calls.query_text[provider_calls.day <= day].nunique(), rel=0.05
        )
    return sorted(actual)


def test_approx_distinct_queries_are_within_tolerance(spark, data_dir):
    assert_close_query_counts(spark, data_dir)


def test_approx_distinct_queries_ignore_retries_and_order_at_high_cardinality(
    spark, tmp_path
):
    calls = [
        {
            "provider": "primary",
            "query_text": f"Gatan {day * 20_000 + n}",
            "requested_at": timestamp_at(day * 86_400),
        }
        for day, size in enumerate([50_000, 20_000, 16_385])
        for n in range(size)
    ]
    baseline_dir = write_tables(tmp_path / "once", geocoder_calls=calls)
    retried_dir = write_tables(
        tmp_path / "retried", files=5, geocoder_calls=calls[::-1] + calls[::3]
    )
    assert assert_close_query_counts(spark, baseline_dir) == assert_close_query_counts(
        spark, retried_dir
    )


def compute_optimal_banding_cost(merits, num_bands):
    values, counts = np.unique(merits, return_counts=True)
    costs = np.full((len(values) + 1,) * 2, np.inf)
    for start in range(len(values)):
        offsets = values[start:] - values[start]
        weights = counts[start:]
        costs[start, start + 1 :] = np.cumsum(weights * offsets**2) - np.cumsum(
            weights * offsets
        ) ** 2 / np.cumsum(weights)
    min_costs = costs[0]
    for _ in range(num_bands - 1):
        min_costs = (min_costs[:, None] + costs).min(axis=0)
    return min_costs[-1]


def assert_natural_breaks_near_optimal(spark, data_dir):
    merits = run_reference_query(data_dir, "cache_only_run").merit_value.to_numpy()
    bands = sorted(maps.natural_break_bands(spark, data_dir).collect())
    assert [(band.band, band.color) for band in bands] == list(enumerate(PALETTE))[
        : len(set(merits))
    ]
    assert all(
        lower.high_merit < upper.low_merit for lower, upper in zip(bands, bands[1:])
    )
    assert sum(band.schools for band in bands) == len(merits)
    cost = 0
    for band in bands:
        band_merits = merits[(merits >= band.low_merit) & (merits <= band.high_merit)]
        assert band[2:] == (
            band_merits.min(),
            band_merits.max(),
            pytest.approx(band_merits.mean()),
            len(band_merits),
        )
        cost += ((band_merits - band_merits.mean()) ** 2).sum()
    assert cost <= compute_optimal_banding_cost(merits, len(bands)) * 1.05 + 1e-18


def test_natural_breaks(spark, data_dir):
    assert_natural_breaks_near_optimal(spark, data_dir)


@pytest.mark.parametrize(
    "merits",
    [
        [200.0] * 5,
        [1.0, 2.0, 2.0, 2.0000001, 340.0],
        [*np.random.default_rng(0).normal(220, 25, 1_500), 1e9, -1e15],
        [
            *np.random.default_rng(1).normal(0, 0.001, 900)
            + np.repeat([100, 200, 300], 300)
        ],
    ],
    ids=["one value", "few values", "far outliers", "tight heaps"],
)
def test_natural_breaks_on_edge_case_distributions(spark, tmp_path, merits):
    schools = [
        {"merit_raw": str(float(value)), "point": (60.0, 15.0)} for value in merits
    ]
    assert_natural_breaks_near_optimal(spark, write_schools(tmp_path, schools))


def test_preview_sample_is_stratified_by_color(spark, data_dir):
    markers = run_reference_query(data_dir, "cache_only_run").set_index("row_id")
    sample = maps.map_preview_sample(spark, data_dir).toPandas().set_index("row_id")
    color_counts = markers.color.value_counts()
    assert (
        sample.index.is_unique
        and sample.color.value_counts().to_dict()
        == np.ceil(color_counts / 10).to_dict()
    )
    assert sample.groupby("color").weight.sum().to_dict() == pytest.approx(
        color_counts.to_dict()
    )
    pd.testing.assert_frame_equal(
        sample.drop(columns="weight"), markers.loc[sample.index, sample.columns[:-1]]
    )


def test_preview_sample_is_unbiased_and_ignores_row_order(spark, request, tmp_path):
    data_dir = write_schools(
        tmp_path,
        [{"merit_raw": str(n / 50), "point": (60.0, 15.0)} for n in range(15_000)],
    )
    sample = maps.map_preview_sample(spark, data_dir).toArrow()
    population_merits = (
        run_reference_query(data_dir, "cache_only_run").groupby("color").merit_value
    )
    sample_merits = sample.to_pandas().groupby("color").merit_value
    assert (
        (sample_merits.mean() - population_merits.mean()).abs()
        <= 5 * population_merits.std() / np.sqrt(sample_merits.size())
    ).all()
    assert_same_rows(
        maps.map_preview_sample(request.getfixturevalue("cluster"), data_dir), sample
    )


def test_imputation_outperforms_linear_pass_rate_baseline(spark, sample_dir, tmp_path):
    imputed = models.impute_missing_merit(spark, sample_dir, str(tmp_path)).toPandas()
    labeled = (
        run_reference_query(sample_dir, "listed_rows")
        .merge(imputed[["row_id", "estimated_merit"]])
        .dropna(subset="merit_value")
    )
    reported_rmse = read_report(tmp_path, "merit_imputation")["held_out_rmse"]
    assert reported_rmse == pytest.approx(
        rmse(labeled.estimated_merit, labeled.merit_value)
    )
    eval_rows = labeled.dropna(subset="passed")
    baseline = np.polyval(
        np.polyfit(eval_rows.passed, eval_rows.merit_value, 1), eval_rows.passed
    )
    assert rmse(eval_rows.estimated_merit, eval_rows.merit_value) < 0.9 * rmse(
        baseline, eval_rows.merit_value
    )


def test_owner_type_classifier_meets_auc_threshold(spark, sample_dir, tmp_path):
    predictions = (
        models.predict_owner_type(spark, sample_dir, str(tmp_path))
        .toPandas()
        .dropna(subset="is_private")
    )
    private_scores, municipal_scores = (
        predictions.private_probability[predictions.is_private == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(private_scores[:, None] - municipal_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert read_report(tmp_path, "owner_type_prediction")["auc"] == pytest.approx(auc)


def test_every_row_gets_an_estimate_in_range(spark, data_dir):
    listed = index_by_key(
        run_sql(data_dir, load_sql_definition("listed_rows")), "row_id"
    )
    imputed = index_by_key(models.impute_missing_merit(spark, data_dir), "row_id")
    assert imputed.keys() == listed.keys()
    assert all(
        imputed[key]["merit_value"] == row["merit_value"] for key, row in listed.items()
    )
    assert all(0 <= row["estimated_merit"] <= 340 for row in imputed.values())

    labels = {"Enskild": True, "Kommunal": False}
    predictions = index_by_key(models.predict_owner_type(spark, data_dir), "row_id")
    assert {key: row["is_private"] for key, row in predictions.items()} == {
        key: labels.get(row["owner_type"])
        for key, row in listed.items()
        if row["merit_value"] is not None
    }
    assert all(0 <= row["private_probability"] <= 1 for row in predictions.values())


@pytest.mark.parametrize(
    ("job", "column", "label", "values", "unlearned"),
    [
        (
            models.impute_missing_merit,
            "estimated_merit",
            "merit_raw",
            ("10", "330"),
            170,
        ),
        (
            models.predict_owner_type,
            "private_probability",
            "owner_type",
            ("Enskild", "Kommunal"),
            0.5,
        ),
    ],
)
def test_school_label_does_not_leak_into_its_own_prediction(
    spark, small_dir, tmp_path, job, column, label, values, unlearned
):
    def predict(dir_name, other_rows, value):
        target_rows = [
            {
                "row_id": -n,
                "school_id": "own",
                "school_name": "Egen",
                "merit_raw": "200",
                label: value,
            }
            for n in (1, 2)
        ]
        return index_by_key(
            job(
                spark,
                write_tables(
                    tmp_path / dir_name, school_results=other_rows + target_rows
                ),
            ),
            "row_id",
        )

    other_rows = collect_rows(run_sql(small_dir, "SELECT * FROM school_results"))
    first, second = (predict(value, other_rows, value) for value in values)
    assert first[-1][column] == second[-1][column]
    assert any(first[key][column] != second[key][column] for key in first)
    assert predict("alone", [], values[0])[-1][column] == unlearned


def test_forecast_outperforms_last_value_baseline(spark, sample_dir, tmp_path):
    yearly_results = run_reference_query(
        sample_dir, "merge_yearly_results"
    ).sort_values("school_year")
    baseline = (
        yearly_results[yearly_results.school_year < yearly_results.school_year.max()]
        .groupby("school_id")
        .merit_value.last()
    )
    backtested = (
        models.forecast_merit(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("school_id")
        .dropna()
    )
    errors = rmse(backtested.backtest, backtested.last_merit), rmse(
        baseline[backtested.index], backtested.last_merit
    )
    assert errors[0] < 0.95 * errors[1]
    assert list(read_report(tmp_path, "merit_forecast").values()) == pytest.approx(
        [len(backtested), *errors]
    )


def test_forecast_covers_all_schools_in_latest_year(spark, data_dir):
    yearly_results = run_reference_query(data_dir, "merge_yearly_results")
    is_latest_year = yearly_results.school_year == yearly_results.school_year.max()
    forecasts = models.forecast_merit(spark, data_dir).toPandas().set_index("school_id")
    assert (
        forecasts.last_merit.to_dict()
        == yearly_results[is_latest_year].set_index("school_id").merit_value.to_dict()
    )
    assert set(forecasts.forecast_year) == {yearly_results.school_year.max() + 1}
    assert list(forecasts.backtest.notna()) == list(
        forecasts.index.isin(yearly_results.school_id[~is_latest_year])
    )
    assert (
        forecasts.forecast.between(0, 340).all()
        and forecasts.backtest.dropna().between(0, 340).all()
    )


def test_latest_year_does_not_leak_into_backtest(spark, small_dir, tmp_path):
    lines = collect_rows(run_sql(small_dir, "SELECT * FROM stat_lines"))
    latest_year = max(line["school_year"] for line in lines)
    perturbed_lines = [
        (
            {**row, "line": row["line"].replace(",", ",9")}
            if row["school_year"] == latest_year
            else row
        )
        for row in lines
    ]
    before, after = (
        models.forecast_merit(spark, input_dir)
        for input_dir in (small_dir, write_tables(tmp_path, stat_lines=perturbed_lines))
    )
    assert_same_rows(
        after.select("school_id", "backtest"), before.select("school_id", "backtest")
    )
    assert after.select("forecast").exceptAll(before.select("forecast")).count() > 0


def assert_matches_least_squares_fit(spark, data_dir, work_dir):
    rows = (
        run_reference_query(data_dir, "listed_rows")
        .dropna(subset=["merit_value", "passed"])
        .query("pupils > 0")
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(rows)),
            rows.passed,
            np.log(rows.pupils),
            rows.owner_type == "Enskild",
        ]
    )
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix, rows.merit_value, rcond=1e-10)[0]
    )
    actual = (
        models.expected_merit_residuals(spark, data_dir, work_dir)
        .toPandas()
        .set_index("row_id")
    )
    assert sorted(actual.index) == sorted(rows.row_id)
    assert actual.expected_merit[rows.row_id].to_numpy() == pytest.approx(
        fitted, abs=1e-5
    )
    assert actual.residual[rows.row_id].to_numpy() == pytest.approx(
        rows.merit_value - fitted, abs=1e-5
    )
    coefficients = [
        read_report(work_dir, "expected_merit")[name]
        for name in ("intercept", "passed", "log_pupils", "private")
    ]
    assert design_matrix @ coefficients == pytest.approx(fitted, abs=1e-5)


def test_expected_merit_matches_least_squares_fit(spark, data_dir, tmp_path):
    assert_matches_least_squares_fit(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize("size", [1, 2, 40])
def test_expected_merit_with_constant_and_collinear_predictors(spark, tmp_path, size):
    predictor_values = [
        {"owner_type": "Enskild", "passed_raw": "90,1"},
        {"owner_type": None, "passed_raw": "60,7"},
    ]
    rows = [
        {
            "row_id": n,
            "school_id": "1",
            "pupils_raw": "37",
            "merit_raw": str(n * n),
            **predictor_values[n % 2],
        }
        for n in range(size)
    ]
    assert_matches_least_squares_fit(
        spark,
        write_tables(tmp_path, files=3, school_results=rows),
        os.path.join(tmp_path, "work"),
    )
