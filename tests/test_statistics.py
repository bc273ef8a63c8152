"""Validate approximate, iterative and machine learning jobs against exact results or holdout labels."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest

from skyweave.operators.probability import compute_likelihood_ratios
from skyweave.plans import diagnostics, estimates, learning, searches
from skyweave.plans.common_sql import (
    ALL_CATALOGS,
    CATALOG_MATCH,
    MATCHED_RECORDS,
    nearest,
    pairs,
    usable_rows_sql,
    with_cell_sql,
)
from skyweave.plans.payloads_sql import GOOD_SAMPLE, SPECTRUM_SAMPLES
from tests.comparison import run_sql
from tests.sky import (
    compute_clipped_mean,
    make_dataframe,
    match_greedily,
    scatter,
    to_sorted_tuples,
)


@pytest.fixture
def exact(small_tables):
    return lambda query: list(zip(*run_sql(query, small_tables).to_pydict().values()))


def get_holdout_ground_truth(run_query, predictions_df, condition):
    """Return the holdout predictions, holdout redshifts and training redshifts of the matched pairs."""
    labels = run_query(
        f"SELECT i.row_id, s.z FROM {MATCHED_RECORDS} WHERE zwarning = 0 AND isfinite(s.z) AND {condition}"
    )
    rows_by_id = {row.row_id: row for row in predictions_df.collect()}
    assert all(
        row.held_out == (row.object_id % 5 == 0) and math.isfinite(row[3])
        for row in rows_by_id.values()
    )
    labelled_rows = [
        (rows_by_id[row_id], z) for row_id, z in labels if row_id in rows_by_id
    ]
    predicted, z = np.array([(row[3], z) for row, z in labelled_rows if row.held_out]).T
    return predicted, z, [z for row, z in labelled_rows if not row.held_out]


def test_one_to_one_match(spark, small_tables, exact):
    candidates = exact(
        f"SELECT sep, a.row_id AS s, b.row_id AS i FROM {pairs('spec_catalog', 'image_catalog')}"
    )
    assert to_sorted_tuples(
        searches.one_to_one_match(spark, small_tables), "spec_row_id", "image_row_id"
    ) == match_greedily(candidates)


def test_clipped_offsets(spark, small_tables, exact):
    east_offset_sql = "((a.ra - b.ra + 900) % 360 - 180) * cos(radians(b.decl))"
    cell_offsets = exact(
        f"SELECT a.healpix, list([{east_offset_sql}, a.decl - b.decl]) FROM {CATALOG_MATCH} GROUP BY 1 ORDER BY 1"
    )
    expected = [
        (cell, len(offsets), *compute_clipped_mean(3600 * np.array(offsets)))
        for cell, offsets in cell_offsets
    ]
    np.testing.assert_allclose(
        to_sorted_tuples(diagnostics.clipped_offsets(spark, small_tables)),
        expected,
        rtol=0,
        atol=1e-8,
    )


def test_sampled_match_count_is_within_tolerance(spark, small_tables, exact):
    actual = to_sorted_tuples(
        estimates.approx_match_count(spark, small_tables, sample_rows=2000)
    )
    for (_, n_spec, estimate), table in zip(
        actual, ("image_catalog", "ir_sources"), strict=True
    ):
        [(true_count,)] = exact(
            f"SELECT count(*) FROM {nearest('spec_catalog', table)}"
        )
        assert abs(estimate - true_count) <= 0.02 * n_spec


def test_match_prefilter_has_no_false_negatives(spark, small_tables, exact):
    required_ids, allowed_ids = (
        set(exact(f"SELECT b.row_id FROM {pairs('spec_catalog', 'image_catalog', r)}"))
        for r in (1, 10)
    )
    actual_ids = to_sorted_tuples(
        estimates.approx_match_prefilter(spark, small_tables), "row_id"
    )
    assert required_ids <= set(actual_ids) <= allowed_ids and len(actual_ids) == len(
        set(actual_ids)
    )


def test_separation_quantiles(spark, small_tables, exact):
    separations = dict(
        exact(
            f"SELECT a.programme, list(sep ORDER BY sep) FROM {CATALOG_MATCH} GROUP BY 1"
        )
    )
    actual = to_sorted_tuples(
        estimates.approx_separation_quantiles(spark, small_tables)
    )
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in separations.items()
    }
    for programme, n_pairs, *quantiles in actual:
        ranks = np.searchsorted(separations[programme], quantiles)
        np.testing.assert_allclose(
            ranks, np.array([0.5, 0.9, 0.99]) * n_pairs, rtol=0, atol=1.5
        )


def test_coverage_estimates(spark, small_tables, exact):
    expected = exact(
        f"""SELECT coalesce(survey, 'all'), count(*), count(DISTINCT (survey, object_id)), count(DISTINCT cell)
            FROM {with_cell_sql(usable_rows_sql(ALL_CATALOGS), 2048, "cell")} GROUP BY ROLLUP (survey) ORDER BY 1"""
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(estimates.approx_coverage(spark, small_tables)),
        expected,
        strict=True,
    ):
        assert actual_row[:2] == expected_row[:2] and actual_row[2:] == pytest.approx(
            expected_row[2:], rel=0.03
        )


def test_separation_model_is_maximum_likelihood_fit(spark, small_tables, exact):
    matches_pdf = (
        learning.match_probability(spark, small_tables).orderBy("sep_arcsec").toPandas()
    )
    assert [(len(matches_pdf),)] == exact(
        f"SELECT count(*) FROM {nearest('spec_catalog', 'image_catalog', 5)}"
    )

    def compute_densities(weight, sigma):
        return (
            weight
            * np.exp(-(matches_pdf.sep_arcsec.to_numpy() ** 2) / (2 * sigma**2))
            / (2 * sigma**2),
            (1 - weight) / 25,
        )

    real_density, chance_density = compute_densities(
        matches_pdf.real_share[0], matches_pdf.sigma_arcsec[0]
    )
    grid_densities = (
        compute_densities(weight, sigma)
        for weight in np.linspace(0, 0.999, 80)
        for sigma in np.geomspace(0.01, 1, 200)
    )
    assert (
        np.log(real_density + chance_density).mean()
        > max(np.log(real + chance).mean() for real, chance in grid_densities) - 1e-4
    )
    np.testing.assert_allclose(
        matches_pdf.p_real, real_density / (real_density + chance_density), atol=1e-12
    )
    assert matches_pdf.p_real.is_monotonic_decreasing


def test_likelihood_ratios_outperform_nearest_neighbour_and_are_calibrated(spark):
    rng = np.random.default_rng(0)
    positions = [
        tuple(position) for position in rng.uniform(0, 0.2, (21_000, 2)).tolist()
    ]
    sources = positions[:1000]
    background = positions[1000:]
    # The first 700 sources have a bright counterpart with the same row_id among many faint objects.
    counterparts = [
        (i, *scatter(rng, sources[i], 0.8, 1)[0], rng.normal(19, 0.7))
        for i in range(700)
    ]
    background_rows = [
        (1000 + i, *position, 25 - rng.exponential(1.2))
        for i, position in enumerate(background)
    ]
    candidates = defaultdict(list)
    for row in compute_likelihood_ratios(
        make_dataframe(
            spark,
            [(i, *position) for i, position in enumerate(sources)],
            "row_id bigint, ra double, decl double",
        ),
        make_dataframe(
            spark,
            counterparts + background_rows,
            "row_id bigint, ra double, decl double, magnitude double",
        ),
        radius_arcsec=5.0,
    ).collect():
        candidates[row.row_id].append(row)

    assert all(sum(row.is_best for row in rows) == 1 for rows in candidates.values())
    assert all(sum(row.reliability for row in rows) < 1 for rows in candidates.values())
    best_matches = [row for rows in candidates.values() for row in rows if row.is_best]
    nearest_matches = [
        min(rows, key=lambda row: row.sep_arcsec) for rows in candidates.values()
    ]
    n_best_correct, n_nearest_correct = (
        sum(r.row_id == r.candidate_row_id for r in rows)
        for rows in (best_matches, nearest_matches)
    )
    assert n_best_correct > 680 > 630 > n_nearest_correct
    assert sum(row.reliability for row in best_matches) == pytest.approx(
        n_best_correct, rel=0.08
    )


def test_magnitude_breaks_tie_between_candidates_at_same_position(spark):
    rng = np.random.default_rng(1)
    sources = [(i, 10 + i / 100, 0.0) for i in range(100)]
    bright = [
        (1000 + i, *scatter(rng, position, 0.2, 1)[0], 18.2) for i, *position in sources
    ]
    faint = [(i, 50 + i / 100, 0.0, 24.2) for i in range(1, 900)] + [
        (0, *bright[0][1:3], 24.2)
    ]
    scored_df = compute_likelihood_ratios(
        make_dataframe(spark, sources, "row_id bigint, ra double, decl double"),
        make_dataframe(
            spark,
            bright + faint,
            "row_id bigint, ra double, decl double, magnitude double",
        ),
        radius_arcsec=5.0,
    ).where("row_id = 0")
    (_, _, _, faint_reliability), (_, _, _, bright_reliability) = actual = (
        to_sorted_tuples(
            scored_df, "candidate_row_id", "n_copies", "is_best", "reliability"
        )
    )
    assert [row[:3] for row in actual] == [
        (0, 2, False),
        (1000, 2, True),
    ] and 0 < faint_reliability < 0.1 < 0.9 < bright_reliability


def test_likelihood_ratio_match_covers_both_surveys(spark, small_tables, exact):
    scored_df = learning.likelihood_ratio_match(spark, small_tables)
    pairs_sql = pairs("spec_catalog", ALL_CATALOGS, 5)
    candidates = exact(
        f"SELECT b.survey, a.row_id, b.row_id AS candidate FROM {pairs_sql} ORDER BY ALL"
    )
    assert to_sorted_tuples(scored_df, "survey", "spec_row_id", "candidate_row_id") == [
        row for row in candidates if row[0] != "spec"
    ]
    best_matches_df = scored_df.where("is_best AND reliability BETWEEN 0 AND 1")
    expected = exact(
        f"SELECT DISTINCT b.survey, a.row_id FROM {pairs_sql} ORDER BY ALL"
    )
    assert to_sorted_tuples(best_matches_df, "survey", "spec_row_id") == [
        row for row in expected if row[0] != "spec"
    ]


def test_photometric_redshifts_halve_constant_baseline_error(
    spark, small_tables, exact, tmp_path
):
    predictions_df = learning.photo_redshift(spark, small_tables, str(tmp_path))
    predicted, z, train_z = get_holdout_ground_truth(exact, predictions_df, "s.z > 0")
    error, baseline_error = (
        np.median(np.abs(estimate - z) / (1 + z))
        for estimate in (predicted, np.median(train_z))
    )
    assert error < baseline_error / 2
    assert json.loads((tmp_path / "report.json").read_text())[
        "median_error"
    ] == pytest.approx(error, rel=0.1)
    assert json.loads((tmp_path / "model.json").read_text())["weights"]


def test_star_galaxy_classifier_meets_auc_threshold(
    spark, small_tables, exact, tmp_path
):
    p_star, z, _ = get_holdout_ground_truth(
        exact, learning.star_galaxy(spark, small_tables, str(tmp_path)), "true"
    )
    star_scores = p_star[np.abs(z) < 0.002]
    non_star_scores = p_star[np.abs(z) >= 0.002]
    auc = (np.sign(star_scores[:, None] - non_star_scores).mean() + 1) / 2
    assert auc >= 0.9
    assert json.loads((tmp_path / "report.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_spectra_components_match_reference_pca(spark, small_tables, exact, tmp_path):
    binned = exact(f"""SELECT row_id, list(mean ORDER BY bin) FROM (
                SELECT row_id, floor(wavelength::DOUBLE / 250) AS bin, avg(flux) AS mean FROM ({SPECTRUM_SAMPLES})
                WHERE {GOOD_SAMPLE} AND wavelength >= 4000 AND wavelength < 9000 GROUP BY 1, 2)
            GROUP BY 1 HAVING count(*) = 20 AND sum(mean ^ 2) > 0 ORDER BY 1""")
    vectors = np.array([means / np.linalg.norm(means) for _, means in binned])
    left_singular_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    actual = np.array(
        to_sorted_tuples(
            learning.spectra_components(spark, small_tables, str(tmp_path))
        )
    )
    np.testing.assert_allclose(
        json.loads((tmp_path / "model.json").read_text())["mean"], vectors.mean(axis=0)
    )
    assert actual[:, 0].tolist() == [row_id for row_id, _ in binned]
    np.testing.assert_allclose(
        np.abs(actual[:, 1:]),
        np.abs(left_singular_vectors * singular_values)[:, :3],
        atol=1e-8,
    )
