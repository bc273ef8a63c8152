"""Tests for the shared spectrum/cutout embedding on held-out pairs and malformed records."""

import json
from math import inf, nan

import numpy as np
import pytest

from skyweave.operators.embedding import (
    SharedSpace,
    extract_cutout_features,
    extract_spectrum_features,
)
from skyweave.plans import learning
from skyweave.plans.common_sql import MATCHED_RECORDS
from skyweave.sources.schemas import TABLE_SCHEMAS
from tests.comparison import run_sql
from tests.sky import make_dataframe
from tests.tables import EDGE_CASE_ROWS, make_cutout, spectrum, write_tables


def test_held_out_spectra_retrieve_matching_images(
    spark, small_tables, tmp_path, monkeypatch
):
    training_pairs, original_fit = [], SharedSpace.fit
    monkeypatch.setattr(
        SharedSpace,
        "fit",
        lambda pairs: training_pairs.extend(pairs.collect()) or original_fit(pairs),
    )
    tables = write_tables(tmp_path / "tables", small_tables, **EDGE_CASE_ROWS)
    rows = learning.shared_embedding(spark, tables, f"{tmp_path}/output").collect()
    embeddings = {(row.survey, row.row_id): np.array(row[2:]) for row in rows}
    records = run_sql(
        "SELECT row_id FROM spec_records UNION ALL SELECT row_id FROM image_records",
        tables,
    )
    assert (
        len(rows) == len(embeddings) == len(records)
        and np.isfinite(list(embeddings.values())).all()
    )

    pairs_sql = f"SELECT s.row_id AS spec, i.row_id AS image FROM {MATCHED_RECORDS}"
    held_out = run_sql(f"{pairs_sql} WHERE i.object_id % 5 = 0", tables)
    image_ids = set(held_out["image"].to_pylist())
    scores = []
    for pair in held_out.to_pylist():
        distances = {
            image_id: np.linalg.norm(
                embeddings["spec", pair["spec"]] - embeddings["image", image_id]
            )
            for image_id in image_ids
        }
        scores.append(
            sum(distance > distances[pair["image"]] for distance in distances.values())
            / (len(image_ids) - 1)
        )
    assert len(image_ids) >= 50 and np.mean(scores) >= 0.9
    assert training_pairs and image_ids.isdisjoint(
        pair.image_row_id for pair in training_pairs
    )
    report, model = (
        json.loads((tmp_path / f"output/{name}.json").read_text())
        for name in ("report", "model")
    )
    assert (
        report["held_out_score"] == pytest.approx(np.mean(scores))
        and len(model["image"]["directions"]) == 4
    )


def test_features_skip_invalid_values_and_tolerate_null_arrays(spark):
    spectra = [
        spectrum(0, "", spectrum_flux=[0.5, 1.5]),
        spectrum(
            1, "", spectrum_flux=[0.5, 1.5, nan], spectrum_ivar=None, spectrum_mask=None
        ),
        spectrum(2, "", spectrum_flux=[0.5, 9.0], spectrum_mask=[False, True]),
        spectrum(3, "", spectrum_flux=None),
        spectrum(4, "", spectrum_flux=[-3e38, inf], spectrum_lambda=None),
    ]
    actual = sorted(
        extract_spectrum_features(
            make_dataframe(spark, spectra, TABLE_SCHEMAS["spec_records"])
        ).collect()
    )
    two_bins = [1, 2, 3, 2, 2, 2, 2, 2]
    expected = np.arcsinh([two_bins, two_bins, [1] * 8, [0] * 8, [-6e38] * 8])
    assert np.array([row.features for row in actual]) == pytest.approx(expected)

    cutouts = [
        make_cutout(0, 0),
        make_cutout(1, 1, image_array=[[[1.0, 99.0], [3.0, 4.0]], None]),
        make_cutout(2, 2, image_array=[]),
    ]
    actual = sorted(
        extract_cutout_features(
            make_dataframe(spark, cutouts, TABLE_SCHEMAS["image_records"])
        ).collect()
    )
    unmasked_mean = np.repeat(
        [8 / 3 / np.exp(-0.25 / width**2) for width in (1.5, 3)], 5
    )
    assert np.array([row.features for row in actual]) == pytest.approx(
        np.arcsinh(np.outer([2, 2, 0], unmasked_mean))
    )
