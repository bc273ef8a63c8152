"""DuckDB SQL equivalents of the jobs in :mod:`skyweave.plans.runs`."""

from skyweave.plans.common_sql import (
    CATALOG_MATCH,
    RESOLVED_CUTOUTS,
    RESOLVED_SPECTRA,
    HAS_USABLE_POSITION,
    select_coordinates_sql,
    nearest,
    resolved_records_sql,
    usable_rows_sql,
)
from skyweave.plans.ingest_sql import WELL_FORMED_CUTOUTS, WELL_FORMED_SPECTRA

_TRIAL_CELL_RECORDS = (
    "(SELECT row_id, object_id, ra, decl, healpix, {} FROM {} WHERE file_cell = 1175)"
)

SINGLE_CELL_MATCH = f"""
SELECT a.row_id AS spec_row_id, b.row_id AS image_row_id, a.object_id AS spec_object_id,
    b.object_id AS image_object_id, sep AS sep_arcsec, a.z, b.i_cmodel_mag
FROM {nearest(_TRIAL_CELL_RECORDS.format("z", RESOLVED_SPECTRA), _TRIAL_CELL_RECORDS.format("i_cmodel_mag", RESOLVED_CUTOUTS))}
WHERE a.healpix = b.healpix"""

CROSSMATCH_RESUME = f"""
SELECT s.healpix, count(*) AS n_spec,
    count(*) FILTER (m.b.healpix <> s.healpix) AS n_lost,
    count(*) FILTER (m.b.healpix = s.healpix) AS n_kept,
    count(DISTINCT m.b.row_id) FILTER (m.b.healpix = s.healpix) AS n_images,
    avg(sep) FILTER (m.b.healpix = s.healpix) AS mean_sep_arcsec
FROM {usable_rows_sql("spec_catalog")} s LEFT JOIN {CATALOG_MATCH} m ON m.a.row_id = s.row_id
GROUP BY 1"""

RAW_TO_MATCHED_RUN = f"""
WITH spectra AS {select_coordinates_sql(resolved_records_sql(WELL_FORMED_SPECTRA, "spec_catalog"))},
    cutouts AS {select_coordinates_sql(resolved_records_sql(WELL_FORMED_CUTOUTS, "image_catalog"))},
    chosen AS {nearest("spectra", "cutouts")}
SELECT 'spec' AS survey, (SELECT count(*) FROM spec_records) AS n_raw,
    (SELECT count(*) FROM {WELL_FORMED_SPECTRA}) AS n_shaped,
    (SELECT count(*) FROM spectra) AS n_placed, (SELECT count(*) FROM spectra WHERE {HAS_USABLE_POSITION}) AS n_usable,
    count(*) AS n_paired, count(*) FILTER (a.healpix = b.healpix) AS n_merged
FROM chosen
UNION ALL
SELECT 'image', (SELECT count(*) FROM image_records), (SELECT count(*) FROM {WELL_FORMED_CUTOUTS}),
    (SELECT count(*) FROM cutouts), (SELECT count(*) FROM cutouts WHERE {HAS_USABLE_POSITION}),
    count(DISTINCT b.row_id), count(DISTINCT b.row_id) FILTER (a.healpix = b.healpix)
FROM chosen"""
