"""DuckDB reference queries for :mod:`skyweave.plans.products`."""

from skyweave.plans.common_sql import (
    IMAGE_FLUX,
    MATCHED_RECORDS,
    RESOLVED_CUTOUTS,
    RESOLVED_SPECTRA,
    SPECTRUM_FLUX,
    select_coordinates_sql,
    pairs,
)
from skyweave.plans.searches_sql import CONES


def _nearest_in_cones_sql(positions: str) -> str:
    return f"""(
        SELECT a.target_id, arg_min(b.row_id, (sep, b.row_id)) AS row_id, min(sep) AS sep
        FROM {pairs(CONES, select_coordinates_sql(positions), "a.radius_arcsec")} GROUP BY 1)"""


MERGED_DATASET = f"""
SELECT s.row_id AS spec_row_id, i.row_id AS image_row_id, i.object_id::VARCHAR AS object_id, i.file_path, s.programme,
    m.b.ra, m.b.decl, m.b.healpix, s.z, i.i_cmodel_mag, len(spectrum_flux) || 'x1' AS spectrum_shape,
    {SPECTRUM_FLUX} AS spectrum_flux_sum, {IMAGE_FLUX} AS image_flux_sum
FROM {MATCHED_RECORDS}"""

TARGET_RECORDS = f"""
FROM (SELECT target_id FROM sky_targets)
LEFT JOIN (
    SELECT target_id, row_id AS spec_row_id, sep AS spec_sep_arcsec, z AS spec_z, {SPECTRUM_FLUX} AS spec_flux_sum
    FROM {_nearest_in_cones_sql(RESOLVED_SPECTRA)} JOIN spec_records USING (row_id)
) USING (target_id)
LEFT JOIN (
    SELECT target_id, row_id AS image_row_id, sep AS image_sep_arcsec, i_cmodel_mag AS image_i_cmodel_mag,
        {IMAGE_FLUX} AS image_flux_sum
    FROM {_nearest_in_cones_sql(RESOLVED_CUTOUTS)} JOIN image_records USING (row_id)
) USING (target_id)
LEFT JOIN (
    SELECT target_id, row_id AS ir_row_id, sep AS ir_sep_arcsec, k_mag AS ir_k_mag
    FROM {_nearest_in_cones_sql("ir_sources")} JOIN ir_sources USING (row_id)
) USING (target_id)"""
