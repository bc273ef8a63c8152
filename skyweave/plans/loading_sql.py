"""DuckDB SQL reference queries for :mod:`skyweave.plans.loading`."""

from skyweave.plans.common_sql import (
    CATALOG_MATCH,
    IMAGE_FLUX,
    RESOLVED_CUTOUTS,
    RESOLVED_SPECTRA,
    RECORD_MATCH,
    SEPARATION,
    SPECTRUM_FLUX,
    select_coordinates_sql,
    nearest,
    pairs,
    usable_rows_sql,
)
from skyweave.plans.layout_sql import RANK_IN_CELL
from skyweave.plans.searches_sql import CONES

# FROM clause joining image matches ``m``, infrared matches ``n``, spectra ``s`` and cutouts ``i``.
_ALIGNED = f"""
    {RECORD_MATCH} m
    JOIN {nearest(select_coordinates_sql(RESOLVED_SPECTRA), "ir_sources")} n ON n.a.row_id = m.a.row_id
    JOIN spec_records s ON s.row_id = m.a.row_id
    JOIN image_records i ON i.row_id = m.b.row_id"""

_RECORD_KEY = "b.object_id, b.healpix, b.object_group_id"
_FIRST_SOURCES = f"(FROM ir_sources b QUALIFY row_id = min(row_id) OVER (PARTITION BY {_RECORD_KEY}))"
_RECORD_JOIN_CONDITION = "d.object_id = b.object_id AND d.healpix = b.healpix AND d.object_group_id = b.object_group_id"
_FIRST_CUTOUTS = f"(FROM {select_coordinates_sql(RESOLVED_CUTOUTS)} QUALIFY row_id = min(row_id) OVER (PARTITION BY object_id))"

SINGLE_SURVEY_LOAD = """
SELECT * REPLACE (healpix::BIGINT AS healpix, object_group_id::INT AS object_group_id)
FROM ir_sources SEMI JOIN ir_index USING (healpix, object_group_id)"""

INDEX_FIRST_LOAD = f"""
SELECT a.row_id AS spec_row_id, a.object_id AS spec_object_id, d.row_id AS ir_row_id,
    d.object_id AS ir_object_id, d.healpix::BIGINT AS healpix, d.object_group_id::INT AS object_group_id,
    sep AS sep_arcsec, j_mag, k_mag, note
FROM {nearest("spec_catalog", "ir_index", ties=_RECORD_KEY)}
JOIN ir_sources d ON {_RECORD_JOIN_CONDITION}
QUALIFY d.row_id = min(d.row_id) OVER (PARTITION BY a.row_id)"""

FETCHED_RECORD_CHECK = f"""
WITH fetched AS (
    SELECT a.row_id AS spec_row_id, b.object_id AS entry_object_id, d.row_id AS fetched_row_id
    FROM {nearest("spec_catalog", "ir_index", ties=_RECORD_KEY)} LEFT JOIN {_FIRST_SOURCES} d ON {_RECORD_JOIN_CONDITION}
), near AS (
    SELECT spec_row_id FROM fetched
    JOIN {usable_rows_sql("spec_catalog")} a ON a.row_id = spec_row_id JOIN {usable_rows_sql("ir_sources")} b ON b.row_id = fetched_row_id
    WHERE {SEPARATION} < 1
), direct AS (
    SELECT a.row_id AS spec_row_id, b.row_id AS direct_row_id, b.object_id FROM {nearest("spec_catalog", "ir_sources")})
SELECT spec_row_id, entry_object_id, fetched_row_id, direct_row_id,
    CASE WHEN entry_object_id IS NULL THEN 'unindexed'
         WHEN entry_object_id NOT IN (SELECT object_id FROM ir_sources) THEN 'withdrawn'
         WHEN fetched_row_id IS NULL THEN 'misfiled'
         WHEN spec_row_id NOT IN (FROM near) THEN 'too_far'
         WHEN object_id <> entry_object_id THEN 'other_object' ELSE 'confirmed' END AS status
FROM fetched FULL JOIN direct USING (spec_row_id)"""

STANDARD_INDEX_LOAD = f"""
SELECT i.object_id::VARCHAR AS image_object_id, i.row_id AS image_row_id, i.i_cmodel_mag AS image_i_cmodel_mag,
    {IMAGE_FLUX} AS image_flux_sum, d.object_id AS ir_object_id, d.row_id AS ir_row_id,
    d.healpix::BIGINT AS ir_healpix, d.object_group_id::INT AS ir_object_group_id, d.k_mag AS ir_k_mag,
    d.note AS ir_note, sep AS sep_arcsec
FROM {nearest(_FIRST_CUTOUTS, "ir_index", ties=_RECORD_KEY)}
JOIN {_FIRST_SOURCES} d ON {_RECORD_JOIN_CONDITION}
JOIN image_records i ON i.row_id = a.row_id"""

CUSTOM_MATCHER_LOAD = f"""
SELECT healpix::BIGINT AS healpix, object_group_id::INT AS object_group_id, n_targets,
    count(row_id) AS n_rows, avg(k_mag) FILTER (isfinite(k_mag)) AS mean_k_mag
FROM (
    SELECT b.healpix, b.object_group_id, count(DISTINCT a.target_id) AS n_targets
    FROM {pairs(CONES, "ir_index", "a.radius_arcsec")} GROUP BY 1, 2
) LEFT JOIN ir_sources USING (healpix, object_group_id)
GROUP BY 1, 2, 3"""

MULTI_SURVEY_LOAD = f"""
SELECT s.row_id AS spec_row_id, m.a.object_id AS spec_object_id, s.z AS spec_z, {SPECTRUM_FLUX} AS spec_flux_sum,
    i.row_id AS image_row_id, i.object_id::VARCHAR AS image_object_id, i.i_cmodel_mag AS image_i_cmodel_mag,
    {IMAGE_FLUX} AS image_flux_sum, m.sep AS image_sep_arcsec,
    n.b.row_id AS ir_row_id, n.b.object_id AS ir_object_id, n.b.z AS ir_z, n.b.k_mag AS ir_k_mag,
    n.sep AS ir_sep_arcsec
FROM {_ALIGNED}"""

MATCH_PARTITION_PLAN = f"""
WITH needed AS (
    SELECT DISTINCT unnest(['spec', 'image', 'ir']) AS survey, unnest([m.a.row_id, m.b.row_id, n.b.row_id]) AS row_id,
        true AS is_needed
    FROM {CATALOG_MATCH} m JOIN {nearest("spec_catalog", "ir_sources")} n ON n.a.row_id = m.a.row_id
), stored AS (
    SELECT 'spec' AS survey, row_id, healpix, {RANK_IN_CELL} // 10000 AS object_group_id FROM spec_catalog
    UNION ALL SELECT 'image', row_id, healpix, {RANK_IN_CELL} // 10000 FROM image_catalog
    UNION ALL SELECT 'ir', row_id, healpix, object_group_id FROM ir_sources
)
SELECT survey, healpix, object_group_id::INT AS object_group_id, count(*) AS n_rows,
    count(is_needed) AS n_needed, n_needed > 0 AS wanted
FROM stored LEFT JOIN needed USING (survey, row_id)
GROUP BY 1, 2, 3"""

ALIGNED_MEMBER = f"""
SELECT i.row_id, i.object_id::VARCHAR AS object_id, m.b.ra, m.b.decl, m.b.healpix, i.i_cmodel_mag,
    {IMAGE_FLUX} AS flux_sum, count(*) AS n_matches
FROM {_ALIGNED}
GROUP BY ALL"""

ALIGNED_FILTER = f"""
SELECT s.row_id AS spec_row_id, i.row_id AS image_row_id, n.b.row_id AS ir_row_id, s.z, i.i_cmodel_mag, n.b.k_mag
FROM {_ALIGNED}
WHERE s.zwarning = 0 AND i.i_extendedness_value = 1 AND isfinite(n.b.k_mag) AND n.b.k_mag < 20"""

ALIGNED_MAP = f"""
SELECT match_id, survey, row_id, cos(radians(decl)) * cos(radians(ra)) AS ux,
    cos(radians(decl)) * sin(radians(ra)) AS uy, sin(radians(decl)) AS uz
FROM (
    SELECT s.row_id AS match_id, unnest(['spec', 'image', 'ir']) AS survey,
        unnest([m.a.row_id, m.b.row_id, n.b.row_id]) AS row_id,
        unnest([m.a.ra, m.b.ra, n.b.ra]) AS ra, unnest([m.a.decl, m.b.decl, n.b.decl]) AS decl
    FROM {_ALIGNED})"""
