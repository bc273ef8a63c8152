"""DuckDB reference queries for :mod:`skyweave.plans.matching`."""

from skyweave.plans.common_sql import (
    CATALOG_MATCH,
    IMAGE_FLUX,
    MATCHED_RECORDS,
    RECORD_MATCH,
    SPECTRUM_FLUX,
    UNWRAPPED_SPECTRA,
    HAS_USABLE_POSITION,
    nearest,
    pairs,
    usable_rows_sql,
)

CROSSMATCH_CATALOG = f"""
SELECT a.row_id AS spec_row_id, a.object_id AS spec_object_id, a.ra AS spec_ra, a.decl AS spec_decl,
    a.healpix AS spec_healpix, b.row_id AS image_row_id, b.object_id AS image_object_id,
    b.ra AS image_ra, b.decl AS image_decl, b.healpix AS image_healpix, sep AS sep_arcsec,
    a.object_id, (a.ra + b.ra) / 2 AS ra, (a.decl + b.decl) / 2 AS decl, a.healpix
FROM {CATALOG_MATCH} WHERE a.healpix = b.healpix"""

CROSSMATCH_MERGED = f"""
SELECT s.row_id AS spec_row_id, i.row_id AS image_row_id, m.a.object_id AS spec_object_id, s.z,
    {SPECTRUM_FLUX} AS spectrum_flux_sum, i.object_id::VARCHAR AS object_id, m.b.healpix,
    i.i_cmodel_mag, {IMAGE_FLUX} AS image_flux_sum
FROM {MATCHED_RECORDS}"""

CROSSMATCH_REPORT = f"""
SELECT (SELECT count(*) FROM spec_catalog) AS n_spec,
    (SELECT count(*) FROM image_catalog) AS n_image,
    (SELECT count(*) FROM spec_catalog WHERE NOT {HAS_USABLE_POSITION}) AS n_spec_unusable,
    (SELECT count(*) FROM image_catalog WHERE NOT {HAS_USABLE_POSITION}) AS n_image_unusable,
    count(*) AS n_initial,
    count(*) FILTER (a.healpix <> b.healpix) AS n_lost_at_borders,
    count(*) FILTER (a.healpix = b.healpix) AS n_final,
    count(DISTINCT a.healpix) FILTER (a.healpix = b.healpix) AS n_cells
FROM {CATALOG_MATCH}"""

MATCHES_PER_CELL = f"""
SELECT s.healpix, count(*) AS n_spec,
    count(*) FILTER (m.b.healpix <> s.healpix) AS n_lost,
    count(*) FILTER (m.b.healpix = s.healpix) AS n_kept,
    count(DISTINCT m.b.row_id) FILTER (m.b.healpix = s.healpix) AS n_partners,
    avg(sep) FILTER (m.b.healpix = s.healpix) AS mean_sep_arcsec
FROM {usable_rows_sql("spec_catalog")} s LEFT JOIN {nearest("spec_catalog", "ir_sources")} m ON m.a.row_id = s.row_id
GROUP BY 1"""

CROSSMATCH_ALL_COLUMNS = f"""
SELECT a.row_id AS spec_row_id, a.object_id AS spec_object_id, a.ra AS spec_ra, a.decl AS spec_decl,
    a.healpix AS spec_healpix, a.programme, a.z AS spec_z,
    b.row_id AS ir_row_id, b.object_id AS ir_object_id, b.ra AS ir_ra, b.decl AS ir_decl,
    b.healpix AS ir_healpix, b.object_group_id, b.j_mag, b.k_mag, b.z AS ir_z, b.note,
    a.object_id, (a.ra + b.ra) / 2 AS ra, (a.decl + b.decl) / 2 AS decl, a.healpix
FROM {nearest("spec_catalog", "ir_sources")} WHERE a.healpix = b.healpix"""

MERGE_CLASHING_SCHEMAS = f"""
SELECT b.row_id, b.object_id, b.ra, b.decl, b.healpix, a.programme, b.z,
    b.object_group_id, b.j_mag, b.k_mag, b.note
FROM {nearest("spec_catalog", "ir_sources")} WHERE a.healpix = b.healpix"""

CROSSMATCH_OUTER = f"""
WITH chosen AS (SELECT a.row_id AS s, b.row_id AS i, sep, a.healpix = b.healpix AS kept FROM {CATALOG_MATCH})
SELECT s AS spec_row_id, i AS image_row_id, sep AS sep_arcsec, 'matched' AS status FROM chosen WHERE kept
UNION ALL
SELECT row_id, NULL, NULL,
    CASE WHEN NOT {HAS_USABLE_POSITION} THEN 'unusable' WHEN row_id IN (SELECT s FROM chosen) THEN 'border' ELSE 'alone' END
FROM spec_catalog WHERE row_id NOT IN (SELECT s FROM chosen WHERE kept)
UNION ALL
SELECT NULL, row_id, NULL,
    CASE WHEN NOT {HAS_USABLE_POSITION} THEN 'unusable' WHEN row_id IN (SELECT i FROM chosen) THEN 'border'
         WHEN row_id IN (SELECT b.row_id FROM {pairs("spec_catalog", "image_catalog")}) THEN 'passed_over'
         ELSE 'alone' END
FROM image_catalog WHERE row_id NOT IN (SELECT i FROM chosen WHERE kept)"""

CROSSMATCH_PARITY = f"""
WITH spectra AS (
    SELECT s.row_id, s.object_id, struct_update(s, row_id := 0)::VARCHAR AS content FROM {UNWRAPPED_SPECTRA} s
), cutouts AS (
    SELECT i.row_id, i.object_id, struct_update(i, row_id := 0)::VARCHAR AS content FROM image_records i
), merged AS (
    SELECT 'a' AS route, s.object_id AS spec_object_id, i.object_id AS image_object_id,
        md5(s.content || i.content) AS content
    FROM {CATALOG_MATCH} m
    JOIN (SELECT DISTINCT ON (object_id) * FROM spectra ORDER BY row_id) s ON s.object_id = m.a.object_id
    JOIN (SELECT DISTINCT ON (object_id) * FROM cutouts ORDER BY row_id) i ON i.object_id = m.b.object_id
    WHERE m.a.healpix = m.b.healpix
    UNION ALL
    SELECT 'b', s.object_id, i.object_id, md5(s.content || i.content)
    FROM {RECORD_MATCH} m JOIN spectra s ON s.row_id = m.a.row_id JOIN cutouts i ON i.row_id = m.b.row_id
    WHERE m.a.healpix = m.b.healpix
)
SELECT spec_object_id, image_object_id,
    count(*) FILTER (route = 'a') AS rows_a, count(*) FILTER (route = 'b') AS rows_b,
    CASE WHEN rows_b = 0 THEN 'only_a' WHEN rows_a = 0 THEN 'only_b'
         WHEN list_sort(list(DISTINCT content) FILTER (route = 'a'))
            = list_sort(list(DISTINCT content) FILTER (route = 'b')) THEN 'equal'
         ELSE 'different' END AS verdict
FROM merged GROUP BY 1, 2"""
