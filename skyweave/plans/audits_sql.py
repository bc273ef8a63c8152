"""DuckDB reference queries for :mod:`skyweave.plans.audits`."""

from skyweave.plans.common_sql import (
    ALL_CATALOGS,
    SEPARATION,
    UNWRAPPED_SPECTRA,
    HAS_USABLE_POSITION,
    usable_rows_sql,
    with_cell_sql,
)

INDEX_STATS = """
SELECT if(healpix IS NULL, 'total', concat_ws('/', healpix, object_group_id)) AS scope,
    count(*) AS n_entries, count(DISTINCT object_id) AS n_objects, count(DISTINCT folder) AS n_partitions,
    coalesce(max(in_folder), 0) AS largest_partition, coalesce(sum(14 + strlen(object_id)), 0)::BIGINT AS est_bytes
FROM (
    SELECT *, [healpix, object_group_id] AS folder, count(*) OVER (PARTITION BY healpix, object_group_id) AS in_folder
    FROM ir_index)
GROUP BY ROLLUP (healpix, object_group_id)"""

INDEX_VALIDATE = f"""
SELECT rule_name, n_entries, (SELECT count(*) FROM ir_index) AS n_total, n_entries = 0 AS passed
FROM (
    SELECT 'blank_id' AS rule_name, count(*) AS n_entries FROM ir_index WHERE object_id SIMILAR TO ' *'
    UNION ALL SELECT 'bad_position', count(*) FROM ir_index WHERE NOT {HAS_USABLE_POSITION}
    UNION ALL SELECT 'bad_cell', count(*) FROM ir_index WHERE healpix NOT BETWEEN 0 AND 3071
    UNION ALL SELECT 'bad_group', count(*) FROM ir_index WHERE object_group_id < 0
    UNION ALL SELECT 'repeated_row', count(*) FROM (FROM ir_index EXCEPT ALL SELECT DISTINCT * FROM ir_index)
    UNION ALL SELECT 'split_object', count(*) FROM (
        FROM ir_index QUALIFY count(DISTINCT [healpix, object_group_id]) OVER (PARTITION BY object_id) > 1))"""

_OBJECT_SUMMARY = """(
    SELECT object_id, count(*) AS n, list_sort(list(DISTINCT [healpix, object_group_id])) AS folders
    FROM {} GROUP BY 1)"""

INDEX_RECONCILE = f"""
WITH moved AS (
    SELECT DISTINCT a.object_id, true AS has_moved
    FROM {usable_rows_sql("ir_index")} a JOIN {usable_rows_sql("ir_sources")} b USING (object_id) WHERE {SEPARATION} > 0.2)
SELECT object_id,
    CASE WHEN i.n IS NULL THEN 'missing_in_index' WHEN d.n IS NULL THEN 'missing_in_data'
         WHEN i.folders <> d.folders THEN 'wrong_partition' WHEN has_moved THEN 'moved' END AS problem,
    coalesce(i.n, 0) AS n_index, coalesce(d.n, 0) AS n_data
FROM {_OBJECT_SUMMARY.format("ir_index")} i
FULL JOIN {_OBJECT_SUMMARY.format("ir_sources")} d USING (object_id)
LEFT JOIN moved USING (object_id)
WHERE problem IS NOT NULL"""

LOOKUP_VIOLATIONS = f"""
SELECT survey, r.row_id, file_path, object_id AS lookup_key, count(c.row_id) AS n_catalog_rows,
    count(DISTINCT [ra, decl]) FILTER (c.row_id IS NOT NULL) AS n_positions
FROM (
    SELECT 'spec' AS survey, row_id, file_path, object_id FROM {UNWRAPPED_SPECTRA}
    UNION ALL SELECT 'image', row_id, file_path, object_id::VARCHAR FROM image_records
) r LEFT JOIN {ALL_CATALOGS} c USING (survey, object_id)
GROUP BY 1, 2, 3, 4 HAVING n_catalog_rows <> 1"""

DUPLICATE_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, object_id::VARCHAR AS object_id, sum(n)::BIGINT AS n_rows,
        count(*) AS n_versions, min(lowest) AS first_row_id, max(highest) AS last_row_id
    FROM (
        SELECT * EXCLUDE (row_id), count(*) AS n, min(row_id) AS lowest, max(row_id) AS highest
        FROM {table} GROUP BY ALL)
    GROUP BY 2 HAVING n_rows > 1"""
    for table in (
        "spec_records",
        "image_records",
        "spec_catalog",
        "image_catalog",
        "ir_sources",
    )
)

POSITION_AUDIT = f"""
SELECT survey, row_id,
    CASE WHEN ra IS NULL OR decl IS NULL THEN 'missing'
         WHEN NOT isfinite(ra) OR NOT isfinite(decl) THEN 'not_finite'
         WHEN decl NOT BETWEEN -90 AND 90 THEN 'bad_decl'
         WHEN healpix <> true_healpix THEN 'wrong_cell'
         WHEN ra < 0 OR ra >= 360 THEN 'ra_out_of_range' END AS problem,
    ra, decl, healpix, true_healpix
FROM {ALL_CATALOGS}
LEFT JOIN (SELECT survey, row_id, true_healpix FROM {with_cell_sql(usable_rows_sql(ALL_CATALOGS), 16, "true_healpix")})
    USING (survey, row_id)
WHERE problem IS NOT NULL"""
