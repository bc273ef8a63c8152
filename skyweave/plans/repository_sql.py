"""DuckDB reference queries for :mod:`skyweave.plans.repository`."""

from skyweave.plans.common_sql import IMAGE_FLUX, SPECTRUM_FLUX, pairs

_CURRENT_FILES = """(
    SELECT DISTINCT ON (file_path) *, count(DISTINCT modified_at) OVER (PARTITION BY file_path) AS n_uploads
    FROM repo_files ORDER BY modified_at DESC, size_bytes DESC NULLS LAST)"""
MATCHES_PATTERN = (
    r"regexp_full_match(file_path, replace(regexp_escape(file_pattern), '\*', '[^/]*'))"
)
_RECORDS = f"""(
    SELECT 'spec' AS survey, row_id, object_id, file_path, file_cell, {SPECTRUM_FLUX} AS flux FROM spec_records
    UNION ALL
    SELECT 'image', row_id, object_id::VARCHAR, file_path, file_cell, {IMAGE_FLUX} FROM image_records)"""

FILE_INVENTORY = f"""
SELECT file_path, folders[1] AS survey, cell AS healpix, object_group_id,
    CASE WHEN '_index' IN folders AND file_path LIKE '%.parquet' THEN 'index'
         WHEN cell IS NOT NULL AND (file_path LIKE '%.hdf5' OR file_path LIKE '%.parquet') THEN 'data'
         ELSE 'other' END AS kind,
    size_bytes, modified_at, n_uploads
FROM (
    SELECT *,
        [f[9:] FOR f IN folders IF f SIMILAR TO 'healpix=[0-9]{{1,9}}'][1]::BIGINT AS cell,
        [f[17:] FOR f IN folders IF f SIMILAR TO 'object_group_id=[0-9]{{1,9}}'][1]::INT AS object_group_id
    FROM (SELECT *, array_pop_back(string_split(file_path, '/')) AS folders FROM {_CURRENT_FILES}))"""

CONFIG_FILES = f"""
SELECT DISTINCT survey, config, split_name, file_path, size_bytes
FROM {_CURRENT_FILES} JOIN survey_configs ON {MATCHES_PATTERN}"""

CONFIG_CARDS = f"""
SELECT cards.*, count(file_path) AS n_files, count(DISTINCT healpix) AS n_cells,
    coalesce(sum(files.size_bytes), 0)::BIGINT AS n_bytes
FROM (
    SELECT survey, config, split_name, bool_or(is_default) AS is_default,
        any_value(COLUMNS(['description', 'homepage', 'license', 'citation']) ORDER BY entry_id)
    FROM survey_configs GROUP BY 1, 2, 3
) cards
LEFT JOIN ({CONFIG_FILES}) files USING (survey, config, split_name)
LEFT JOIN (SELECT file_path, healpix FROM ({FILE_INVENTORY})) USING (file_path)
GROUP BY ALL"""

CONFIG_SCAN = f"""
SELECT survey, config, split_name, file_cell, count(*) AS n_records, count(DISTINCT file_path) AS n_files,
    count(DISTINCT object_id) AS n_objects, sum(flux) AS flux_sum
FROM (
    SELECT DISTINCT config, split_name, records.*
    FROM {_RECORDS} records JOIN survey_configs c ON c.survey = records.survey AND {MATCHES_PATTERN})
GROUP BY ALL"""

PARTITION_FILE_SELECTION = f"""
SELECT file_path, healpix::BIGINT AS healpix, object_group_id::INT AS object_group_id, size_bytes
FROM (SELECT DISTINCT b.healpix, b.object_group_id FROM {pairs("spec_catalog", "ir_index")})
JOIN {_CURRENT_FILES}
    ON array_pop_back(string_split(file_path, '/'))
        = ['ir', 'healpix=' || healpix, 'object_group_id=' || object_group_id]
WHERE file_path LIKE '%.parquet'"""

ID_LOOKUP = f"""
WITH wanted AS (
    SELECT request_id, survey, file_path, key_no,
        CASE WHEN survey = 'spec' THEN trim(id, 'b''')
             WHEN id SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(id AS BIGINT)::VARCHAR END AS object_id
    FROM (SELECT *, unnest(object_ids) AS id, generate_subscripts(object_ids, 1)::INT AS key_no FROM id_requests))
SELECT DISTINCT ON (request_id, key_no) request_id, key_no, survey, row_id, object_id, flux AS flux_sum
FROM wanted
JOIN (SELECT * REPLACE (trim(object_id, 'b''') AS object_id) FROM {_RECORDS}) USING (survey, file_path, object_id)
ORDER BY row_id"""
