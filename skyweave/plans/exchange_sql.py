"""DuckDB SQL reference queries for :mod:`skyweave.plans.exchange`."""

from skyweave.plans.common_sql import (
    IMAGE_FLUX,
    MATCHED_RECORDS,
    RESOLVED_CUTOUTS,
    RESOLVED_SPECTRA,
    SPECTRUM_FLUX,
    select_coordinates_sql,
    nearest,
)
from skyweave.plans.repository_sql import MATCHES_PATTERN


def _row_positions_sql(relation: str) -> str:
    return f"(SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS place FROM {relation})"


_DEFAULT_CUTOUTS = f"""(
    FROM {RESOLVED_CUTOUTS} SEMI JOIN survey_configs
    ON survey = 'image' AND split_name = 'train' AND is_default AND {MATCHES_PATTERN})"""

FOREIGN_SURVEY_LOAD = f"""
SELECT sp.place AS spec_place, s.object_id AS spec_object_id, s.z AS spec_z, {SPECTRUM_FLUX} AS spec_flux_sum,
    ip.place AS image_place, i.object_id::VARCHAR AS image_object_id, m.b.ra AS image_ra, m.b.decl AS image_dec,
    i.i_cmodel_mag AS image_i_cmodel_mag, {IMAGE_FLUX} AS image_flux_sum, m.b.healpix, m.sep AS sep_arcsec
FROM {MATCHED_RECORDS}
JOIN {_row_positions_sql(RESOLVED_SPECTRA)} sp ON sp.row_id = s.row_id
JOIN {_row_positions_sql(RESOLVED_CUTOUTS)} ip ON ip.row_id = i.row_id"""

CONFIG_MATCH_FETCH = f"""
WITH members AS (
    SELECT DISTINCT config, split_name, row_id
    FROM spec_records JOIN survey_configs ON survey = 'spec' AND {MATCHES_PATTERN}),
paired AS (
    SELECT config, split_name, a.row_id AS spec_row_id, b.row_id AS image_row_id
    FROM {nearest(select_coordinates_sql(RESOLVED_SPECTRA), select_coordinates_sql(_DEFAULT_CUTOUTS))} JOIN members ON members.row_id = a.row_id
    WHERE a.healpix = b.healpix),
fetched AS (
    SELECT config, split_name, 'spec' AS survey, file_path, row_id, {SPECTRUM_FLUX} AS flux
    FROM paired JOIN spec_records ON row_id = spec_row_id
    UNION ALL
    SELECT config, split_name, 'image', file_path, row_id, {IMAGE_FLUX}
    FROM paired JOIN image_records ON row_id = image_row_id)
SELECT config, split_name, survey, file_path, sum(times)::BIGINT AS n_pairs, count(*) AS n_fetched,
    sum(flux) AS flux_sum
FROM (SELECT *, count(*) AS times FROM fetched GROUP BY ALL)
GROUP BY ALL"""

SURVEY_APPEND = f"""
WITH firsts AS (
    SELECT DISTINCT ON (object_id) object_id, row_id, delivery, ra, decl, healpix, {SPECTRUM_FLUX} AS flux_sum
    FROM {RESOLVED_SPECTRA}
    JOIN (
        SELECT file_path, strftime(make_timestamp(epoch_us(min(modified_at))), '%Y-%m') AS delivery
        FROM repo_files GROUP BY 1
    ) USING (file_path)
    ORDER BY delivery, row_id),
starts AS (
    SELECT healpix, delivery, sum(n_groups) OVER (PARTITION BY healpix ORDER BY delivery) - n_groups AS start
    FROM (SELECT healpix, delivery, (count(*) + 9999) // 10000 AS n_groups FROM firsts GROUP BY ALL))
SELECT object_id, row_id, delivery, ra, decl, healpix,
    (start + (row_number() OVER (PARTITION BY healpix, delivery ORDER BY object_id) - 1) // 10000)::INT
        AS object_group_id,
    flux_sum
FROM firsts JOIN starts USING (healpix, delivery)"""
