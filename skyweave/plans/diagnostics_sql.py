"""DuckDB reference queries for the jobs in :mod:`skyweave.plans.diagnostics`."""

from skyweave.plans.common_sql import (
    ALL_CATALOGS,
    CATALOG_MATCH,
    SEPARATION,
    nearest,
    pairs,
    ranked_pairs_sql,
    usable_rows_sql,
    with_cell_sql,
)

BORDER_LOSSES = f"""
SELECT lost.a.row_id AS spec_row_id, lost.b.row_id AS image_row_id, lost.a.healpix AS spec_healpix,
    lost.b.healpix AS image_healpix, lost.sep AS sep_arcsec,
    other.b.row_id AS same_cell_row_id, other.sep AS same_cell_sep_arcsec
FROM {CATALOG_MATCH} lost LEFT JOIN (
    SELECT DISTINCT ON (a.row_id) * FROM {ranked_pairs_sql("spec_catalog", "image_catalog")}
    WHERE a.healpix = b.healpix ORDER BY place
) other ON other.a.row_id = lost.a.row_id
WHERE lost.a.healpix <> lost.b.healpix"""

_FLOAT32_IMAGE_POSITIONS = f"(SELECT row_id, ra::FLOAT AS ra, decl::FLOAT AS decl FROM {usable_rows_sql('image_catalog')})"

INDEX_PRECISION_LOSS = f"""
SELECT *, CASE WHEN narrow_row_id IS NULL THEN 'lost' WHEN full_row_id IS NULL THEN 'gained'
               ELSE 'swapped' END AS effect
FROM (SELECT a.row_id AS spec_row_id, b.row_id AS full_row_id FROM {CATALOG_MATCH})
FULL JOIN (
    SELECT a.row_id AS spec_row_id, b.row_id AS narrow_row_id FROM {nearest("spec_catalog", _FLOAT32_IMAGE_POSITIONS)}
) USING (spec_row_id)
WHERE full_row_id IS DISTINCT FROM narrow_row_id"""

MIDPOINT_ERRORS = f"""
SELECT spec_row_id, image_row_id, a.ra, a.decl, b.ra AS true_ra, b.decl AS true_decl, {SEPARATION} AS error_arcsec
FROM (
    SELECT spec_row_id, image_row_id, plain AS a,
        struct_pack(ra := (degrees(atan2(y, x)) + 360) % 360, decl := degrees(atan2(z, sqrt(x * x + y * y)))) AS b
    FROM (
        SELECT a.row_id AS spec_row_id, b.row_id AS image_row_id,
            struct_pack(ra := (a.ra + b.ra) / 2, decl := (a.decl + b.decl) / 2) AS plain,
            sin(radians(90 - abs(a.decl))) AS a_width, sin(radians(90 - abs(b.decl))) AS b_width,
            a_width * cos(radians(a.ra)) + b_width * cos(radians(b.ra)) AS x,
            a_width * sin(radians(a.ra)) + b_width * sin(radians(b.ra)) AS y,
            sin(radians(a.decl)) + sin(radians(b.decl)) AS z
        FROM {CATALOG_MATCH} WHERE a.healpix = b.healpix))
WHERE error_arcsec > 0.001"""

PAIR_COUNTS = f"""
SELECT from_arcsec, to_arcsec, count(sep) AS n_pairs,
    n_pairs / (pi() * (to_arcsec ^ 2 - from_arcsec ^ 2)) AS pairs_per_sq_arcsec
FROM (VALUES (0, 1), (1, 2), (2, 4), (4, 8), (8, 16), (16, 32)) bins (from_arcsec, to_arcsec)
LEFT JOIN (SELECT sep FROM {pairs("image_catalog", "image_catalog", 32)} WHERE a.object_id < b.object_id)
    ON sep >= from_arcsec AND sep < to_arcsec
GROUP BY 1, 2"""

AMBIGUOUS_MATCHES = f"""
SELECT spec_row_id, ids[1] AS image_row_id, seps[1] AS sep_arcsec, len(ids) AS n_candidates,
    count(*) OVER (PARTITION BY ids[1]) AS n_claims, ids[2] AS second_row_id, seps[2] AS second_sep_arcsec
FROM (
    SELECT a.row_id AS spec_row_id, list(b.row_id ORDER BY place) AS ids, list(sep ORDER BY place) AS seps
    FROM {ranked_pairs_sql("spec_catalog", "image_catalog")} GROUP BY 1)
QUALIFY n_candidates > 1 OR n_claims > 1"""

RADIUS_SWEEP = f"""
SELECT radius_mas::INT AS radius_mas, count(*) FILTER (place = 1) AS n_initial,
    count(*) FILTER (place = 1 AND a.healpix = b.healpix) AS n_final,
    count(*) FILTER (place = 2) AS n_ambiguous, count(sep) AS n_all_pairs
FROM generate_series(250, 5000, 250) radii (radius_mas)
LEFT JOIN {ranked_pairs_sql("spec_catalog", "image_catalog", 5)} ON sep < radius_mas / 1000
GROUP BY 1"""

CHANCE_MATCH_RATE = f"""
WITH shifted AS (
    SELECT row_id, programme, shift_arcsec, ra, decl + shift_arcsec / 3600 AS decl
    FROM (SELECT *, unnest([-60, -15, 15, 60]) AS shift_arcsec FROM {usable_rows_sql("spec_catalog")}))
SELECT programme, shift_arcsec, count(row_id) AS n_spec,
    count(sep) AS n_real, count(hit) AS n_chance, n_chance / nullif(n_real, 0) AS chance_share
FROM (SELECT DISTINCT programme, shift_arcsec FROM shifted)
LEFT JOIN {usable_rows_sql("shifted")} USING (programme, shift_arcsec)
LEFT JOIN (SELECT a.row_id, sep FROM {CATALOG_MATCH}) USING (row_id)
LEFT JOIN (SELECT DISTINCT a.row_id, a.shift_arcsec, true AS hit FROM {pairs("shifted", "image_catalog")})
    USING (row_id, shift_arcsec)
GROUP BY 1, 2"""

_PROBES = f"""(
    SELECT struct_pack(origin := row_id, offset_mas) AS row_id, object_id, offset_mas, ra,
        decl + if(decl > 0, -1, 1) * offset_mas / 3600000 AS decl,
        origin.row_id IN (
            SELECT a.row_id FROM {pairs("image_catalog", "image_catalog", 3)} WHERE a.object_id <> b.object_id
        ) AS crowded
    FROM (SELECT *, unnest([200, 500, 800]) AS offset_mas FROM {usable_rows_sql("image_catalog")}) origin)"""

INJECTION_RECOVERY = f"""
WITH probes AS MATERIALIZED {with_cell_sql(_PROBES, 16, "healpix")}, paired AS (
    SELECT a.row_id, a.object_id = b.object_id AS is_right, a.healpix = b.healpix AS same_cell,
        row_number() OVER (PARTITION BY b.row_id, a.offset_mas ORDER BY sep, a.row_id) = 1 AS is_mutual
    FROM {ranked_pairs_sql("probes", "image_catalog")} QUALIFY place = 1
), judged AS (
    SELECT *, unnest(['nearest', 'same_cell', 'mutual']) AS matcher, unnest([true, same_cell, is_mutual]) AS kept
    FROM probes LEFT JOIN paired USING (row_id))
SELECT matcher, offset_mas, crowded, count(row_id) AS n_probes, count(*) FILTER (kept AND is_right) AS n_right,
    count(*) FILTER (kept AND NOT is_right) AS n_wrong, n_probes - n_right - n_wrong AS n_lost
FROM (
    FROM unnest(['nearest', 'same_cell', 'mutual']) rules (matcher), unnest([200, 500, 800]) offsets (offset_mas),
        unnest([false, true]) fields (crowded)
) LEFT JOIN judged USING (matcher, offset_mas, crowded)
GROUP BY 1, 2, 3"""

COMPLETENESS_BY_MAGNITUDE = f"""
SELECT floor(2 * i_cmodel_mag)::INT AS mag_bin, count(*) AS n_image, count(hit) AS n_matched,
    n_matched / n_image AS matched_share
FROM {usable_rows_sql("image_catalog")}
LEFT JOIN (SELECT DISTINCT b.row_id, true AS hit FROM {CATALOG_MATCH} WHERE a.healpix = b.healpix) USING (row_id)
WHERE isfinite(i_cmodel_mag) AND i_cmodel_mag BETWEEN 0 AND 40
GROUP BY 1"""

SURVEY_MATCH_MATRIX = f"""
SELECT left_survey, right_survey,
    (SELECT count(*) FROM {usable_rows_sql(ALL_CATALOGS)} WHERE survey = left_survey) AS n_left,
    count(sep) AS n_initial, count(*) FILTER (a.healpix = b.healpix) AS n_final,
    count(DISTINCT b.row_id) FILTER (a.healpix = b.healpix) AS n_right_used
FROM (VALUES ('spec', 'image'), ('spec', 'ir'), ('image', 'spec'), ('image', 'ir'), ('ir', 'spec'), ('ir', 'image'))
    directions (left_survey, right_survey)
LEFT JOIN (
    FROM {pairs(ALL_CATALOGS, ALL_CATALOGS)}
    QUALIFY row_number() OVER (PARTITION BY a.survey, a.row_id, b.survey ORDER BY sep, b.row_id) = 1
) ON a.survey = left_survey AND b.survey = right_survey
GROUP BY 1, 2"""
