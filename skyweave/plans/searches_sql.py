"""DuckDB SQL equivalents of the jobs in :mod:`skyweave.plans.searches`."""

from skyweave.plans.common_sql import (
    ALL_CATALOGS,
    CATALOG_MATCH,
    nearest,
    pairs,
    ranked_pairs_sql,
)


def chained(relation: str, link_arcsec: float) -> str:
    """Build SQL mapping each usable ``row_id`` to ``root``, the lowest ID in its connected component."""
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED (
            SELECT a.row_id AS u, b.row_id AS v FROM {pairs(relation, relation, link_arcsec)}
        ), reached (row_id, root) AS (
            SELECT u, u FROM links GROUP BY u HAVING min(v) = u
            UNION
            SELECT v, root FROM reached JOIN links ON u = row_id WHERE v > root
        )
        SELECT row_id, min(root) AS root FROM reached GROUP BY row_id)"""


RADIUS_PAIRS = f"""
SELECT a.row_id AS spec_row_id, b.row_id AS image_row_id, a.object_id AS spec_object_id,
    b.object_id AS image_object_id, sep AS sep_arcsec
FROM {pairs("spec_catalog", "image_catalog")}"""

NEAREST_ANY_DISTANCE = f"""
WITH near AS MATERIALIZED {nearest("spec_catalog", "image_catalog", 600)},
    lonely AS (FROM spec_catalog WHERE row_id NOT IN (SELECT a.row_id FROM near))
SELECT a.row_id AS spec_row_id, arg_min(b.row_id, (sep, b.row_id)) AS image_row_id,
    arg_min(b.object_id, (sep, b.row_id)) AS image_object_id, min(sep) AS sep_arcsec
FROM (FROM near UNION ALL FROM {pairs("lonely", "image_catalog", 648001)})
GROUP BY 1"""

K_NEAREST = f"""
SELECT a.row_id AS spec_row_id, place::INT AS neighbour_no, b.row_id AS image_row_id,
    sep AS sep_arcsec, b.i_cmodel_mag
FROM {ranked_pairs_sql("spec_catalog", "image_catalog", 30)} WHERE place <= 5"""

MUTUAL_NEAREST = f"""
SELECT there.a.row_id AS spec_row_id, there.b.row_id AS image_row_id, there.sep AS sep_arcsec
FROM {CATALOG_MATCH} there JOIN {nearest("image_catalog", "spec_catalog")} back
    ON back.a.row_id = there.b.row_id AND back.b.row_id = there.a.row_id"""

CONES = """(
    FROM (SELECT * REPLACE (coalesce(radius_arcsec, 1) AS radius_arcsec) FROM sky_targets)
    WHERE isfinite(radius_arcsec) AND radius_arcsec > 0)"""

CONE_SEARCH = f"""
SELECT a.target_id, b.row_id, b.object_id, sep AS sep_arcsec, b.i_cmodel_mag
FROM {pairs(CONES, "image_catalog", "a.radius_arcsec")}"""

REPEAT_SPECTRA = f"""
SELECT a.row_id AS a_row_id, b.row_id AS b_row_id, a.programme AS a_programme, b.programme AS b_programme,
    sep AS sep_arcsec,
    CASE WHEN isfinite(a.z) AND isfinite(b.z) AND a.z > -1 AND b.z > -1
         THEN 299792.458 * (b.z - a.z) / (1 + a.z) END AS velocity_kms
FROM {pairs("spec_catalog", "spec_catalog")} WHERE a.row_id < b.row_id AND a.object_id <> b.object_id"""

FRIENDS_OF_FRIENDS = f"""
SELECT row_id, object_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size
FROM {chained("image_catalog", 2)} JOIN image_catalog USING (row_id)"""

MASTER_CATALOG = f"""
WITH numbered AS MATERIALIZED (
    SELECT survey, row_id AS own_id, ra, decl, row_number() OVER (ORDER BY survey, own_id) AS row_id
    FROM {ALL_CATALOGS})
SELECT own.survey, own.own_id AS row_id, master.survey AS master_survey, master.own_id AS master_row_id,
    count(*) FILTER (own.survey = 'spec') OVER source AS n_spec,
    count(*) FILTER (own.survey = 'image') OVER source AS n_image,
    count(*) FILTER (own.survey = 'ir') OVER source AS n_ir
FROM {chained("numbered", 1)} chained
JOIN numbered own ON own.row_id = chained.row_id
JOIN numbered master ON master.row_id = root
WINDOW source AS (PARTITION BY root)"""
