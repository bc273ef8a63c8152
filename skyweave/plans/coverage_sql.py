"""DuckDB reference queries for the jobs in :mod:`skyweave.plans.coverage`."""

from skyweave.plans.common_sql import (
    ALL_CATALOGS,
    nearest,
    neighbours,
    pairs,
    usable_rows_sql,
    with_cell_sql,
)


def _cell_counts_sql(table: str, nside: int) -> str:
    return f"(SELECT cell, count(*) AS n FROM {with_cell_sql(usable_rows_sql(table), nside, 'cell')} GROUP BY 1)"


DENSITY_MAP = " UNION ALL ".join(
    f"""
    SELECT survey, {nside} AS nside, cell, count(*) AS n_rows, count(DISTINCT object_id) AS n_objects,
        n_rows / (41252.96125 / {12 * nside**2}) AS rows_per_sq_deg
    FROM {with_cell_sql(usable_rows_sql(ALL_CATALOGS), nside, "cell")} GROUP BY survey, cell"""
    for nside in (16, 128, 2048)
)

SURVEY_OVERLAP = f"""
SELECT spec > 0 AS has_spec, image > 0 AS has_image, ir > 0 AS has_ir, count(*) AS n_cells,
    n_cells * 41252.96125 / 196608 AS area_sq_deg,
    sum(spec)::BIGINT AS n_spec, sum(image)::BIGINT AS n_image, sum(ir)::BIGINT AS n_ir
FROM (
    SELECT count_if(survey = 'spec') AS spec, count_if(survey = 'image') AS image, count_if(survey = 'ir') AS ir
    FROM {with_cell_sql(usable_rows_sql(ALL_CATALOGS), 128, "cell")} GROUP BY cell)
GROUP BY 1, 2, 3"""

CELL_NEIGHBOURS = " UNION ALL ".join(
    f"""(
    WITH spec AS {_cell_counts_sql("spec_catalog", nside)}
    SELECT {nside} AS nside, spec.cell, neighbour, spec.n AS n_spec, coalesce(image.n, 0) AS n_image
    FROM spec JOIN {neighbours("spec", nside)} USING (cell)
    LEFT JOIN {_cell_counts_sql("image_catalog", nside)} image ON image.cell = neighbour)"""
    for nside in (16, 2048)
)

CELL_MARGINS = f"""
WITH located AS {with_cell_sql(usable_rows_sql("image_catalog"), 2048, "cell")}
SELECT DISTINCT row_id, neighbour // 16384 AS margin_cell, object_id, cell // 16384 AS home_cell, cell AS fine_cell
FROM located JOIN {neighbours("(SELECT DISTINCT cell FROM located)", 2048)} USING (cell)
WHERE margin_cell <> home_cell"""

MARGIN_MATCH = f"""
WITH spec AS {with_cell_sql(usable_rows_sql("spec_catalog"), 16, "cell")}, image AS {with_cell_sql(usable_rows_sql("image_catalog"), 16, "cell")}
SELECT a.cell, a.row_id AS spec_row_id, b.row_id AS image_row_id, sep AS sep_arcsec, a.cell <> b.cell AS from_margin
FROM {nearest("spec", "image")}"""

HEALPIX_MATCH = f"""
WITH spec AS {with_cell_sql(usable_rows_sql("spec_catalog"), 32768, "cell")},
    image AS {with_cell_sql(usable_rows_sql("image_catalog"), 32768, "cell")}
SELECT a.row_id AS spec_row_id, b.row_id AS image_row_id, a.cell AS spec_healpix, b.cell AS image_healpix,
    sep AS sep_arcsec
FROM {pairs("spec", "image")}"""

ADAPTIVE_PARTITIONS = f"""
WITH levels AS (
    SELECT row_id, (1 << level)::INT AS nside, finest >> (22 - 2 * level) AS cell
    FROM (SELECT *, unnest(range(12)) AS level FROM {with_cell_sql(usable_rows_sql("image_catalog"), 2048, "finest")}))
SELECT DISTINCT nside, cell, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY nside, cell) AS n_rows, count(*) OVER (PARTITION BY nside) AS n FROM levels)
WHERE n_rows <= n / 200 OR nside = 2048
QUALIFY nside = min(nside) OVER (PARTITION BY row_id)"""
