"""DuckDB SQL reference queries for :mod:`skyweave.plans.layout`."""

from skyweave.plans.common_sql import (
    IMAGE_FLUX,
    RESOLVED_CUTOUTS,
    usable_rows_sql,
    with_cell_sql,
)

RANK_IN_CELL = (
    "(row_number() OVER (PARTITION BY healpix ORDER BY object_id, row_id) - 1)"
)

INDEX_BUILD = f"""
SELECT row_id, object_id::VARCHAR AS object_id, ra, decl, fine AS healpix, coarse AS partition_cell,
    rank_in_cell, (rank_in_cell // 10000)::INT AS object_group_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY coarse ORDER BY object_id, row_id) - 1 AS rank_in_cell
    FROM {with_cell_sql(with_cell_sql(usable_rows_sql("image_catalog"), 2048, "fine"), 16, "coarse")})"""

TWO_TIER_WRITE = f"""
SELECT healpix, object_group_id, count(*) AS n_records, count(*) AS n_index_entries,
    count(DISTINCT object_id) AS n_objects, min(object_id) AS min_object_id,
    max(object_id) AS max_object_id, sum({IMAGE_FLUX}) AS flux_sum
FROM (SELECT *, ({RANK_IN_CELL} // 10000)::INT AS object_group_id FROM {RESOLVED_CUTOUTS})
GROUP BY 1, 2"""

LAYOUT_REGROUP = f"""
SELECT row_id, object_id, healpix::BIGINT AS healpix, object_group_id::INT AS old_group_id,
    ({RANK_IN_CELL} // 10000)::INT AS object_group_id, {RANK_IN_CELL} AS rank_in_cell
FROM ir_sources"""

SORTED_UNIQUE_CATALOG = """
SELECT object_id, row_number() OVER (ORDER BY object_id) AS id_rank, row_id, ra, decl, healpix, programme, z, n_rows
FROM spec_catalog
JOIN (SELECT min(row_id) AS row_id, count(*) AS n_rows FROM spec_catalog GROUP BY object_id) USING (row_id)"""
