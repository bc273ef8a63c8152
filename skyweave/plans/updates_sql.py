"""DuckDB SQL equivalents of the jobs in :mod:`skyweave.plans.updates`."""

from skyweave.plans.common_sql import (
    HAS_USABLE_POSITION,
    nearest,
    usable_rows_sql,
    with_cell_sql,
)

OLD_OBJECTS = f"(SELECT DISTINCT ON (object_id) * FROM {usable_rows_sql('image_catalog')} ORDER BY row_id)"

LATEST_VALID_CHANGES = f"""(
    SELECT DISTINCT ON (object_id) * FROM catalog_changes
    WHERE change_type = 'delete' OR change_type = 'upsert' AND {HAS_USABLE_POSITION}
    ORDER BY changed_at DESC, change_id DESC)"""

_NEW_OBJECTS = f"""(
    SELECT object_id, ra, decl, i_cmodel_mag, change_id FROM {LATEST_VALID_CHANGES} WHERE change_type = 'upsert'
    UNION ALL
    SELECT object_id, ra, decl, i_cmodel_mag, NULL FROM {OLD_OBJECTS} ANTI JOIN {LATEST_VALID_CHANGES} USING (object_id))"""

INDEX_UPSERT = f"""
SELECT object_id, ra, decl, i_cmodel_mag, healpix, partition_cell, change_id
FROM {with_cell_sql(with_cell_sql(_NEW_OBJECTS, 2048, "healpix"), 16, "partition_cell")}"""

CROSSMATCH_REFRESH = f"""
SELECT *, CASE WHEN old_object_id = new_object_id THEN 'kept' WHEN old_object_id <> new_object_id THEN 'replaced'
               WHEN old_object_id IS NULL THEN 'added' ELSE 'removed' END AS status
FROM (
    SELECT a.row_id AS spec_row_id, b.object_id AS old_object_id
    FROM {nearest("spec_catalog", OLD_OBJECTS, ties="b.object_id")}
) FULL JOIN (
    SELECT a.row_id AS spec_row_id, b.object_id AS new_object_id, sep AS new_sep_arcsec
    FROM {nearest("spec_catalog", _NEW_OBJECTS, ties="b.object_id")}
) USING (spec_row_id)"""
