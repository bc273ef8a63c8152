"""DuckDB reference queries for the final results of :mod:`skyweave.streaming.surveys`."""

from skyweave.plans.matching_sql import CROSSMATCH_MERGED
from skyweave.plans.updates_sql import LATEST_VALID_CHANGES, OLD_OBJECTS

STREAM_MATCHED_LOAD = CROSSMATCH_MERGED

STREAM_INDEX_UPSERT = f"""
SELECT object_id, change_id,
    if(change_type = 'upsert', c.ra, NULL) AS ra, if(change_type = 'upsert', c.decl, NULL) AS decl,
    CASE WHEN change_type = 'upsert' THEN if(row_id IS NULL, 'inserted', 'updated')
         ELSE if(row_id IS NULL, 'absent', 'deleted') END AS outcome
FROM {LATEST_VALID_CHANGES} c LEFT JOIN {OLD_OBJECTS} USING (object_id)"""
