"""DuckDB reference queries for the final results of :mod:`skyweave.streaming.detections`."""

from skyweave.plans.common_sql import HAS_USABLE_POSITION, nearest, pairs
from skyweave.plans.searches_sql import chained

_DETECTIONS = """(
    SELECT DISTINCT *, detection_id AS row_id, epoch_us(received_at) - epoch_us(observed_at) AS delay_us
    FROM detections)"""
_DETECTIONS_WITH_MATCHES = f"""(
    FROM {_DETECTIONS} LEFT JOIN (
        SELECT a.detection_id, b.row_id AS image_row_id, b.object_id, sep FROM {nearest(_DETECTIONS, "image_catalog")}
    ) USING (detection_id))"""
_ON_TIME_DETECTIONS = f"(FROM {_DETECTIONS} WHERE delay_us <= 86400e6)"

STREAM_MATCH = f"""
SELECT detection_id, observed_at, image_row_id, object_id, sep AS sep_arcsec, sep IS NULL AS is_new
FROM {_DETECTIONS_WITH_MATCHES} WHERE {HAS_USABLE_POSITION}"""

STREAM_NEW_SOURCES = f"""
WITH unknown AS MATERIALIZED (SELECT row_id, ra, decl, observed_at FROM {_DETECTIONS_WITH_MATCHES} WHERE sep IS NULL)
SELECT root AS source_id, arg_min(ra, row_id) AS ra, arg_min(decl, row_id) AS decl, count(*) AS n_detections,
    min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM {chained("unknown", 1)} JOIN unknown USING (row_id) GROUP BY root"""

STREAM_NIGHTLY_REPORT = f"""
SELECT (make_timestamp(epoch_us(observed_at)) - INTERVAL 12 HOURS)::DATE AS night, camera,
    count(*) AS n_detections, count(*) FILTER (delay_us > 3600e6) AS n_late,
    count(*) FILTER (NOT {HAS_USABLE_POSITION}) AS n_unusable, count(sep) AS n_matched, avg(sep) AS mean_sep_arcsec
FROM {_DETECTIONS_WITH_MATCHES} GROUP BY 1, 2"""

STREAM_OBJECT_HISTORY = f"""
SELECT object_id, coalesce(band, '') AS band, count(*) AS n_detections,
    min(observed_at) AS first_seen, max(observed_at) AS last_seen,
    avg(mag) FILTER (isfinite(mag)) AS mean_mag,
    last(mag ORDER BY observed_at, detection_id) FILTER (isfinite(mag)) AS last_mag
FROM {_DETECTIONS_WITH_MATCHES} WHERE sep IS NOT NULL GROUP BY 1, 2"""

STREAM_COINCIDENCES = f"""
SELECT a.detection_id AS a_detection_id, b.detection_id AS b_detection_id, sep AS sep_arcsec,
    abs(epoch_us(a.observed_at) - epoch_us(b.observed_at)) / 1e6 AS gap_seconds
FROM {pairs(_ON_TIME_DETECTIONS, _ON_TIME_DETECTIONS)}
WHERE a.detection_id < b.detection_id AND a.camera <> b.camera AND gap_seconds <= 600"""
