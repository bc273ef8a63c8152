"""Shared SQL fragments for the DuckDB reference queries that the tests compare job results against.

They deliberately use different algorithms from the library: declination bands and the haversine formula for
pairs, the standard case-by-case HEALPix formula for cells, and sampling around corners for neighbouring cells.
"""

HAS_USABLE_POSITION = (
    "coalesce(isfinite(ra) AND isfinite(decl) AND decl BETWEEN -90 AND 90, false)"
)
UNWRAPPED_SPECTRA = (
    "(SELECT * REPLACE (trim(object_id, 'b''') AS object_id) FROM spec_records)"
)
ALL_CATALOGS = """(
    SELECT 'spec' AS survey, row_id, object_id, ra, decl, healpix FROM spec_catalog
    UNION ALL SELECT 'image', row_id, object_id::VARCHAR, ra, decl, healpix FROM image_catalog
    UNION ALL SELECT 'ir', row_id, object_id, ra, decl, healpix FROM ir_sources)"""
SEPARATION = """7200 * degrees(asin(least(1, sqrt(
    sin(radians(a.decl::DOUBLE - b.decl::DOUBLE) / 2) ^ 2
    + cos(radians(a.decl::DOUBLE)) * cos(radians(b.decl::DOUBLE))
        * sin(radians(a.ra::DOUBLE % 360 - b.ra::DOUBLE % 360) / 2) ^ 2))))"""


def usable_rows_sql(relation: str) -> str:
    """Return SQL that filters ``relation`` to rows with a valid position."""
    return f"(WITH kept AS MATERIALIZED (SELECT * FROM {relation} WHERE {HAS_USABLE_POSITION}) FROM kept)"


def pairs(left: str, right: str, radius: float | str = 1) -> str:
    """Return SQL for all pairs closer than ``radius`` arcsec, as structs ``a`` and ``b`` with separation ``sep``."""
    bands_per_degree = 50 if isinstance(radius, str) else 3600 / radius
    min_band, max_band = (
        f"floor(least(greatest(a.decl::DOUBLE {sign} ({radius}) / 3599, -90), 90) * {bands_per_degree})::BIGINT"
        for sign in "-+"
    )
    return f"""(
        SELECT a, b, {SEPARATION} AS sep
        FROM (SELECT a, unnest(generate_series({min_band}, {max_band})) AS band FROM {usable_rows_sql(left)} a)
        JOIN (SELECT b, floor(b.decl::DOUBLE * {bands_per_degree})::BIGINT AS band FROM {usable_rows_sql(right)} b) USING (band)
        WHERE sep < {radius})"""


def ranked_pairs_sql(
    left: str, right: str, radius: float = 1, ties: str = "b.row_id"
) -> str:
    """Return SQL for :func:`pairs` with a ``place`` column ranking each left row's pairs by separation."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY a.row_id ORDER BY sep, {ties}) AS place
        FROM {pairs(left, right, radius)})"""


def nearest(left: str, right: str, radius: float = 1, ties: str = "b.row_id") -> str:
    """Return SQL for each left row's nearest match within ``radius``."""
    return f"(SELECT a, b, sep FROM {ranked_pairs_sql(left, right, radius, ties)} WHERE place = 1)"


def resolved_records_sql(records: str, catalog: str) -> str:
    """Return SQL that joins records to their coordinates, keeping only objects with exactly one catalog row."""
    return f"""(
        SELECT r.*, c.ra, c.decl, c.healpix
        FROM {records} r
        JOIN (FROM {catalog} QUALIFY count(*) OVER (PARTITION BY object_id) = 1) c USING (object_id))"""


def select_coordinates_sql(relation: str) -> str:
    """Return SQL that selects only the id and coordinate columns."""
    return f"(SELECT row_id, object_id, ra, decl, healpix FROM {relation})"


def flux_sum(values: str) -> str:
    """Return a SQL expression that sums the finite values of a flat list."""
    return f"coalesce(list_sum([v::DOUBLE FOR v IN {values} IF isfinite(v)]), 0)"


def with_cell_sql(relation: str, nside: int, output_col: str) -> str:
    """Return SQL that adds the nested HEALPix cell as ``output_col``. All rows must have a valid position."""
    bits = range(nside.bit_length() - 1)
    index_in_face = "".join(
        f" + ((x >> {b}) & 1) * {4**b} + ((y >> {b}) & 1) * {2 * 4**b}" for b in bits
    )
    return f"""(
        SELECT unnest(source), (face * n * n{index_in_face})::BIGINT AS {output_col} FROM (
            SELECT *,
                CASE WHEN polar THEN floor(t)::BIGINT + if(height > 0, 0, 8)
                     WHEN jp // n = jm // n THEN jp // n % 4 + 4
                     WHEN jp // n < jm // n THEN jp // n ELSE jm // n + 8 END AS face,
                CASE WHEN NOT polar THEN jm % n WHEN height > 0 THEN n - 1 - jm ELSE jp END AS x,
                CASE WHEN NOT polar THEN n - 1 - jp % n WHEN height > 0 THEN n - 1 - jp ELSE jm END AS y
            FROM (
                SELECT *,
                    if(polar, least(n - 1, floor(t % 1 * s)), floor(n * (0.5 + t - 0.75 * height)))::BIGINT AS jp,
                    if(polar, least(n - 1, floor((1 - t % 1) * s)), floor(n * (0.5 + t + 0.75 * height)))::BIGINT AS jm
                FROM (
                    SELECT source, {nside}::BIGINT AS n, (ra % 360 + 360) % 360 / 90 AS t,
                        sin(radians(decl)) AS height, abs(height) > 2 / 3 AS polar,
                        n * cos(radians(decl)) / sqrt((1 + abs(height)) / 3) AS s
                    FROM {relation} source))))"""


def neighbours(cells: str, nside: int) -> str:
    """Return SQL for each (``cell``, ``neighbour``) pair, found by sampling a small circle around each corner."""
    bits = range(nside.bit_length() - 1)
    x, y = (
        " + ".join(f"((cell >> {2 * b + axis}) & 1) * {2**b}" for b in bits)
        for axis in (0, 1)
    )
    corner_samples = f"""(
        SELECT cell,
            degrees(lon + atan2(east, cos(lat) - north * sin(lat))) AS ra,
            degrees(atan2(sin(lat) + north * cos(lat), sqrt((cos(lat) - north * sin(lat)) ^ 2 + east ^ 2))) AS decl
        FROM (
            SELECT cell, least(ring, 1, 4 - ring) AS width,
                asin(if(width < 1, sign(2 - ring) * (1 - width * width / 3), (2 - ring) * 2 / 3)) AS lat,
                pi() / 4 * (2 * (face % 4) + if(face // 4 = 1, 0, 1) + if(width = 0, 0, (x - y) / width)) AS lon,
                0.05 / {nside} * cos((turn + 0.5) * pi() / 6) AS east,
                0.05 / {nside} * sin((turn + 0.5) * pi() / 6) AS north
            FROM (
                SELECT cell, cell // {nside**2} AS face,
                    ({x} + corner % 2) / {nside} AS x, ({y} + corner // 2) / {nside} AS y,
                    face // 4 + 2 - x - y AS ring, unnest(range(12)) AS turn
                FROM (SELECT cell, unnest(range(4)) AS corner FROM {cells}))))"""
    return f"(SELECT DISTINCT cell, neighbour FROM {with_cell_sql(corner_samples, nside, 'neighbour')})"


SPECTRUM_FLUX = flux_sum("spectrum_flux")
IMAGE_FLUX = flux_sum("flatten(flatten(image_array))")
RESOLVED_SPECTRA = resolved_records_sql(UNWRAPPED_SPECTRA, "spec_catalog")
RESOLVED_CUTOUTS = resolved_records_sql("image_records", "image_catalog")
CATALOG_MATCH = nearest("spec_catalog", "image_catalog")
RECORD_MATCH = nearest(
    select_coordinates_sql(RESOLVED_SPECTRA), select_coordinates_sql(RESOLVED_CUTOUTS)
)
# FROM clause joining the same-cell matches ``m`` to their spectra ``s`` and cutouts ``i``.
MATCHED_RECORDS = f"""
    (FROM {RECORD_MATCH} WHERE a.healpix = b.healpix) m
    JOIN spec_records s ON s.row_id = m.a.row_id
    JOIN image_records i ON i.row_id = m.b.row_id"""
