"""Synthetic sky catalogs and brute-force reference implementations for tests."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ARCSEC = 1 / 3600
UNUSABLE_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (1.0, math.nan),
    (math.inf, 1.0),
    (1.0, 90.5),
    (1.0, -9999.0),
]
# An ordinary field, the RA wraparound at 0, both poles, and a vertex shared by three HEALPix base cells.
FIELD_CENTRES = [
    (140.0, 15.0),
    (0.0, 0.0),
    (10.0, 90.0),
    (200.0, -90.0),
    (90.0, 41.810314895778596),
]

Position = tuple[float | None, float | None]


def make_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def catalog(spark: SparkSession, positions: Sequence[Position]) -> DataFrame:
    """Build a catalog DataFrame, using each position's list index as its ``row_id``."""
    return make_dataframe(
        spark,
        ((i, *position) for i, position in enumerate(positions)),
        "row_id bigint, ra double, decl double",
    )


def scatter(
    rng: np.random.Generator, centre: Position, sigma_arcsec: float, count: int
) -> list[Position]:
    """Sample positions from a Gaussian around ``centre`` that is isotropic anywhere on the sky."""
    x, y, z = (
        vectors([centre])
        + rng.normal(0, math.radians(sigma_arcsec * ARCSEC), (count, 3))
    ).T
    return list(
        zip(
            np.degrees(np.arctan2(y, x)).tolist(),
            np.degrees(np.arctan2(z, np.hypot(x, y))).tolist(),
        )
    )


def make_edge_case_positions(seed: int) -> list[Position]:
    """Return a shuffled mix of sparse fields at ``FIELD_CENTRES``, a dense cluster, duplicates and invalid positions."""
    rng = np.random.default_rng(seed)
    positions = [
        position for centre in FIELD_CENTRES for position in scatter(rng, centre, 3, 25)
    ]
    positions += scatter(rng, FIELD_CENTRES[0], 0.6, 80)
    positions += scatter(rng, FIELD_CENTRES[0], 0.3, 1) * 30 + scatter(
        rng, (300.0, -40.0), 0.2, 1
    ) * (35 + seed)
    positions += [(17.0, 90.0), (250.0, 90.0), (720.0001, 0.0002), *UNUSABLE_POSITIONS]
    return [positions[i] for i in rng.permutation(len(positions))]


def is_usable(position: Position) -> bool:
    return (
        None not in position and math.isfinite(position[0]) and abs(position[1]) <= 90
    )


def vectors(positions: Sequence[Position]) -> np.ndarray:
    """Convert positions to unit vectors, with NaN for invalid positions."""
    cleaned = [
        position if is_usable(position) else (math.nan, math.nan)
        for position in positions
    ]
    ra, decl = np.array(cleaned, dtype=float).reshape(-1, 2).T
    cos_decl = np.where(np.abs(decl) == 90, 0, np.cos(np.radians(decl)))
    return np.stack(
        [
            cos_decl * np.cos(np.radians(ra)),
            cos_decl * np.sin(np.radians(ra)),
            np.sin(np.radians(decl)),
        ],
        1,
    )


def pairwise_separations(
    left: Sequence[Position], right: Sequence[Position]
) -> np.ndarray:
    """Return the angular separation of every left-right pair in arcsec, or infinity if either position is invalid."""
    a = vectors(left)[:, None]
    b = vectors(right)[None]
    angle = np.arctan2(np.linalg.norm(np.cross(a, b), axis=2), (a * b).sum(axis=2))
    return np.nan_to_num(np.degrees(angle) * 3600, nan=math.inf)


def find_pairs_within_radius(
    left: Sequence[Position], right: Sequence[Position], radius
) -> list[tuple[float, int, int]]:
    """Return sorted (separation, left index, right index) tuples for all pairs closer than ``radius``."""
    separations = pairwise_separations(left, right)
    return sorted(
        (separations[i, j], int(i), int(j))
        for i, j in np.argwhere(separations < radius)
    )


def match_greedily(pairs: Iterable[tuple[float, int, int]]) -> list[tuple[int, int]]:
    """Match pairs one-to-one by ascending separation, skipping those with an already matched row."""
    matches, matched_right = {}, set()
    for _, left, right in sorted(pairs):
        if left not in matches and right not in matched_right:
            matches[left] = right
            matched_right.add(right)
    return sorted(matches.items())


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node ID in its connected component."""
    components: dict[int, set[int]] = {}
    for u, v in edges:
        u_component = components.setdefault(u, {u})
        v_component = components.setdefault(v, {v})
        if u_component is not v_component:
            u_component |= v_component
            components.update(dict.fromkeys(v_component, u_component))
    return {node: min(component) for node, component in components.items()}


def compute_clipped_mean(offsets: np.ndarray) -> tuple[int, float, float]:
    """Return the inlier count and mean east and north offsets after iterative sigma clipping."""
    while True:
        distance = np.linalg.norm(offsets - offsets.mean(axis=0), axis=1)
        is_outlier = (distance > 3 * np.sqrt(np.mean(distance**2))) & (distance > 0.001)
        if not is_outlier.any():
            return len(offsets), *offsets.mean(axis=0)
        offsets = offsets[~is_outlier]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
