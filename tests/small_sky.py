"""A synthetic sky dataset small enough to compute every job's output by hand, with the expected results.

All rows lie on three meridians, a few arcseconds north of the centres of HEALPix base cells 5, 6 and 7. Separations are
therefore declination differences, and a row's cell at any resolution is the first in its base cell's northern quadrant.
"""

from math import log10, sqrt

from tests.sky import ARCSEC
from tests.tables import IMAGE_FILE, SPEC_FILE, at, make_cutout, spectrum

P, Q, R = FACES = 5, 6, 7
IR_FILE = "ir/healpix=1472/object_group_id=0/a.parquet"


def north(face: int, arcsec: float) -> tuple[float, float]:
    return 90.0 * (face - 4), (20 + arcsec) * ARCSEC


def cell(face: int, nside: int) -> int:
    return (4 * face + 3) * nside**2 // 4


def cells_around(face: int, nside: int) -> list[int]:
    offsets = (nside**2 // 4 - 1) // 3, nside**2 // 4, nside**2 // 4 + 1
    return [face * nside**2 + x + 2 * y for x in offsets for y in offsets]


TABLES = {
    "spec_catalog": [
        (1, "1", *north(P, 0), 1472, "legacy", 0.0),
        (2, "2", *north(P, 0.5), 1472, "legacy", 0.5),
        (3, "3", *north(Q, 0), 1728, "distant", 1.0),
        (4, "4", *north(R, 0), 1984, "distant"),
        (5, "4", None, 0.0, 1984, "distant"),
    ],
    "image_catalog": [
        (1, 11, *north(P, 0.1), 1472, 20.0),
        (2, 12, *north(P, 1.3), 1472, 20.25),
        (3, 13, *north(Q, 0.2), 7, 21.0),
        (4, 14, *north(Q, -0.6), 1728, 21.0),
        (5, 15, *north(R, 15.3), 1984),
        (6, 16, 0.0, 91.0, 1984),
    ],
    "ir_sources": [
        (1, "a", *north(P, -0.3), 1472, 0, 18.0, 19.0, None, "note"),
        (2, "b", *north(Q, 0.1), 1728, 1, 18.0, 21.0, 2.0),
        (3, "c", *north(R, 5), 1984, 0, 18.0, 17.0),
    ],
    "ir_index": [
        *[("a", *north(P, -0.3), 1472, 0)] * 2,
        ("b", *north(Q, 0.1), 1728, 0),
        ("gone", *north(R, 0), 1984, 3),
    ],
    "spec_records": [
        spectrum(1, "b'1'", z=0.12),
        spectrum(2, "2", z=0.15),
        spectrum(3, "3", programme="distant", file_cell=9, zwarning=None),
        spectrum(4, "4", spectrum_ivar=[]),
    ],
    "image_records": [
        make_cutout(1, 11),
        make_cutout(2, 13),
        make_cutout(3, 99, image_scale=[]),
        make_cutout(4, 16),
    ],
    "survey_configs": [
        (1, "spec", "all", "train", "spec/*/healpix=*/*.hdf5", True),
        (2, "spec", "all", "train", "*/legacy/*/*", True),
        (
            3,
            "image",
            "deep",
            "train",
            "image/*/*/*",
            True,
            "Cutouts",
            "image.example",
            "open",
            "Cite us",
        ),
        (4, "spec", "draft", "train", "spec/*", False),
    ],
    "repo_files": [
        (SPEC_FILE, 9, at(0)),
        (SPEC_FILE, 5, at(1)),
        (IR_FILE, 10, at(0)),
        ("ir/_index/a.parquet", 3, at(0)),
        ("README", None, at(0)),
    ],
    "id_requests": [
        (1, "spec", SPEC_FILE, ["2", "9", "1"]),
        (2, "image", IMAGE_FILE, ["x", " +011"]),
    ],
    "sky_targets": [
        (1, *north(P, 0), None),
        (2, *north(R, 0), 20.0),
        (3, *north(Q, 0), -1.0),
    ],
    "detections": [
        *[(1, at(0), at(0), "ridge", *north(P, 0), "g", 20.0)] * 2,
        (2, at(600), at(4201), "mesa", *north(P, 0.3), "g", 22.0),
        (3, at(-1), at(0), "ridge", *north(R, 0)),
        (4, at(10), at(10), "ridge", *north(R, 1.6)),
        (5, at(700), at(9000), "mesa", *north(R, 0.8)),
        (6, at(0), at(0), "ridge"),
    ],
    "catalog_changes": [
        (1, 11, "delete", None, None, None, at(5), at(5)),
        (2, 11, "upsert", *north(P, 0), 1.0, at(1), at(9)),
        (3, 14, "upsert", *north(R, 0.5), 1.0, at(1), at(1)),
        (4, 77, "review", None, None, None, at(1), at(1)),
    ],
}

_PAIRS = [(1, 1, 0.1), (2, 1, 0.4), (2, 2, 0.8), (3, 3, 0.2), (3, 4, 0.6)]
_PAIR_COLUMNS = "spec_row_id image_row_id sep_arcsec"
_MERGED = (
    "spec_row_id image_row_id spec_object_id z spectrum_flux_sum object_id healpix image_flux_sum",
    [(1, 1, "1", 0.12, 5, "11", 1472, 50), (2, 1, "2", 0.15, 5, "11", 1472, 50)],
)
_COUNTS_PER_FACE = {"spec": (2, 1, 1), "image": (2, 2, 1), "ir": (1, 1, 1)}
_IMAGE_FACES = dict(enumerate((P, P, Q, Q, R), 1))
_CROWDED_RECOVERY_COUNTS = {
    "nearest": [(4, 0, 0), (3, 1, 0), (2, 2, 0)],
    "same_cell": [(3, 0, 1), (3, 1, 0), (2, 2, 0)],
    "mutual": [(4, 0, 0), (2, 1, 1), (0, 2, 2)],
}

# Edge cases: the RA wraparound at 0, an RA that rounds to 300 in float32, a pole, and an index with stale positions.
EDGE_TABLES = {
    "spec_catalog": [
        (1, "1", 359.9999, 0.0, 1, "legacy"),
        (2, "2", 300.00001 + 0.99 * ARCSEC, 0.0, 2, "legacy"),
        (3, "3", 0.0, 90.0, 3, "polar"),
    ],
    "image_catalog": [(1, 1, 0.0001, 0.0, 1), (2, 2, 300.00001, 0.0, 2)],
    "ir_sources": [
        (1, "moved", 10.0, 0.0, 1, 0),
        (2, "listed", 300.0002, 0.0, 2, 0),
        (3, "nearer", 300.00028, 0.0, 2, 0),
        (4, "unlisted", 0.0, 90.0, 3, 0),
    ],
    "ir_index": [("moved", 0.0, 0.0, 1, 0), ("listed", 300.0002, 0.0, 2, 0)],
}
