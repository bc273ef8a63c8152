"""Helpers for writing test input tables, plus edge-case rows that still conform to the schemas.

All rows are synthetic, including the deliberately malformed IDs, paths and bytes.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyweave.sources.schemas import FILTER_LISTS, IMAGE_MEASUREMENTS, TABLE_SCHEMAS
from tests.sky import ARCSEC, UNUSABLE_POSITIONS, make_arrow_table

NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)
LOWEST, HIGHEST = -(2**63), 2**63 - 1
SPEC_FILE = "spec/legacy/healpix=1175/odd.hdf5"
IMAGE_FILE = "image/deep/healpix=1175/odd.hdf5"


def write_tables(
    folder: Path, base: str | None = None, **rows: Iterable[Sequence | dict]
) -> str:
    """Write every table as Parquet, appending its ``rows`` to those of the same table in ``base``, if given."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows.get(name, []), schema)
        if base:
            table = pa.concat_tables(
                [pq.read_table(f"{base}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def corrupt_files(folder: Path) -> None:
    """Corrupt every Parquet file under ``folder`` so that a test fails if it reads one."""
    files = list(folder.rglob("*.parquet"))
    assert files, f"there is nothing to spoil in {folder}"
    for file in files:
        file.write_text("made up for the test; not Parquet")


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def spectrum(row_id: int, object_id: str, **overrides) -> dict:
    """Build a valid raw spectrum record, then apply ``overrides``."""
    samples = {f"spectrum_{name}": [1.0, 4.0] for name in ("flux", "ivar", "lsf_sigma")}
    return {
        "row_id": row_id,
        "object_id": object_id,
        "file_path": SPEC_FILE,
        "programme": "legacy",
        "file_cell": 1175,
        **samples,
        "spectrum_lambda": [4000.0, 5500.0],
        "spectrum_mask": [False, False],
        "z": 0.1,
        "zwarning": 0,
        **dict.fromkeys(FILTER_LISTS, [1.0, 2.0, 3.0, 4.0, 5.0]),
    } | overrides


def make_cutout(row_id: int, object_id: int, **overrides) -> dict:
    """Build a valid raw cutout record, then apply ``overrides``."""
    return {
        "row_id": row_id,
        "object_id": object_id,
        "file_path": IMAGE_FILE,
        "file_cell": 1175,
        "image_band": [b"G", b"R", b"I", b"Z", b"Y"],
        **dict.fromkeys(("image_array", "image_ivar"), [[[1.0, 2.0], [3.0, 4.0]]] * 5),
        "image_mask": [[[False, True], [False, False]]] * 5,
        **dict.fromkeys(("image_psf_fwhm", "image_scale"), [0.5] * 5),
        **dict.fromkeys(IMAGE_MEASUREMENTS, 1.0),
    } | overrides


EDGE_CASE_ROWS = {
    "spec_catalog": [
        (LOWEST, "9", 359.9999, 70.0, 5, "", 0.5),
        (HIGHEST, "09", 359.9999, 70.0, 5, "a/b=c %", -1.0),
        (-3, "pole", 0.0, 89.9999, 255, "legacy", inf),
        (-4, "tie", 33.0, 0.0, 1, "legacy", nan),
        (-5, "\U0001f52d", 34.0, 0.0, -1, "Legacy", None),
        (-6, "￮", 34.0, -90.0, 2**40, "legacy", 0.0),
        *(
            (-10 - i, "lost", *position, 0, "legacy", 0.1)
            for i, position in enumerate(UNUSABLE_POSITIONS * 2)
        ),
    ],
    "image_catalog": [
        (HIGHEST, LOWEST, 0.0001, 70.0, 5, 40.0),
        (LOWEST, HIGHEST, 180.0, 89.9999, 255, 0.0),
        (-3, 3, 33.0, 2**-13, 1, -0.5),
        (-4, 4, 33.0, -(2**-13), 2, inf),
        (-5, -5, 34.0, 0.0, -1, nan),
        (-6, 6, -686.0, 0.9 * ARCSEC, -1, None),
        *(
            (-10 - i, 7, *position, 0, 20.0)
            for i, position in enumerate(UNUSABLE_POSITIONS)
        ),
    ],
    "ir_sources": [
        (LOWEST, "", 0.0, 70.0, 5, -1, nan, -inf, None, " \t\n"),
        (HIGHEST, "é", 90.0, 89.9999, 255, 0, 1.0, 19.0, nan, ""),
        (-3, "é", 34.0, 0.0, -1, 0, 1.0, 19.0, 0.5, "星"),
        (-4, "ring", 1.0, 0.0, 9, 0, 1.0, 1.0, 0.5, None),
        (-5, "corner", 2.0, 0.0, 9, 0, 1.0, 1.0, 0.5, None),
    ],
    "ir_index": [
        ("", 360.0, 70.0, 5, -1),
        ("  ", 0.0, 70.0, 5, -1),
        ("é", 34.0, 0.0, -1, 0),
        ("é", 34.0, -0.0, -1, 0),
        ("ring", 1.0 + 0.18 * ARCSEC, 0.0, 9, 0),
        ("ring", 1.0, 0.18 * ARCSEC, 9, 0),
        ("corner", 2.0 + 0.18 * ARCSEC, 0.18 * ARCSEC, 9, 0),
        *(("\t", *position, 3072, 0) for position in UNUSABLE_POSITIONS * 2),
    ],
    "spec_records": [
        spectrum(
            LOWEST,
            "bb'9'b",
            programme="",
            zwarning=None,
            spectroflux=[None, 0.0, -1.0, inf, 5.0, 6.0],
        ),
        spectrum(
            HIGHEST,
            "09",
            programme="007",
            spectrum_flux=[None, inf],
            spectrum_mask=[None, False],
        ),
        spectrum(-3, "b'pole'", programme="a/b=c %", spectrum_flux=[nan, 1.0]),
        spectrum(-4, "pole", programme="a/b=c %", spectrum_flux=[nan, 1.0]),
        spectrum(-5, "\U0001f52d", spectrum_lsf_sigma=[None, 1.0], z=-0.01),
        spectrum(-6, "\U0001f52d", spectrum_lsf_sigma=[1.0, None], z=-0.01),
        spectrum(-7, "lost", spectrum_ivar=[1.0], spectroflux=None),
        spectrum(-8, "b''", spectrum_flux=None),
        spectrum(
            -9,
            "tie",
            **{
                f"spectrum_{name}": []
                for name in ("flux", "ivar", "lsf_sigma", "lambda", "mask")
            },
        ),
    ],
    "image_records": [
        make_cutout(
            LOWEST, LOWEST, image_band=[b"g ", b"", b"I", b"Z", "é".encode(), b"\xff"]
        ),
        make_cutout(
            HIGHEST,
            HIGHEST,
            image_array=[None, [None, [1.0, None, inf]], [], [[]], [[5.0]]],
        ),
        make_cutout(
            -3, -5, image_mask=[[[None, True], [False, False]]] * 5 + [None], a_g=nan
        ),
        make_cutout(
            -4, 4, image_ivar=[[[1.0, 0.0], None]] * 5, image_psf_fwhm=[None] * 5
        ),
        make_cutout(
            -5, 7, image_band=[None, b"\xc3", b"I", b"Z", b"Y"], image_scale=[]
        ),
        make_cutout(-6, 8, image_band=None, image_array=None),
        make_cutout(-7, 8, image_mask=None, image_ivar=[]),
    ],
    "survey_configs": [
        (-1, "spec", "literal", "train", "spec/(a)+[b]?\\Q%_./*", False),
        (-2, "radio", "all", "test", "*", True),
    ],
    "repo_files": [
        *(
            (path, 1, at(0))
            for path in (
                "",
                "/x",
                "healpix=3",
                "healpix=3/a.hdf5\n",
                "spec/(a)+[b]?\\Q%_./x\ny",
            )
        ),
        ("_index/.parquet", None, at(0)),
        (
            "a/healpix=1234567890/healpix=٣/healpix=007/healpix=8/object_group_id=2/b.parquet",
            0,
            at(0),
        ),
        *(
            ("ir/healpix=-1/object_group_id=0/a.parquet", size, at(time))
            for size, time in ((9, 0), (None, 1), (2, 1))
        ),
        ("ir/healpix=05/object_group_id=-1/a.parquet", 5, at(0)),
        ("ir/healpix=5/object_group_id=-1/old/a.parquet", 5, at(0)),
    ],
    "id_requests": [
        (-1, "spec", SPEC_FILE, ["9", None, "b'9'", " 9", "", "pole", "10"]),
        (
            -2,
            "image",
            IMAGE_FILE,
            [
                " +008 ",
                "8\n",
                "8.0",
                "-5",
                "\t4",
                str(LOWEST),
                str(2**63),
                "0" * 30 + "4",
            ],
        ),
        (-3, "ir", SPEC_FILE, ["9"]),
    ],
    "sky_targets": [
        *(
            (-1 - i, 34.0, 0.0, radius)
            for i, radius in enumerate((None, None, nan, inf, 0.0, -1.0, 5e4, 1e7))
        ),
        (-20, 77.0, 90.0, 0.5),
    ],
    "detections": [
        (LOWEST, at(0), at(3600), "ridge", 34.0, 0.0, None, 20.0),
        (HIGHEST, at(0), at(86400), "Ridge", 34.0, 0.0, "", 21.0),
        *[(-3, at(-600), at(85800.000001), "mesa", 34.0, 0.0, "g", nan)] * 3,
        (-4, at(-1e-6), at(-50), "", 394.0, 0.1 * ARCSEC, "G", inf),
        (-5, at(600), at(4200.000001), "cove", 34.0, 0.0, None, None),
        *(
            (-10 - i, datetime(1969, 12, 31, 11, tzinfo=UTC), at(0), "cove", *position)
            for i, position in enumerate(UNUSABLE_POSITIONS)
        ),
    ],
    "catalog_changes": [
        (-1, -5, "delete", 1.0, 1.0, 1.0, at(5), at(5)),
        (-2, -5, "upsert", 34.0, 0.0, 1.0, at(5), at(9)),
        (-3, 4, "upsert", None, 0.0, 1.0, at(9), at(9)),
        *[(-4, 4, "upsert", 213.0, 0.0, None, at(1), at(9))] * 2,
        (-5, 7, "delete", None, None, None, at(1), at(1)),
        (-6, 3, "DELETE ", None, None, None, at(1), at(1)),
        (-7, 99, "upsert", 5.0, -90.0, nan, at(1), at(1)),
    ],
}
