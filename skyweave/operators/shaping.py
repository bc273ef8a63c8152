"""Validation rules and projections that map raw records to each survey's declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from skyweave.functions.payloads import band_name_sql
from skyweave.sources.schemas import (
    FILTER_LISTS,
    IMAGE_BANDS,
    IMAGE_LISTS,
    IMAGE_MEASUREMENTS,
    IMAGE_PLANES,
    SPECTRUM_FIELDS,
    SPECTRUM_FILTERS,
    SPECTRUM_SCALARS,
)


@dataclass(frozen=True)
class RecordSpec:
    """Validation rules and output columns for one type of raw record.

    ``rules`` maps each rejection reason to the SQL condition that a record must meet. ``columns`` are
    SQL expressions that return null rather than fail when a malformed record is missing data.
    """

    rules: dict[str, str]
    columns: Sequence[str]

    @property
    def fault_sql(self) -> str:
        """SQL for the name of the first rule a record fails, or null for a valid record."""
        cases = (
            f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
            for reason, rule in self.rules.items()
        )
        return f"(CASE {' '.join(cases)} END)"


def _all_columns_sql(condition: str, columns: Sequence[str]) -> str:
    return " AND ".join(condition.format(name) for name in columns)


SPECTRUM_RECORD_SPEC = RecordSpec(
    rules={
        "missing_spectrum_list": _all_columns_sql(
            "spectrum_{} IS NOT NULL", SPECTRUM_FIELDS
        ),
        "unequal_spectrum_lists": _all_columns_sql(
            "size(spectrum_{}) = size(spectrum_flux)", SPECTRUM_FIELDS
        ),
        "too_few_filters": _all_columns_sql(
            f"size({{}}) >= {len(SPECTRUM_FILTERS)}", FILTER_LISTS
        ),
    },
    columns=(
        "row_id",
        "object_id",
        "programme",
        "file_cell",
        f"struct({', '.join(f'spectrum_{name} AS `{name}`' for name in SPECTRUM_FIELDS)}) AS spectrum",
        *(f"float({name}) AS {name}" for name in SPECTRUM_SCALARS),
        "zwarning <> 0 AS zwarning",
        *(
            f"get({name}, {filter_idx}) AS {name}_{filter_name}"
            for name in FILTER_LISTS
            for filter_idx, filter_name in enumerate(SPECTRUM_FILTERS)
        ),
    ),
)

_N_BANDS = len(IMAGE_BANDS)
_IMAGE_SIZE = "size(get(image_array, 0))"
_BAND_STRUCT = f"""struct(
    {band_name_sql("get(image_band, {0})")} AS band,
    get(image_array, {{0}}) AS flux,
    get(image_ivar, {{0}}) AS ivar,
    get(image_mask, {{0}}) AS mask,
    get(image_psf_fwhm, {{0}}) AS psf_fwhm,
    get(image_scale, {{0}}) AS scale)"""

CUTOUT_RECORD_SPEC = RecordSpec(
    rules={
        "too_few_bands": _all_columns_sql(f"size({{}}) >= {_N_BANDS}", IMAGE_LISTS),
        "bad_band_name": (
            f"forall(slice(image_band, 1, {_N_BANDS}), raw -> {band_name_sql('raw')} IS NOT NULL)"
        ),
        "empty_plane": f"{_IMAGE_SIZE} >= 1",
        "planes_not_square": _all_columns_sql(
            f"forall(slice({{}}, 1, {_N_BANDS}),"
            f" plane -> size(plane) = {_IMAGE_SIZE} AND forall(plane, line -> size(line) = size(plane)))",
            IMAGE_PLANES,
        ),
    },
    columns=(
        "row_id",
        "string(object_id) AS object_id",
        "file_cell",
        f"array({', '.join(_BAND_STRUCT.format(band_idx) for band_idx in range(_N_BANDS))}) AS image",
        *IMAGE_MEASUREMENTS,
    ),
)

RECORD_SPECS = {"spec": SPECTRUM_RECORD_SPEC, "image": CUTOUT_RECORD_SPEC}
