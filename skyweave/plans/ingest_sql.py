"""DuckDB SQL reference queries for :mod:`skyweave.plans.ingest`."""

from skyweave.plans.common_sql import (
    IMAGE_FLUX,
    RESOLVED_CUTOUTS,
    RESOLVED_SPECTRA,
    SPECTRUM_FLUX,
    UNWRAPPED_SPECTRA,
    flux_sum,
)
from skyweave.sources.schemas import (
    FILTER_LISTS,
    IMAGE_LISTS,
    IMAGE_MEASUREMENTS,
    IMAGE_PLANES,
)

_FILTER_COLUMNS = ", ".join(
    f"{column}[{index}] AS {column}_{band}"
    for column in FILTER_LISTS
    for index, band in enumerate("ugriz", 1)
)
_SQUARE_PLANES = " AND ".join(
    f"""len([p FOR p IN {column}[1:5]
            IF len(p) = len(image_array[1]) AND len([r FOR r IN p IF len(r) = len(p)]) = len(p)]) = 5"""
    for column in IMAGE_PLANES
)

WELL_FORMED_SPECTRA = f"""(
    FROM {UNWRAPPED_SPECTRA}
    WHERE len(spectrum_flux) = len(spectrum_ivar) AND len(spectrum_flux) = len(spectrum_lsf_sigma)
      AND len(spectrum_flux) = len(spectrum_lambda) AND len(spectrum_flux) = len(spectrum_mask)
      AND {" AND ".join(f"len({column}) >= 5" for column in FILTER_LISTS)})"""

WELL_FORMED_CUTOUTS = f"""(
    FROM image_records
    WHERE {" AND ".join(f"len({column}) >= 5" for column in IMAGE_LISTS)}
      AND {" AND ".join(f"try(decode(image_band[{index}])) IS NOT NULL" for index in range(1, 6))}
      AND len(image_array[1]) >= 1 AND {_SQUARE_PLANES})"""

SPECTRA_INGEST = f"""
SELECT row_id, object_id, programme, file_cell, len(spectrum_flux)::INT AS n_samples,
    {SPECTRUM_FLUX} AS flux_sum, vdisp::FLOAT AS vdisp, vdisp_err::FLOAT AS vdisp_err,
    z::FLOAT AS z, z_err::FLOAT AS z_err, zwarning <> 0 AS zwarning, {_FILTER_COLUMNS}
FROM {WELL_FORMED_SPECTRA}"""

IMAGES_INGEST = f"""
SELECT row_id, object_id::VARCHAR AS object_id, file_cell,
    array_to_string([decode(name) FOR name IN image_band[1:5]], ',') AS bands,
    len(image_array[1])::INT AS side,
    {flux_sum("flatten(flatten(image_array[1:5]))")} AS flux_sum,
    len([bad FOR bad IN flatten(flatten(image_mask[1:5])) IF bad]) AS masked_pixels,
    {", ".join(IMAGE_MEASUREMENTS)}
FROM {WELL_FORMED_CUTOUTS}"""

SPECTRA_ADD_COORDINATES = f"""
SELECT row_id, object_id, programme, ra, decl, healpix, z, len(spectrum_flux)::INT AS n_samples
FROM {RESOLVED_SPECTRA}"""

IMAGES_ADD_COORDINATES = f"""
SELECT row_id, object_id::VARCHAR AS object_id, ra, decl, healpix, i_cmodel_mag, {IMAGE_FLUX} AS flux_sum
FROM {RESOLVED_CUTOUTS}"""
