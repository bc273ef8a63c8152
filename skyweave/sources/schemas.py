"""Declared schemas of the input tables, and column lists for the spectrum and image records."""

# Spectra: photometric filters in storage order, per-filter arrays, scalars and per-sample arrays.
SPECTRUM_FILTERS = ("u", "g", "r", "i", "z")
FILTER_LISTS = (
    "spectroflux",
    "spectroflux_ivar",
    "spectrosynflux",
    "spectrosynflux_ivar",
)
SPECTRUM_SCALARS = ("vdisp", "vdisp_err", "z", "z_err")
SPECTRUM_FIELDS = ("flux", "ivar", "lsf_sigma", "lambda", "mask")

# Image cutouts: bands in storage order, per-band arrays, and the 50 measurements per object.
IMAGE_BANDS = ("g", "r", "i", "z", "y")
IMAGE_PLANES = ("image_array", "image_ivar", "image_mask")
IMAGE_LISTS = ("image_band", *IMAGE_PLANES, "image_psf_fwhm", "image_scale")
IMAGE_MEASUREMENTS = (
    *(f"a_{band}" for band in IMAGE_BANDS),
    *(f"{band}_extendedness_value" for band in IMAGE_BANDS),
    *(
        f"{band}_cmodel_{suffix}"
        for band in IMAGE_BANDS
        for suffix in ("mag", "magerr")
    ),
    *(
        f"{band}_sdssshape_psf_shape{moment}"
        for band in IMAGE_BANDS
        for moment in (11, 22, 12)
    ),
    *(
        f"{band}_sdssshape_shape{moment}"
        for band in IMAGE_BANDS
        for moment in (11, 22, 12)
    ),
)


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


TABLE_SCHEMAS = {
    "spec_catalog": """
        row_id bigint, object_id string, ra double, decl double, healpix bigint,
        programme string, z double""",
    "image_catalog": """
        row_id bigint, object_id bigint, ra double, decl double, healpix bigint,
        i_cmodel_mag float""",
    "spec_records": f"""
        row_id bigint, object_id string, file_path string, programme string, file_cell bigint,
        spectrum_flux array<float>, spectrum_ivar array<float>, spectrum_lsf_sigma array<float>,
        spectrum_lambda array<float>, spectrum_mask array<boolean>,
        {_columns_ddl(SPECTRUM_SCALARS, "double")}, zwarning int,
        {_columns_ddl(FILTER_LISTS, "array<float>")}""",
    "image_records": f"""
        row_id bigint, object_id bigint, file_path string, file_cell bigint,
        image_band array<binary>, image_array array<array<array<float>>>,
        image_ivar array<array<array<float>>>, image_mask array<array<array<boolean>>>,
        image_psf_fwhm array<float>, image_scale array<float>,
        {_columns_ddl(IMAGE_MEASUREMENTS, "float")}""",
    "ir_sources": """
        row_id bigint, object_id string, ra double, decl double, healpix int,
        object_group_id smallint, j_mag float, k_mag float, z float, note string""",
    "ir_index": """
        object_id string, ra float, decl float, healpix int, object_group_id smallint""",
    "survey_configs": """
        entry_id bigint, survey string, config string, split_name string, file_pattern string,
        is_default boolean, description string, homepage string, license string,
        citation string""",
    "repo_files": """
        file_path string, size_bytes bigint, modified_at timestamp_ltz""",
    "id_requests": """
        request_id bigint, survey string, file_path string, object_ids array<string>""",
    "sky_targets": """
        target_id bigint, ra double, decl double, radius_arcsec double""",
    "detections": """
        detection_id bigint, observed_at timestamp_ltz, received_at timestamp_ltz, camera string,
        ra double, decl double, band string, mag float""",
    "catalog_changes": """
        change_id bigint, object_id bigint, change_type string, ra double, decl double,
        i_cmodel_mag float, changed_at timestamp_ltz, received_at timestamp_ltz""",
}
