"""DuckDB reference queries for :mod:`skyweave.plans.payloads`."""

GOOD_PIXEL = "(NOT masked AND isfinite(flux) AND isfinite(ivar) AND ivar > 0)"
GOOD_SAMPLE = f"({GOOD_PIXEL} AND isfinite(wavelength) AND wavelength > 0)"

SPECTRUM_SAMPLES = """
SELECT row_id, n AS sample_no, spectrum_lambda[n] AS wavelength, spectrum_flux[n] AS flux,
    spectrum_ivar[n] AS ivar, spectrum_lsf_sigma[n] AS lsf_sigma, spectrum_mask[n] AS masked
FROM (SELECT *, generate_subscripts(spectrum_flux, 1)::INT AS n FROM spec_records)"""

SPECTRUM_QUALITY = f"""
SELECT row_id, coalesce(len(spectrum_flux), 0)::INT AS n_samples, count(flux)::INT AS n_good,
    median(flux::DOUBLE * sqrt(ivar::DOUBLE)) AS median_snr,
    min(wavelength) AS min_wavelength, max(wavelength) AS max_wavelength
FROM spec_records LEFT JOIN (FROM ({SPECTRUM_SAMPLES}) WHERE {GOOD_SAMPLE}) USING (row_id)
GROUP BY 1, 2"""


def pixels(planes_column: str, value_alias: str) -> str:
    """Build a subquery that unnests image planes into one row per pixel, with its indices and the plane dimensions."""
    return f"""(
        SELECT row_id, band_no, y, height, len(line) AS width,
            generate_subscripts(line, 1) AS x, unnest(line) AS {value_alias}
        FROM (
            SELECT row_id, band_no, len(plane) AS height, generate_subscripts(plane, 1) AS y, unnest(plane) AS line
            FROM (
                SELECT row_id, generate_subscripts({planes_column}, 1)::INT AS band_no, unnest({planes_column}) AS plane
                FROM image_records)))"""


IMAGE_BAND_STATS = f"""
SELECT row_id, band_no, band, psf_fwhm, pixel_scale, count(x) AS n_pixels,
    count(*) FILTER {GOOD_PIXEL} AS n_good, sum(flux::DOUBLE) FILTER {GOOD_PIXEL} AS flux_sum,
    max(flux) FILTER {GOOD_PIXEL} AS peak, sqrt(sum(1 / ivar::DOUBLE) FILTER {GOOD_PIXEL}) AS flux_err
FROM (
    SELECT row_id, band_no, try(decode(image_band[band_no])) AS band,
        image_psf_fwhm[band_no] AS psf_fwhm, image_scale[band_no] AS pixel_scale
    FROM (SELECT *, generate_subscripts(image_band, 1)::INT AS band_no FROM image_records))
LEFT JOIN {pixels("image_array", "flux")} USING (row_id, band_no)
LEFT JOIN {pixels("image_ivar", "ivar")} USING (row_id, band_no, y, x)
LEFT JOIN {pixels("image_mask", "masked")} USING (row_id, band_no, y, x)
GROUP BY 1, 2, 3, 4, 5"""
