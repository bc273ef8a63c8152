"""DuckDB SQL equivalents of the jobs in :mod:`skyweave.plans.science`."""

from skyweave.plans.common_sql import MATCHED_RECORDS
from skyweave.plans.payloads_sql import GOOD_SAMPLE, SPECTRUM_SAMPLES, pixels

COLOUR_REDSHIFT = f"""
SELECT z_bin, count(*) AS n_pairs, avg(colour) AS mean_colour, stddev_samp(colour) AS stddev_colour
FROM (
    SELECT floor(10 * s.z)::INT AS z_bin,
        (g_cmodel_mag::DOUBLE - a_g::DOUBLE) - (r_cmodel_mag::DOUBLE - a_r::DOUBLE) AS colour
    FROM {MATCHED_RECORDS} WHERE zwarning = 0 AND isfinite(s.z) AND s.z BETWEEN 0 AND 10)
WHERE isfinite(colour) GROUP BY 1"""

FLUX_CALIBRATION = f"""
WITH deltas AS (
    SELECT programme, band, 22.5 - 2.5 * log10(flux::DOUBLE) - mag::DOUBLE AS delta
    FROM (
        SELECT programme, unnest(['g', 'r', 'i', 'z']) AS band, unnest(spectroflux[2:5]) AS flux,
            unnest([g_cmodel_mag, r_cmodel_mag, i_cmodel_mag, z_cmodel_mag]) AS mag
        FROM {MATCHED_RECORDS})
    WHERE isfinite(flux) AND flux > 0 AND isfinite(mag))
SELECT programme, band, count(*) AS n_pairs, median(delta) AS median_delta, mad(delta) AS mad_delta
FROM deltas GROUP BY 1, 2"""

STACKED_SPECTRA = f"""
SELECT is_extended, floor(wavelength::DOUBLE / (1 + z) / 50)::BIGINT AS wave_bin, count(*) AS n_samples,
    count(DISTINCT row_id) AS n_spectra, sum(flux::DOUBLE * ivar::DOUBLE) / sum(ivar::DOUBLE) AS mean_flux
FROM (
    SELECT s.row_id, s.z, i_extendedness_value = 1 AS is_extended FROM {MATCHED_RECORDS}
    WHERE zwarning = 0 AND isfinite(s.z) AND s.z BETWEEN -0.01 AND 10 AND i_extendedness_value IN (0, 1)
) JOIN ({SPECTRUM_SAMPLES}) USING (row_id)
WHERE {GOOD_SAMPLE} GROUP BY 1, 2"""

STACKED_CUTOUTS = f"""
SELECT programme, band_no, (y - 1 - p.height // 2)::INT AS dy, (x - 1 - p.width // 2)::INT AS dx,
    count(*) AS n_pixels, avg(flux::DOUBLE) AS mean_flux
FROM (SELECT DISTINCT programme, i.row_id FROM {MATCHED_RECORDS})
JOIN {pixels("image_array", "flux")} p USING (row_id)
JOIN {pixels("image_mask", "masked")} USING (row_id, band_no, y, x)
WHERE isfinite(flux) AND NOT masked GROUP BY 1, 2, 3, 4"""
