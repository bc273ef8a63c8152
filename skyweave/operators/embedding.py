"""A shared embedding of spectra and cutouts, fitted by canonical correlation analysis (Hotelling, 1936).

Each record is reduced to a few flux features using only its own array columns. Fitting needs only the second
moments of the matched pairs' features, and the model is applied as SQL expressions, so payloads are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, collect_list, expr, struct, xxhash64

from skyweave.functions.numeric import with_pushdown_barrier, double_sql, is_finite_sql
from skyweave.operators.models import Projection, compute_mean_and_covariance
from skyweave.sources.schemas import IMAGE_BANDS

# Edges, in angstroms, of the wavelength bins over which a spectrum is averaged.
WAVELENGTH_EDGES = (0, 4200, 4800, 5500, 6200, 6900, 7700, 8500, 100_000)
# Gaussian aperture widths in pixels. Their flux ratio distinguishes point sources from extended sources.
APERTURES = (1.5, 3.0)
MAX_COMPETING_CANDIDATES = 4096

# Fallback range for spectra with missing wavelengths.
_DEFAULT_WAVELENGTH_RANGE = (3700, 9800)
# Only pixels within this offset of the cutout centre are used.
_REACH = 6
# Flux scaling is logarithmic above this value and linear below it, where noise dominates.
_SOFTENING = 0.5
_RIDGE = 1e-3
_REFITS = 2


def extract_spectrum_features(spectra: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``features`` for raw spectra, skipping samples invalidated by flux, ivar or mask."""
    start, end = _DEFAULT_WAVELENGTH_RANGE
    wavelength = f"nvl(get(spectrum_lambda, i), {start} * pow({end / start}, i / size(spectrum_flux)))"
    flux = _valid_flux_or_null_sql(
        "flux", "get(spectrum_ivar, i)", "get(spectrum_mask, i)"
    )
    samples = f"transform(spectrum_flux, (flux, i) -> struct({flux} AS flux, {wavelength} AS at))"
    bin_means = (
        _mean_sql(
            f"array_compact(filter(samples, s -> s.at > {low} AND s.at <= {high}).flux)"
        )
        for low, high in pairwise(WAVELENGTH_EDGES)
    )
    return _as_features(
        spectra.select("row_id", with_pushdown_barrier(expr(samples)).alias("samples")),
        [list(bin_means)],
    )


def extract_cutout_features(cutouts: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``features`` for raw cutouts, using the central flux per band and aperture."""

    def central_indices_sql(array_expr: str) -> str:
        centre = f"int(nvl(size({array_expr}), 0) div 2)"
        return f"filter(sequence({centre} - {_REACH}, {centre} + {_REACH}), i -> i >= 0 AND i < size({array_expr}))"

    ivar, masked = (
        f"get(get(get({name}, band), y), x)" for name in ("image_ivar", "image_mask")
    )
    flux = _valid_flux_or_null_sql("plane[y][x]", ivar, masked)
    squared_offset = (
        "pow(y - (size(plane) - 1) / 2, 2) + pow(x - (size(plane[y]) - 1) / 2, 2)"
    )
    pixel_row = f"transform({central_indices_sql('plane[y]')}, x -> struct({flux} AS flux, {squared_offset} AS offset))"
    pixels = f"filter(flatten(transform({central_indices_sql('plane')}, y -> {pixel_row})), pixel -> pixel.flux IS NOT NULL)"
    stamps = with_pushdown_barrier(
        expr(f"transform(image_array, (plane, band) -> {pixels})")
    ).alias("stamps")

    def aperture_flux_sql(band: int, width: float) -> str:
        weight = f"exp(-p.offset / {2 * width**2})"
        sums = (
            f"aggregate(get(stamps, {band}), 0D, (sum, p) -> sum + {weight} * {factor})"
            for factor in ("p.flux", weight)
        )
        return f"try_divide({', '.join(sums)})"

    flux_groups = [
        [aperture_flux_sql(band, width) for band in range(len(IMAGE_BANDS))]
        for width in APERTURES
    ]
    return _as_features(cutouts.select("row_id", stamps), flux_groups)


@dataclass(frozen=True)
class SharedSpace:
    """A shared embedding model holding each survey's feature means and projection vectors."""

    spec: Projection
    image: Projection

    @classmethod
    def fit(cls, pairs: DataFrame, n_dimensions: int = 4) -> "SharedSpace":
        """Fit on materialized pairs of ``spec_features`` and ``image_features``. With no pairs, all embeddings are 0.

        False matches pair unrelated objects, so the model is refitted without outliers whose embedding distance
        exceeds three times the median.
        """
        model = cls._fit(pairs, n_dimensions)
        for _ in range(_REFITS):
            scored = model.with_points(pairs).withColumn(
                "gap", with_pushdown_barrier(expr(_distance_sql("spec", "image")))
            )
            median_distance = scored.selectExpr(
                "nvl(percentile_approx(gap, 0.5), 0)"
            ).first()[0]
            model = cls._fit(
                scored.filter(col("gap") <= 3 * median_distance), n_dimensions
            )
        return model

    def with_points(self, pairs: DataFrame) -> DataFrame:
        """Add the ``spec`` and ``image`` embedding columns to the pairs."""
        projections = {"spec": self.spec, "image": self.image}
        embedding_exprs = (
            f"array({', '.join(proj.scores_sql(f'{name}_features'))}) AS {name}"
            for name, proj in projections.items()
        )
        return pairs.selectExpr("*", *embedding_exprs)

    def retrieval_score(self, pairs: DataFrame) -> float | None:
        """Return the mean fraction of other images that are farther from a spectrum than its matched image.

        Candidate images are deduplicated by ``image_row_id`` and sampled down to at most
        ``MAX_COMPETING_CANDIDATES``. Returns None if there are no other images.
        """
        embeddings = self.with_points(pairs).select("image_row_id", "spec", "image")
        images = embeddings.selectExpr("image_row_id AS id", "image").dropDuplicates(
            ["id"]
        )
        candidates = (
            images.orderBy(xxhash64("id"))
            .limit(MAX_COMPETING_CANDIDATES)
            .agg(collect_list(struct("id", "image")))
        )
        negatives = "filter(rivals, rival -> rival.id <> image_row_id)"
        farther = f"filter({negatives}, rival -> {_distance_sql('spec', 'rival.image')} > gap)"
        scored = embeddings.withColumn(
            "gap", with_pushdown_barrier(expr(_distance_sql("spec", "image")))
        )
        fraction = f"try_divide(size({farther}), size({negatives})) AS share"
        return (
            scored.withColumn("rivals", candidates.scalar())
            .selectExpr(fraction)
            .agg(avg("share"))
            .first()[0]
        )

    @classmethod
    def _fit(cls, pairs: DataFrame, n_dimensions: int) -> "SharedSpace":
        n_spec = len(WAVELENGTH_EDGES) - 1
        n_image = len(APERTURES) * len(IMAGE_BANDS)
        mean, covariance = compute_mean_and_covariance(
            pairs, "concat(spec_features, image_features)", n_spec + n_image
        )
        blocks = slice(None, n_spec), slice(n_spec, None)
        spec_basis, image_basis = (
            _whitening_matrix(covariance[block, block]) for block in blocks
        )
        u, correlations, vt = np.linalg.svd(
            spec_basis.T @ covariance[blocks] @ image_basis, full_matrices=False
        )
        # Weight each component by how much closer matched pairs are along it than unrelated pairs.
        weights = np.sqrt(correlations / (1 - correlations**2))
        components = (
            (axes * weights).T[:n_dimensions]
            for axes in (spec_basis @ u, image_basis @ vt.T)
        )
        return cls(
            *(
                Projection(mean[block].tolist(), axes.tolist())
                for block, axes in zip(blocks, components)
            )
        )


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance + _RIDGE * np.eye(len(covariance))
    )
    return eigenvectors / np.sqrt(eigenvalues)


def _as_features(df: DataFrame, flux_groups: Sequence[Sequence[str]]) -> DataFrame:
    """Build a feature array of asinh-scaled fluxes, imputing nulls with the group mean, or 0 if all are null."""
    fluxes = with_pushdown_barrier(
        array(*(expr(f"array({', '.join(exprs)})") for exprs in flux_groups))
    ).alias("series")
    imputed = f"coalesce(value, {_mean_sql('array_compact(values)')}, 0D)"
    # Spark's asinh loses all precision for large negative inputs.
    scaled = f"sign({imputed}) * asinh(abs({imputed}) / {double_sql(_SOFTENING)})"
    features = f"flatten(transform(series, values -> transform(values, value -> {scaled}))) AS features"
    return df.select("row_id", fluxes).selectExpr("row_id", features)


def _valid_flux_or_null_sql(flux: str, ivar: str, masked: str) -> str:
    return f"if({is_finite_sql(flux)} AND ({ivar} <= 0 OR {masked}) IS NOT TRUE, double({flux}), NULL)"


def _mean_sql(array_expr: str) -> str:
    merge_expr = "(sums, item) -> struct(sums.total + item AS total, sums.n + 1 AS n)"
    return f"aggregate({array_expr}, struct(0D AS total, 0 AS n), {merge_expr}, sums -> try_divide(sums.total, sums.n))"


def _distance_sql(left: str, right: str) -> str:
    return f"sqrt(aggregate(zip_with({left}, {right}, (a, b) -> a - b), 0D, (sum, step) -> sum + step * step))"
