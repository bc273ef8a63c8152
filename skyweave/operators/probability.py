"""Match probabilities estimated from the candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from skyweave.functions.healpix import INDEX_NSIDE, cell_area_sq_deg, with_cell
from skyweave.functions.numeric import double_sql
from skyweave.functions.sky import is_valid_position
from skyweave.operators.joins import lookup_join, prefix_columns, union_all
from skyweave.operators.neighbours import pairs_within
from skyweave.session import run_concurrently
from skyweave.sources.scratch import materialize

SIGMA_RANGE_ARCSEC = (0.01, 1.0)

_SIGMA_STEPS = 600
_BINS_PER_E_FOLD = 32
# Half-magnitude bins from 0 to 40, plus one for missing or out-of-range magnitudes.
_MAGNITUDE_BINS = 81
_MAGNITUDE_BIN = "if(magnitude >= 0 AND magnitude < 40, int(2 * magnitude), 80)"


@dataclass(frozen=True)
class SeparationModel:
    """Mixture model with circular Gaussian true matches and chance matches uniform over the search circle."""

    real_share: float
    sigma_arcsec: float
    radius_arcsec: float

    @classmethod
    def fit(cls, pairs: DataFrame, radius_arcsec: float) -> "SeparationModel":
        """Fit the model to the pairs' ``sep_arcsec`` by maximum likelihood.

        One aggregation reduces any number of pairs to a few hundred narrow logarithmic bins. The
        true-match fraction is then optimized for every sigma on a fine grid, which avoids local optima.
        """
        log_bin_sql = f"floor({2 * _BINS_PER_E_FOLD} * ln(greatest(sep_arcsec, 1e-4)))"
        bins = pairs.groupBy(expr(log_bin_sql)).agg(
            count("*"), expr("avg(pow(sep_arcsec, 2))")
        )
        _, counts, mean_sq_seps = (
            np.array(sorted(bins.collect()), dtype=float).reshape(-1, 3).T
        )

        sigmas = np.geomspace(*SIGMA_RANGE_ARCSEC, _SIGMA_STEPS)[:, None]
        background = 1 / radius_arcsec**2
        excess = np.exp(-mean_sq_seps / (2 * sigmas**2)) / (2 * sigmas**2) - background
        fractions = np.full_like(sigmas, 0.5)
        # The log-likelihood is concave in the fraction, so bisecting on the gradient's sign finds the maximum.
        for step in 0.5 ** np.arange(2, 26):
            gradient = (counts * excess / (background + fractions * excess)).sum(
                axis=1, keepdims=True
            )
            fractions += step * np.sign(gradient)
        best_idx = (
            (counts * np.log(background + fractions * excess)).sum(axis=1).argmax()
        )
        return cls(
            float(fractions[best_idx, 0]), float(sigmas[best_idx, 0]), radius_arcsec
        )

    @property
    def scatter_sql(self) -> str:
        """SQL for the probability density of true matches at ``sep_arcsec``, per square arcsecond."""
        twice_variance = double_sql(2 * self.sigma_arcsec**2)
        return (
            f"(exp(-pow(sep_arcsec, 2) / {twice_variance}) / (pi() * {twice_variance}))"
        )

    @property
    def p_real_sql(self) -> str:
        """SQL for the probability that a pair at ``sep_arcsec`` is a true match."""
        match_density = f"{double_sql(self.real_share)} * {self.scatter_sql}"
        background_density = double_sql(
            (1 - self.real_share) / (math.pi * self.radius_arcsec**2)
        )
        return f"({match_density} / ({match_density} + {background_density}))"


def compute_likelihood_ratios(
    sources: DataFrame, catalog: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Score every candidate counterpart of each source (Sutherland and Saunders 1992, MNRAS 259, 413).

    A candidate's ``likelihood_ratio`` is the probability that the true counterpart has its separation and
    ``magnitude``, divided by the probability that an unrelated object has them at the ``local_density``
    (objects per square arcsecond). ``reliability`` normalizes that ratio by the sum over the source's
    candidates plus the probability of having no counterpart. The positional scatter, counterpart magnitude
    distribution and no-counterpart probability are all estimated from the candidates. Positions are
    deduplicated for the search, but every catalog row at a matched position is scored; ``n_copies`` is
    the number of rows sharing that position.
    """
    spark = sources.sparkSession
    sources = sources.filter(is_valid_position())
    source_positions, objects = run_concurrently(
        spark,
        lambda: materialize(
            sources.groupBy("ra", "decl").agg(expr("min(row_id) AS row_id"))
        ),
        lambda: materialize(
            with_cell(catalog.filter(is_valid_position()), INDEX_NSIDE, "cell")
        ),
    )
    catalog_positions = objects.groupBy("ra", "decl").agg(
        expr("min(row_id) AS row_id"), expr("count(*) AS n_copies")
    )
    pairs = pairs_within(
        source_positions,
        materialize(catalog_positions),
        radius_arcsec,
        ("spot", "candidate"),
    ).drop("candidate_row_id")
    pairs = lookup_join(
        pairs, prefix_columns(objects, "candidate"), ["candidate_ra", "candidate_decl"]
    ).selectExpr(
        "spot_row_id",
        "spot_ra AS ra",
        "spot_decl AS decl",
        "candidate_row_id",
        "sep_arcsec",
        *(f"candidate_{name} AS {name}" for name in ("magnitude", "n_copies", "cell")),
    )
    cell_area = double_sql(cell_area_sq_deg(INDEX_NSIDE) * 3600**2)
    densities = objects.groupBy("cell").agg(
        expr(f"count(*) / {cell_area} AS local_density")
    )
    candidates = materialize(lookup_join(pairs, densities, ["cell"]).drop("cell"))

    model = SeparationModel.fit(candidates, radius_arcsec)
    weighted = candidates.selectExpr("*", f"{model.p_real_sql} AS p_real")
    magnitude_weights, match_fraction = run_concurrently(
        spark,
        lambda: _estimate_magnitude_weights(weighted, objects),
        lambda: _estimate_match_fraction(weighted, source_positions),
    )
    prior = f"array({', '.join(double_sql(match_fraction * weight) for weight in magnitude_weights)})[{_MAGNITUDE_BIN}]"
    scored = candidates.selectExpr(
        "*", f"{prior} * {model.scatter_sql} / local_density AS likelihood_ratio"
    )
    source_stats = scored.groupBy("spot_row_id").agg(
        expr(f"sum(likelihood_ratio) + {double_sql(1 - match_fraction)} AS total"),
        expr(
            "min(struct(-likelihood_ratio, sep_arcsec, candidate_row_id)).candidate_row_id AS best"
        ),
    )
    scored_with_stats = lookup_join(scored, source_stats, ["spot_row_id"])
    return lookup_join(sources, scored_with_stats, ["ra", "decl"]).selectExpr(
        "row_id",
        "candidate_row_id",
        "n_copies",
        "sep_arcsec",
        "magnitude",
        "local_density",
        "likelihood_ratio",
        "likelihood_ratio / total AS reliability",
        "candidate_row_id = best AS is_best",
    )


def _estimate_magnitude_weights(
    candidates: DataFrame, objects: DataFrame
) -> np.ndarray:
    """Estimate each magnitude bin's frequency among counterparts relative to the whole catalog.

    A pseudocount of one is added to the observed and expected counts, so an empty bin gets a neutral weight.
    """
    combined = union_all(
        [
            candidates.select("magnitude", "p_real"),
            objects.select("magnitude", "row_id"),
        ]
    )
    match_counts, catalog_counts = np.zeros((2, _MAGNITUDE_BINS))
    totals = combined.groupBy(expr(_MAGNITUDE_BIN)).agg(
        expr("nvl(sum(p_real), 0)"), count("row_id")
    )
    for magnitude_bin, n_matches, n_catalog in totals.collect():
        match_counts[magnitude_bin], catalog_counts[magnitude_bin] = (
            n_matches,
            n_catalog,
        )
    return (match_counts + 1) / (
        catalog_counts * match_counts.sum() / max(catalog_counts.sum(), 1) + 1
    )


def _estimate_match_fraction(
    candidates: DataFrame, source_positions: DataFrame
) -> float:
    """Estimate the fraction of sources with a counterpart, smoothed to lie strictly between 0 and 1."""
    best_matches = candidates.groupBy("spot_row_id").agg(expr("max(p_real) AS p_real"))
    combined = union_all([best_matches, source_positions.select("row_id")])
    return combined.selectExpr(
        "(nvl(sum(p_real), 0) + 1) / (count(row_id) + 2)"
    ).first()[0]
