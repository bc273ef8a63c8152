"""Machine learning jobs that train on the surveys and their cross-match."""

from dataclasses import asdict
from itertools import combinations_with_replacement, pairwise

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyweave.functions.numeric import all_finite, is_finite_sql
from skyweave.jobs import job, publishing_job
from skyweave.operators.crossmatch import with_sides
from skyweave.operators.embedding import (
    SharedSpace,
    extract_cutout_features,
    extract_spectrum_features,
)
from skyweave.operators.joins import union_all
from skyweave.operators.models import LinearModel, PrincipalComponents, Projection
from skyweave.operators.neighbours import nearest
from skyweave.operators.probability import SeparationModel, compute_likelihood_ratios
from skyweave.operators.unfolding import GOOD_SAMPLE, explode_samples
from skyweave.plans.inputs import (
    SPEC_IMAGE,
    SPEC_IMAGE_TABLES,
    load_matched_records,
    match_record_coordinates,
    read_spec_and_image_positions,
)
from skyweave.session import map_concurrently, run_concurrently
from skyweave.sources.output import JobOutput
from skyweave.sources.schemas import IMAGE_BANDS
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import read_positions, read_table, table_paths

CANDIDATE_RADIUS_ARCSEC = 5.0
STAR_MAX_REDSHIFT = 0.002
# Hold out one in five objects. Splitting by object id keeps all of an object's records in the same split.
HELD_OUT = "object_id % 5 = 0 AS held_out"

_MAGNITUDE_COLUMNS = {"image": "i_cmodel_mag", "ir": "k_mag"}


@job
def match_probability(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = CANDIDATE_RADIUS_ARCSEC,
) -> DataFrame:
    """Find each spectrum's nearest image object and estimate the probability that it is a true match."""
    pairs = nearest(
        *read_spec_and_image_positions(spark, data_dir), radius_arcsec, SPEC_IMAGE
    )
    pairs = materialize(pairs.select("spec_row_id", "image_row_id", "sep_arcsec"))
    model = SeparationModel.fit(pairs, radius_arcsec)
    return pairs.withColumns(
        {
            "p_real": F.expr(model.p_real_sql),
            "real_share": lit(model.real_share),
            "sigma_arcsec": lit(model.sigma_arcsec),
        }
    )


@job
def likelihood_ratio_match(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = CANDIDATE_RADIUS_ARCSEC,
) -> DataFrame:
    """Return all image and infrared candidates for each spectrum, with their ``reliability``.

    ``is_best`` flags the best candidate per spectrum and survey. The ranking combines position, brightness and
    local density, so the best candidate may not be the nearest; see ``compute_likelihood_ratios``.
    """
    spec_positions = read_positions(spark, data_dir, "spec")

    def score_candidates(survey: str) -> DataFrame:
        catalog = read_positions(
            spark, data_dir, survey, f"{_MAGNITUDE_COLUMNS[survey]} AS magnitude"
        )
        return compute_likelihood_ratios(
            spec_positions, catalog, radius_arcsec
        ).selectExpr(
            "row_id AS spec_row_id", f"'{survey}' AS survey", "* EXCEPT (row_id)"
        )

    return union_all(
        map_concurrently(spark, score_candidates, _MAGNITUDE_COLUMNS).values()
    )


def _clip_and_impute_sql(
    expr: str, lower: float, fill_value: float, upper: float
) -> str:
    """Build SQL that imputes null or NaN with ``fill_value`` and clips the feature to its physical range."""
    return f"least(greatest(coalesce(nanvl(double({expr}), NULL), {fill_value}D), {lower}D), {upper}D)"


def _band_mean_sql(template: str) -> str:
    """Build SQL for the mean of the finite values across bands; ``{0}`` in ``template`` is the band placeholder."""
    band_exprs = [template.format(band) for band in IMAGE_BANDS]
    sum_sql = " + ".join(f"if({is_finite_sql(expr)}, {expr}, 0)" for expr in band_exprs)
    count_sql = " + ".join(f"if({is_finite_sql(expr)}, 1, 0)" for expr in band_exprs)
    return f"try_divide({sum_sql}, {count_sql})"


def _dereddened_magnitude_sql(band: str) -> str:
    return f"({band}_cmodel_mag - {_clip_and_impute_sql(f'a_{band}', 0, 0, 10)})"


def _moment_trace_sql(moment_type: str) -> str:
    return f"({{0}}_sdssshape_{moment_type}11 + {{0}}_sdssshape_{moment_type}22)"


_PHOTOMETRY_FEATURES = {
    **{
        f"{bluer}_minus_{redder}": _clip_and_impute_sql(
            f"{_dereddened_magnitude_sql(bluer)} - {_dereddened_magnitude_sql(redder)}",
            -1,
            0.4,
            3,
        )
        for bluer, redder in pairwise(IMAGE_BANDS)
    },
    "faintness": _clip_and_impute_sql(
        f"{_dereddened_magnitude_sql('i')} - 20", -8, 0, 8
    ),
}
_SHAPE_FEATURES = {
    "extendedness": _clip_and_impute_sql(
        _band_mean_sql("{0}_extendedness_value"), 0, 0.5, 1
    ),
    "excess_size": _clip_and_impute_sql(
        _band_mean_sql(
            f"ln(try_divide({_moment_trace_sql('shape')}, {_moment_trace_sql('psf_shape')}))"
        ),
        -1,
        0.5,
        1.5,
    ),
}


def _build_features_and_labels(
    spark: SparkSession, data_dir: str, images: DataFrame, feature_exprs: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return features for all images, and features for matched pairs labelled with a reliable redshift ``z``."""
    features = materialize(
        images.selectExpr(
            "row_id",
            "object_id",
            HELD_OUT,
            *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
        )
    )
    redshifts = (
        load_matched_records(spark, data_dir, ["spec"])
        .filter(all_finite("spec_z") & F.expr("spec_zwarning = 0"))
        .selectExpr("image_row_id AS row_id", "spec_z AS z")
    )
    return features, materialize(features.join(redshifts, "row_id"))


@job
def photo_redshift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the redshift of every extended image object from its colours and brightness.

    Fits a quadratic regression of ln(1 + z) on these features, using the matched spectra in the training set.
    Saves ``model.json`` and reports the median of |z_pred - z| / (1 + z) on the held-out pairs.
    """
    output = JobOutput(
        spark, output_dir, "photo_redshift", table_paths(data_dir, *SPEC_IMAGE_TABLES)
    )
    has_finite_magnitudes = all_finite(*(f"{band}_cmodel_mag" for band in IMAGE_BANDS))
    galaxies = (
        read_table(spark, data_dir, "image_records")
        .filter(has_finite_magnitudes)
        .filter("i_extendedness_value = 1")
    )
    features, labelled = _build_features_and_labels(
        spark, data_dir, galaxies, _PHOTOMETRY_FEATURES
    )
    terms = [
        *_PHOTOMETRY_FEATURES,
        *(
            f"{a} * {b}"
            for a, b in combinations_with_replacement(_PHOTOMETRY_FEATURES, 2)
        ),
    ]
    model = LinearModel.regression(
        labelled.filter("NOT held_out AND z > 0"), terms, "log1p(z)"
    )
    output.save(
        "model.json",
        {"target": "ln(1 + z)", "features": _PHOTOMETRY_FEATURES, **asdict(model)},
    )

    z_pred_sql = f"expm1(least(greatest({model.score_sql}, 0), log1p(10)))"
    metrics = labelled.filter("held_out AND z > 0").selectExpr(
        "count(*) AS n_held_out",
        f"percentile_approx(abs({z_pred_sql} - z) / (1 + z), 0.5) AS median_error",
    )
    output.report(metrics.first().asDict() | {"constant_model": model.is_constant})
    return features.selectExpr(
        "row_id", "object_id", "held_out", f"{z_pred_sql} AS z_pred"
    )


@job
def star_galaxy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each image object is a star from its shape and colours.

    An object is labelled a star if its matched spectrum has near-zero redshift. Saves ``model.json`` and reports
    the area under the ROC curve on the held-out pairs.
    """
    output = JobOutput(
        spark, output_dir, "star_galaxy", table_paths(data_dir, *SPEC_IMAGE_TABLES)
    )
    feature_exprs = _SHAPE_FEATURES | _PHOTOMETRY_FEATURES
    features, labelled = _build_features_and_labels(
        spark, data_dir, read_table(spark, data_dir, "image_records"), feature_exprs
    )
    is_star_sql = f"abs(z) < {STAR_MAX_REDSHIFT}D"
    model = LinearModel.classifier(
        labelled.filter("NOT held_out"), list(feature_exprs), is_star_sql
    )
    output.save(
        "model.json",
        {"target": "log odds of a star", "features": feature_exprs, **asdict(model)},
    )

    p_star_sql = f"1 / (1 + exp(-{model.score_sql})) AS p_star"
    held_out = labelled.filter("held_out").selectExpr(
        p_star_sql, f"double({is_star_sql}) AS label"
    )
    n_stars, n_non_stars = held_out.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p_star").evaluate(held_out)
        if n_stars and n_non_stars
        else None
    )
    metrics = {
        "n_held_out_stars": n_stars,
        "n_held_out_others": n_non_stars,
        "area_under_roc": roc_auc,
    }
    output.report(metrics | {"constant_model": model.is_constant})
    return features.selectExpr("row_id", "object_id", "held_out", p_star_sql)


@job
def spectra_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_components: int = 3,
    start_angstrom: int = 4000,
    bin_angstrom: int = 250,
    n_bins: int = 20,
) -> DataFrame:
    """Fit PCA to the spectra, save the components to ``model.json`` and return each spectrum's scores.

    The feature vector is the mean flux of the valid samples per wavelength bin, L2-normalized. Spectra with an
    empty bin or zero flux in every bin are excluded.
    """
    binning = {
        "start_angstrom": start_angstrom,
        "bin_angstrom": bin_angstrom,
        "n_bins": n_bins,
    }
    input_paths = table_paths(data_dir, "spec_records")
    output = JobOutput(
        spark,
        output_dir,
        "spectra_components",
        input_paths,
        n_components=n_components,
        **binning,
    )
    bin_means_sql = ", ".join(
        f"avg(flux) FILTER (WHERE bin = {index})" for index in range(n_bins)
    )
    vectors = materialize(
        explode_samples(read_table(spark, data_dir, "spec_records"), "row_id")
        .filter(GOOD_SAMPLE)
        .selectExpr(
            "row_id",
            "flux",
            f"floor((double(wavelength) - {start_angstrom}) / {bin_angstrom}) AS bin",
        )
        .groupBy("row_id")
        .agg(F.expr(f"array({bin_means_sql}) AS means"))
        .selectExpr(
            "*",
            "sqrt(aggregate(means, 0D, (total, mean) -> total + mean * mean)) AS length",
        )
        .filter("length > 0")
        .selectExpr("row_id", "transform(means, mean -> mean / length) AS vector")
    )
    model = PrincipalComponents.fit(vectors, "vector", n_bins, n_components)
    output.save("model.json", asdict(model) | binning)
    score_exprs = (
        f"{expr} AS score_{index}"
        for index, expr in enumerate(model.scores_sql("vector"), 1)
    )
    return vectors.selectExpr("row_id", *score_exprs)


@publishing_job
def shared_embedding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a shared embedding space from matched spectra and cutouts, and write ``embeddings`` for all records.

    Each embedding is computed from the record's own array columns only. The report gives the retrieval score: the
    fraction of other held-out images that are farther from a held-out spectrum than its matched image.
    """
    output = JobOutput(
        spark, output_dir, "shared_embedding", table_paths(data_dir, *SPEC_IMAGE_TABLES)
    )
    pairs, *features = run_concurrently(
        spark,
        lambda: match_record_coordinates(spark, data_dir).selectExpr(
            "spec_row_id", "image_row_id", f"image_{HELD_OUT}"
        ),
        lambda: materialize(
            extract_spectrum_features(read_table(spark, data_dir, "spec_records"))
        ),
        lambda: materialize(
            extract_cutout_features(read_table(spark, data_dir, "image_records"))
        ),
    )
    pairs = materialize(with_sides(pairs, dict(zip(SPEC_IMAGE, features))))
    model = SharedSpace.fit(pairs.filter("NOT held_out"))
    output.save("model.json", asdict(model))
    counts = pairs.selectExpr(
        "count_if(NOT held_out) AS training_pairs",
        "count_if(held_out) AS held_out_pairs",
    )
    output.report(
        counts.first().asDict()
        | {"held_out_score": model.retrieval_score(pairs.filter("held_out"))}
    )

    def compute_embeddings(
        survey: str, survey_features: DataFrame, projection: Projection
    ) -> DataFrame:
        embedding_exprs = (
            f"{expr} AS x{index}"
            for index, expr in enumerate(projection.scores_sql("features"), 1)
        )
        return survey_features.selectExpr(
            f"'{survey}' AS survey", "row_id", *embedding_exprs
        )

    embeddings = union_all(
        map(compute_embeddings, SPEC_IMAGE, features, (model.spec, model.image))
    )
    return output.publish(
        "embeddings", embeddings, partition_by=["survey"], arranged=True
    )
