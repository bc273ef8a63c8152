"""Cross-match quality diagnostics: missed matches, ambiguous matches and parameter sensitivity."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from skyweave.functions.healpix import PARTITION_NSIDE, with_cell
from skyweave.functions.numeric import with_pushdown_barrier
from skyweave.functions.sky import (
    plain_midpoint,
    ra_difference_sql,
    separation,
    spherical_midpoint,
    is_valid_position,
)
from skyweave.jobs import job
from skyweave.operators.clipping import clipped_means
from skyweave.operators.crossmatch import same_cell_sql
from skyweave.operators.joins import lookup_join, union_all
from skyweave.operators.neighbours import (
    MATCH_RADIUS_ARCSEC,
    RadiusSearch,
    count_pairs_by_ring,
    nearest,
    find_nearest_bidirectional,
)
from skyweave.operators.vectors import ring_sql
from skyweave.plans.inputs import SPEC_IMAGE, SURVEYS, read_spec_and_image_positions
from skyweave.session import map_concurrently, run_concurrently
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import read_positions


@job
def border_losses(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return the pairs dropped for crossing a cell border, with the nearest same-cell alternative, if any."""
    spec, image = read_spec_and_image_positions(spark, data_dir, "healpix")
    dropped_pairs, same_cell_search = run_concurrently(
        spark,
        lambda: materialize(
            nearest(spec, image, radius_arcsec, SPEC_IMAGE).filter(
                f"NOT {same_cell_sql(SPEC_IMAGE)}"
            )
        ),
        lambda: RadiusSearch(image, radius_arcsec, same="healpix", expected=spec),
    )
    dropped_spectra = dropped_pairs.selectExpr(
        *(f"spec_{name} AS {name}" for name in spec.columns)
    )
    same_cell_matches = same_cell_search.nearest(
        dropped_spectra, ("spec", "same_cell")
    ).selectExpr(
        "spec_row_id", "same_cell_row_id", "sep_arcsec AS same_cell_sep_arcsec"
    )
    pairs = dropped_pairs.select(
        "spec_row_id", "image_row_id", "spec_healpix", "image_healpix", "sep_arcsec"
    )
    return pairs.join(same_cell_matches, "spec_row_id", "left")


@job
def index_precision_loss(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return the matches that would be lost, gained or swapped if image positions were cast to float32."""
    spec, image = read_spec_and_image_positions(spark, data_dir)
    catalogs = {
        "full": image,
        "narrow": image.filter(is_valid_position()).selectExpr(
            "row_id", "float(ra) AS ra", "float(decl) AS decl"
        ),
    }

    def match_catalog(name: str) -> DataFrame:
        return nearest(spec, catalogs[name], radius_arcsec, ("spec", name)).select(
            "spec_row_id", f"{name}_row_id"
        )

    float64_matches, float32_matches = map_concurrently(
        spark, match_catalog, catalogs
    ).values()
    effect = "CASE WHEN narrow_row_id IS NULL THEN 'lost' WHEN full_row_id IS NULL THEN 'gained' ELSE 'swapped' END"
    joined = float64_matches.join(float32_matches, "spec_row_id", "full")
    return joined.filter("full_row_id IS DISTINCT FROM narrow_row_id").selectExpr(
        "*", f"{effect} AS effect"
    )


@job
def midpoint_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    tolerance_arcsec: float = 0.001,
) -> DataFrame:
    """Return the pairs whose midpoint in the pair catalog is off by more than ``tolerance_arcsec``.

    The catalog uses the arithmetic mean of the coordinates, which is wrong across ra 0 and near a pole.
    """
    pairs = nearest(
        *read_spec_and_image_positions(spark, data_dir, "healpix"),
        radius_arcsec,
        SPEC_IMAGE,
    )
    coord_cols = ("spec_ra", "spec_decl", "image_ra", "image_decl")
    true_midpoint = {
        f"true_{name}": value for name, value in spherical_midpoint(*coord_cols).items()
    }
    return (
        pairs.filter(same_cell_sql(SPEC_IMAGE))
        .withColumns(plain_midpoint(*coord_cols) | true_midpoint)
        .withColumn(
            "error_arcsec",
            with_pushdown_barrier(separation("ra", "decl", "true_ra", "true_decl")),
        )
        .filter(col("error_arcsec") > tolerance_arcsec)
        .select(
            "spec_row_id",
            "image_row_id",
            "ra",
            "decl",
            "true_ra",
            "true_decl",
            "error_arcsec",
        )
    )


@job
def pair_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    edges_arcsec: Sequence[int] = (1, 2, 4, 8, 16, 32),
) -> DataFrame:
    """Count pairs of distinct image objects per separation bin, to measure crowding.

    The result is (all ordered pairs - same-object pairs) / 2. Both terms are computed as counts, so even
    heavily duplicated rows are never expanded into individual pairs.
    """
    image = read_positions(spark, data_dir, "image", "object_id").filter(
        is_valid_position()
    )

    def count_same_id_pairs() -> DataFrame:
        duplicate_ids = materialize(
            image.groupBy("object_id").count().filter("count > 1")
        )
        duplicates = materialize(image.join(duplicate_ids, "object_id", "left_semi"))
        self_pairs = image.join(duplicate_ids, "object_id", "left_anti").selectExpr(
            "0 AS ring", "count(*) AS n_pairs"
        )
        return count_pairs_by_ring(
            duplicates, duplicates, edges_arcsec, same="object_id"
        ).unionByName(self_pairs)

    positions = image.drop("object_id")
    all_counts, same_id_counts = run_concurrently(
        spark,
        lambda: count_pairs_by_ring(positions, positions, edges_arcsec),
        count_same_id_pairs,
    )
    edges = f"array(0, {', '.join(map(str, edges_arcsec))})"
    return (
        union_all(
            [
                _generate_ring_numbers(spark, len(edges_arcsec)),
                all_counts,
                same_id_counts.selectExpr("ring", "-n_pairs AS n_pairs"),
            ]
        )
        .groupBy(
            expr(f"{edges}[ring] AS from_arcsec"),
            expr(f"{edges}[ring + 1] AS to_arcsec"),
        )
        .agg(expr("nvl(sum(n_pairs), 0) div 2 AS n_pairs"))
        .selectExpr(
            "*",
            "n_pairs / (pi() * (pow(to_arcsec, 2) - pow(from_arcsec, 2))) AS pairs_per_sq_arcsec",
        )
    )


def _generate_ring_numbers(spark: SparkSession, count: int) -> DataFrame:
    """Generate one row per ring number, so that empty rings still appear in the output."""
    return spark.range(count, numPartitions=1).selectExpr("int(id) AS ring")


@job
def ambiguous_matches(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return the matches that have a second candidate within the radius or share an image with another spectrum."""
    spec, image = read_spec_and_image_positions(spark, data_dir)
    search = RadiusSearch(image, radius_arcsec, expected=spec)
    matches = materialize(
        search.nearest(spec, SPEC_IMAGE, k=2)
        .groupBy("spec_row_id", "spec_ra", "spec_decl")
        .agg(
            expr("min_by(image_row_id, neighbour_no) AS image_row_id"),
            expr("min(sep_arcsec) AS sep_arcsec"),
            expr("max(if(neighbour_no = 2, image_row_id, NULL)) AS second_row_id"),
            expr("max(if(neighbour_no = 2, sep_arcsec, NULL)) AS second_sep_arcsec"),
        )
    )
    ambiguous_spectra = matches.filter("second_row_id IS NOT NULL").selectExpr(
        "spec_row_id", "spec_ra AS ra", "spec_decl AS decl"
    )
    shared_images = (
        matches.groupBy("image_row_id")
        .agg(expr("count(*) AS n_claims"))
        .filter("n_claims > 1")
    )
    return (
        lookup_join(matches, shared_images, ["image_row_id"], "left")
        .filter("second_row_id IS NOT NULL OR n_claims IS NOT NULL")
        .join(
            search.count(ambiguous_spectra, by=["spec_row_id"]), "spec_row_id", "left"
        )
        .selectExpr(
            "spec_row_id",
            "image_row_id",
            "sep_arcsec",
            "nvl(n_pairs, 1) AS n_candidates",
            "nvl(n_claims, 1) AS n_claims",
            "second_row_id",
            "second_sep_arcsec",
        )
    )


@job
def radius_sweep(
    spark: SparkSession, data_dir: str, *, step_mas: int = 250, n_steps: int = 20
) -> DataFrame:
    """Compute cumulative match counts for increasing radii, searching only at the largest radius."""
    radii = [step_mas * step / 1000 for step in range(1, n_steps + 1)]
    spec, image = read_spec_and_image_positions(spark, data_dir, "healpix")
    search = RadiusSearch(image, radii[-1], expected=spec)
    match_flags = search.nearest(spec, SPEC_IMAGE, k=2).selectExpr(
        f"{ring_sql('sep_arcsec', radii)} AS ring",
        "int(neighbour_no = 1) AS n_initial",
        f"int(neighbour_no = 1 AND {same_cell_sql(SPEC_IMAGE)}) AS n_final",
        "int(neighbour_no = 2) AS n_ambiguous",
    )
    all_pair_counts = search.count(
        spec, inner_edges_arcsec=radii[:-1]
    ).withColumnRenamed("n_pairs", "n_all_pairs")
    metric_cols = ("n_initial", "n_final", "n_ambiguous", "n_all_pairs")
    totals = [expr(f"nvl(sum({name}), 0) AS {name}") for name in metric_cols]
    per_ring = (
        union_all(
            [_generate_ring_numbers(spark, n_steps), match_flags, all_pair_counts]
        )
        .groupBy("ring")
        .agg(*totals)
    )
    enclosing_radii = f"explode(sequence((ring + 1) * {step_mas}, {n_steps * step_mas}, {step_mas})) AS radius_mas"
    return (
        per_ring.selectExpr(enclosing_radii, *metric_cols)
        .groupBy("radius_mas")
        .agg(*totals)
    )


@job
def chance_match_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    shifts_arcsec: Sequence[int] = (-60, -15, 15, 60),
) -> DataFrame:
    """Estimate the chance match rate by matching again with the spectra shifted in declination.

    Rows shifted past a pole are excluded from that shift's counts, but their programme still gets an output row.
    """
    spec = read_positions(spark, data_dir, "spec", "programme").filter(
        is_valid_position()
    )
    shifts = f"array({', '.join(map(str, shifts_arcsec))})"

    def apply_shifts(df: DataFrame, shifts_expr: str) -> DataFrame:
        exploded = df.selectExpr("*", f"explode({shifts_expr}) AS shift_arcsec")
        return exploded.withColumn("decl", expr("decl + shift_arcsec / 3600"))

    probes = apply_shifts(spec, f"array_union({shifts}, array(0))").selectExpr(
        "struct(row_id, shift_arcsec) AS row_id", "ra", "decl", "programme"
    )
    matches = nearest(
        probes, read_positions(spark, data_dir, "image"), radius_arcsec, SPEC_IMAGE
    ).selectExpr(
        "spec_programme AS programme",
        "spec_row_id.shift_arcsec AS found_at",
        "spec_decl AS decl",
    )
    # An unshifted match counts towards every shift that keeps its declination within [-90, 90].
    applicable_shifts = f"if(found_at = 0, filter({shifts}, s -> abs(decl + s / 3600) <= 90), array(found_at))"
    matches = matches.selectExpr(
        "programme", "found_at", f"explode({applicable_shifts}) AS shift_arcsec"
    )
    return (
        union_all(
            [
                matches,
                apply_shifts(spec, shifts).select("programme", "shift_arcsec", "decl"),
            ]
        )
        .groupBy("programme", "shift_arcsec")
        .agg(
            expr("count_if(abs(decl) <= 90) AS n_spec"),
            expr("count_if(found_at = 0) AS n_real"),
            expr("count_if(found_at = shift_arcsec) AS n_chance"),
        )
        .selectExpr("*", "try_divide(n_chance, n_real) AS chance_share")
    )


@job
def injection_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    offsets_mas: Sequence[int] = (200, 500, 800),
    crowding_arcsec: float = 3.0,
) -> DataFrame:
    """Evaluate three match rules against ground truth by offsetting every image row and matching it back.

    Each row is shifted towards the equator by each offset to create a probe. ``nearest`` pairs the probe with its
    nearest row; ``same_cell`` keeps the pair if the row's stored cell contains the probe, and ``mutual`` if the probe
    is also the row's nearest. A pair is correct if both sides have the same ``object_id``. A probe is ``crowded`` if
    another object lies within ``crowding_arcsec`` of its original position.
    """
    image = read_positions(spark, data_dir, "image", "object_id", "healpix").filter(
        is_valid_position()
    )
    offset_expr = f"explode(array({', '.join(map(str, offsets_mas))})) AS offset_mas"
    source_cols = ["row_id", "object_id", "ra", "decl"]
    neighbour_counts = count_pairs_by_ring(
        image, image, [crowding_arcsec], by=source_cols, alike="object_id"
    )
    sources = neighbour_counts.filter("row_id IS NOT NULL").withColumnRenamed(
        "n_alike", "n_own"
    )
    sources = materialize(
        sources.selectExpr(
            "row_id", "ra", "decl", "object_id", "n_pairs > n_own AS crowded"
        )
    )
    probes = sources.selectExpr("*", offset_expr).selectExpr(
        "struct(row_id, offset_mas) AS row_id",
        "ra",
        "decl + if(decl > 0, -offset_mas, offset_mas) / 3600000D AS decl",
        "object_id",
        "offset_mas",
        "crowded",
    )
    probe_positions = probes.selectExpr("row_id.row_id", "ra", "decl", "offset_mas")
    pairs, reverse_search = run_concurrently(
        spark,
        lambda: nearest(probes, image, radius_arcsec, ("probe", "image")),
        # Each matched row is close to its probe, so the probes predict where the reverse search will be dense.
        lambda: RadiusSearch(
            probe_positions, radius_arcsec, same="offset_mas", expected=probe_positions
        ),
    )
    # Carry each pair's flags through the reverse search, which always finds at least the pair's own probe.
    pairs = with_cell(
        pairs, PARTITION_NSIDE, "probe_healpix", "probe_ra", "probe_decl"
    ).selectExpr(
        "probe_row_id AS row_id",
        "image_ra AS ra",
        "image_decl AS decl",
        "probe_row_id.offset_mas",
        "probe_crowded AS crowded",
        "probe_object_id = image_object_id AS is_right",
        "probe_healpix = image_healpix AS in_cell",
    )
    reverse_matches = reverse_search.nearest(materialize(pairs), ("pair", "probe"))

    rules = {
        "nearest": "true",
        "same_cell": "pair_in_cell",
        "mutual": "pair_row_id.row_id = probe_row_id",
    }
    matcher_col = explode(lit(list(rules)))
    accepted_pairs = reverse_matches.select(
        explode(
            array_compact(array(*(when(expr(rules[name]), name) for name in rules)))
        ).alias("matcher"),
        expr("pair_offset_mas AS offset_mas"),
        expr("pair_crowded AS crowded"),
        expr("pair_is_right AS is_right"),
    )
    all_groups = spark.range(2, numPartitions=1).selectExpr(
        "id = 1 AS crowded", offset_expr
    )
    probe_counts = union_all(
        [all_groups, probes.groupBy("offset_mas", "crowded").count()]
    ).withColumn("matcher", matcher_col)
    return (
        union_all([accepted_pairs, probe_counts])
        .groupBy("matcher", "offset_mas", "crowded")
        .agg(
            expr("nvl(sum(count), 0) AS n_probes"),
            expr("count_if(is_right) AS n_right"),
            expr("count_if(NOT is_right) AS n_wrong"),
        )
        .selectExpr("*", "n_probes - n_right - n_wrong AS n_lost")
    )


@job
def completeness_by_magnitude(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Compute the fraction of image objects that are matched, in half-magnitude bins."""
    spec = read_positions(spark, data_dir, "spec", "healpix")
    mag_bin = "if(i_cmodel_mag BETWEEN 0 AND 40, int(floor(2 * i_cmodel_mag)), NULL) AS mag_bin"
    image = read_positions(spark, data_dir, "image", "healpix", mag_bin)
    pairs = nearest(spec, image, radius_arcsec, SPEC_IMAGE).filter(
        same_cell_sql(SPEC_IMAGE)
    )
    matched = pairs.selectExpr("image_mag_bin AS mag_bin", "image_row_id").distinct()
    return (
        union_all([matched, image.filter(is_valid_position()).select("mag_bin")])
        .filter("mag_bin IS NOT NULL")
        .groupBy("mag_bin")
        .agg(
            expr("count_if(image_row_id IS NULL) AS n_image"),
            expr("count(image_row_id) AS n_matched"),
        )
        .selectExpr("*", "n_matched / n_image AS matched_share")
    )


@job
def survey_match_matrix(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Count the matches between each pair of surveys, in both directions."""
    catalogs = {
        survey: read_positions(spark, data_dir, survey, "healpix") for survey in SURVEYS
    }

    def build_labels(left: str, right: str) -> list[str]:
        return [f"'{left}' AS left_survey", f"'{right}' AS right_survey"]

    def match_both_directions(names: tuple[str, str]) -> DataFrame:
        pairs_by_direction = find_nearest_bidirectional(
            *(catalogs[name] for name in names), radius_arcsec, names
        )
        return union_all(
            pairs.selectExpr(
                *build_labels(left, right),
                "true AS paired",
                f"if({same_cell_sql(names)}, {right}_row_id, NULL) AS kept_id",
            )
            for pairs, (left, right) in zip(pairs_by_direction, (names, names[::-1]))
        )

    row_counts = (
        df.filter(is_valid_position())
        .selectExpr(f"'{left}' AS left_survey", "count(*) AS n_left")
        .withColumn(
            "right_survey", explode(lit([right for right in SURVEYS if right != left]))
        )
        for left, df in catalogs.items()
    )
    matches = map_concurrently(
        spark, match_both_directions, combinations(SURVEYS, 2)
    ).values()
    return (
        union_all([*row_counts, *matches])
        .groupBy("left_survey", "right_survey")
        .agg(
            expr("sum(n_left) AS n_left"),
            expr("count(paired) AS n_initial"),
            expr("count(kept_id) AS n_final"),
            expr("count(DISTINCT kept_id) AS n_right_used"),
        )
    )


@job
def clipped_offsets(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Compute the systematic offset of spectra from their matched images per sky cell, with outliers clipped."""
    spec = read_positions(spark, data_dir, "spec", "healpix")
    offsets = nearest(
        spec, read_positions(spark, data_dir, "image"), radius_arcsec, SPEC_IMAGE
    ).selectExpr(
        "spec_healpix AS healpix",
        f"3600 * {ra_difference_sql('spec_ra', 'image_ra')} * cos(radians(image_decl)) AS east",
        "3600 * (spec_decl - image_decl) AS north",
    )
    return clipped_means(offsets, "healpix").withColumnsRenamed(
        {"east": "east_arcsec", "north": "north_arcsec"}
    )
