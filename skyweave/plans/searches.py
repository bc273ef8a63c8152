"""Spatial search jobs beyond the basic cross-match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyweave.functions.numeric import double_sql, is_finite_sql
from skyweave.jobs import job
from skyweave.operators.assignment import one_to_one
from skyweave.operators.joins import union_all
from skyweave.operators.linking import pairs_of_different_objects, with_groups
from skyweave.operators.neighbours import (
    MATCH_RADIUS_ARCSEC,
    nearest,
    nearest_anywhere,
    find_nearest_bidirectional,
    pairs_in_cones,
    pairs_within,
)
from skyweave.plans.inputs import SPEC_IMAGE, SURVEYS, read_spec_and_image_positions
from skyweave.sources.tables import read_positions, read_table

LIGHT_SPEED_KMS = 299792.458


@job
def radius_pairs(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return all spectrum-image pairs within the radius, including those that cross cell boundaries."""
    pairs_df = pairs_within(
        *read_spec_and_image_positions(spark, data_dir, "object_id"),
        radius_arcsec,
        SPEC_IMAGE,
    )
    return pairs_df.select(
        "spec_row_id", "image_row_id", "spec_object_id", "image_object_id", "sep_arcsec"
    )


@job
def nearest_any_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each spectrum's nearest image object, with no distance limit."""
    spec_df = read_positions(spark, data_dir, "spec")
    image_df = read_positions(spark, data_dir, "image", "object_id")
    pairs_df = nearest_anywhere(spec_df, image_df, SPEC_IMAGE)
    return pairs_df.select(
        "spec_row_id", "image_row_id", "image_object_id", "sep_arcsec"
    )


@job
def k_nearest(
    spark: SparkSession, data_dir: str, *, k: int = 5, radius_arcsec: float = 30.0
) -> DataFrame:
    """Find each spectrum's ``k`` nearest image objects within the radius, for inspecting crowded fields."""
    spec_df = read_positions(spark, data_dir, "spec")
    image_df = read_positions(spark, data_dir, "image", "i_cmodel_mag")
    return nearest(spec_df, image_df, radius_arcsec, SPEC_IMAGE, k).selectExpr(
        "spec_row_id",
        "neighbour_no" if k > 1 else "1 AS neighbour_no",
        "image_row_id",
        "sep_arcsec",
        "image_i_cmodel_mag AS i_cmodel_mag",
    )


@job
def mutual_nearest(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return a high-confidence sample of spectrum-image pairs that are mutual nearest neighbours."""
    forward_df, backward_df = find_nearest_bidirectional(
        *read_spec_and_image_positions(spark, data_dir), radius_arcsec, SPEC_IMAGE
    )
    join_keys = ["spec_row_id", "image_row_id"]
    return forward_df.join(backward_df, join_keys, "left_semi").select(
        *join_keys, "sep_arcsec"
    )


@job
def one_to_one_match(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Greedily match rows one-to-one, closest first; a row whose candidate is taken falls back to its next."""
    return one_to_one(
        *read_spec_and_image_positions(spark, data_dir), radius_arcsec, SPEC_IMAGE
    )


@job
def cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all image objects within each target's own search radius."""
    targets_df = read_table(spark, data_dir, "sky_targets").withColumnRenamed(
        "target_id", "row_id"
    )
    image_df = read_positions(spark, data_dir, "image", "object_id", "i_cmodel_mag")
    return pairs_in_cones(targets_df, image_df, ("target", "image")).selectExpr(
        "target_row_id AS target_id",
        "image_row_id AS row_id",
        "image_object_id AS object_id",
        "sep_arcsec",
        "image_i_cmodel_mag AS i_cmodel_mag",
    )


@job
def repeat_spectra(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Find repeat observations with different object IDs and the velocity offset between their redshifts."""
    spec_df = read_positions(spark, data_dir, "spec", "object_id", "programme", "z")
    valid_redshifts_sql = " AND ".join(
        f"{z} > -1 AND {is_finite_sql(z)}" for z in ("a_z", "b_z")
    )
    velocity_sql = f"{double_sql(LIGHT_SPEED_KMS)} * (b_z - a_z) / (1 + a_z)"
    return pairs_of_different_objects(spec_df, radius_arcsec, ("a", "b")).selectExpr(
        "a_row_id",
        "b_row_id",
        "a_programme",
        "b_programme",
        "sep_arcsec",
        f"if({valid_redshifts_sql}, {velocity_sql}, NULL) AS velocity_kms",
    )


@job
def friends_of_friends(
    spark: SparkSession, data_dir: str, *, link_arcsec: float = 2.0
) -> DataFrame:
    """Group nearby image objects into connected components to identify blends, duplicates and trails."""
    image_df = read_positions(spark, data_dir, "image", "object_id")
    grouped_df = with_groups(image_df, link_arcsec, group_size="1L")
    return grouped_df.select("row_id", "object_id", "group_id", "group_size")


@job
def master_catalog(
    spark: SparkSession, data_dir: str, *, link_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Assign shared source IDs to rows across all surveys, without treating any survey as primary.

    A source is a connected component of nearby rows, identified by its first member by survey name and row_id.
    """
    sorted_surveys = sorted(SURVEYS)
    positions_df = union_all(
        read_positions(spark, data_dir, survey, f"{index} AS place")
        for index, survey in enumerate(sorted_surveys)
    ).withColumnRenamed("row_id", "own_id")

    # Build a sortable global ID with a range per survey. Use the slower decimal type only if bigint would overflow.
    min_id, max_id = positions_df.selectExpr(
        "nvl(min(own_id), 0)", "nvl(max(own_id), 0)"
    ).first()
    id_span = max_id - min_id + 1
    id_type = "bigint" if len(sorted_surveys) * id_span < 2**63 else "decimal(21, 0)"
    global_id_sql = (
        f"CAST(own_id AS {id_type}) - ({min_id}) + CAST(place AS {id_type}) * {id_span}"
    )
    rekeyed_df = positions_df.withColumn("row_id", expr(global_id_sql).cast(id_type))

    count_exprs = {
        f"n_{survey}": f"bigint(row_id div {id_span} = {sorted_surveys.index(survey)})"
        for survey in SURVEYS
    }
    survey_names_sql = f"array({', '.join(map(repr, sorted_surveys))})"
    return with_groups(rekeyed_df, link_arcsec, **count_exprs).selectExpr(
        f"{survey_names_sql}[place] AS survey",
        "own_id AS row_id",
        f"{survey_names_sql}[int(group_id div {id_span})] AS master_survey",
        f"bigint(group_id % {id_span} + ({min_id})) AS master_row_id",
        *count_exprs,
    )
