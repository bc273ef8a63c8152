"""Cross-match external surveys in place, from plain Parquet directories with no row IDs, index or managed layout.

Source data is never copied or modified. Each record is identified by its *place*: a zero-based row offset across the
directory's files in name order, derived from the file name and the Parquet row index.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, struct

from skyweave.functions.healpix import PARTITION_NSIDE, with_cell
from skyweave.operators.aligned import AlignedSurveys, match_all
from skyweave.operators.crossmatch import with_payloads_by_cell
from skyweave.operators.joins import broadcast_if_small, quoted_columns
from skyweave.operators.lookup import COORDINATES
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC
from skyweave.session import map_concurrently
from skyweave.sources import files
from skyweave.sources.pruning import prune_files
from skyweave.sources.scratch import materialize


@dataclass(frozen=True)
class ForeignSurvey:
    """An external survey's path and coordinate column names. If ``cell`` is None, cells are derived from positions."""

    path: str
    ra: str = "ra"
    decl: str = "dec"
    cell: str | None = "healpix"


class _ForeignSurvey:
    """Reader for an external survey. Each ``file`` ID is the file's starting row offset, from the Parquet footers."""

    def __init__(self, spark: SparkSession, survey: ForeignSurvey | str) -> None:
        self._survey = survey = (
            ForeignSurvey(survey) if isinstance(survey, str) else survey
        )
        listing_reader = spark.read.schema("nothing int")
        self.n_files = (
            files.count_input_files(listing_reader.parquet(survey.path))
            if files.exists(spark, survey.path)
            else 0
        )
        if not self.n_files:
            raise FileNotFoundError(f"there is no Parquet file at {survey.path}")
        self.scan = spark.read.parquet(survey.path)
        if missing := {survey.ra, survey.decl, survey.cell or survey.ra}.difference(
            self.scan.columns
        ):
            raise ValueError(
                f"{survey.path} has no coordinate column {', '.join(sorted(missing))}"
            )
        # One row per file, so this is no larger than the scan's own file listing.
        row_counts = self._addressed(self.scan).groupBy("file_path").count()
        path_window = Window.orderBy(expr("url_decode(replace(file_path, '+', '%2B'))"))
        start_offset = F.sum("count").over(path_window) - col("count")
        self._files = materialize(
            row_counts.select("file_path", start_offset.alias("file"))
        )

    def records(self, file_ids: DataFrame | None = None) -> DataFrame:
        """Read all files, or only ``file_ids``, adding the row offset as ``row_id``, the coordinates and ``file``.

        Source columns are aliased by position (``own_0``, ``own_1``, ...) to avoid name collisions.
        """
        scan = self.scan
        if file_ids is not None:
            scan = prune_files(
                scan,
                self._files.join(file_ids, "file", "left_semi").select("file_path"),
            )
        df = self._addressed(scan).join(
            broadcast_if_small(self._files, self.n_files), "file_path"
        )
        return df.selectExpr(
            "file + row_index AS row_id", "* EXCEPT (file_path, row_index)"
        )

    def _addressed(self, scan: DataFrame) -> DataFrame:
        survey = self._survey
        metadata = scan.metadataColumn("_metadata")
        df = scan.select(
            *(metadata[field].alias(field) for field in ("file_path", "row_index")),
            col(f"`{survey.ra}`").try_cast("double").alias("ra"),
            col(f"`{survey.decl}`").try_cast("double").alias("decl"),
            *(
                [col(f"`{survey.cell}`").try_cast("bigint").alias("healpix")]
                if survey.cell
                else []
            ),
            *(
                col(name).alias(f"own_{i}")
                for i, name in enumerate(quoted_columns(scan))
            ),
        )
        return df if survey.cell else with_cell(df, PARTITION_NSIDE, "healpix")


class ForeignMatch:
    """Cross-match of two or more named external surveys, each given as a :class:`ForeignSurvey` or a path.

    A record from the first survey is retained if its nearest neighbour in every other survey is within the radius
    and in the same cell. Ties are broken by lowest row offset. The search reads only coordinates, and payloads are
    read only from files that contain a match.
    """

    def __init__(
        self,
        spark: SparkSession,
        surveys: Mapping[str, ForeignSurvey | str],
        radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    ) -> None:
        self.names = primary, *others = tuple(surveys)
        self._folders = map_concurrently(
            spark, lambda name: _ForeignSurvey(spark, surveys[name]), surveys
        )
        self._separations = [f"{name}_sep_arcsec" for name in others]
        positions = {
            name: self._folders[name].records().select("row_id", "file", *COORDINATES)
            for name in surveys
        }
        pairs = match_all(positions, radius_arcsec)
        pairs = pairs.filter(
            " AND ".join(f"{name}_healpix = {primary}_healpix" for name in others)
        )
        id_columns = (
            f"{name}_{suffix}" for name in surveys for suffix in ("row_id", "file")
        )
        self.pairs = materialize(
            pairs.selectExpr(
                *id_columns, *self._separations, f"{primary}_healpix AS healpix"
            )
        )

    def aligned(self) -> AlignedSurveys:
        """Return the matches with one full-record struct per survey, plus ``<survey>_place`` and ``healpix``."""
        structs = (
            struct(*self._own_columns(name).values()).alias(name) for name in self.names
        )
        match_id = col(f"{self.names[0]}_row_id").alias("match_id")
        return AlignedSurveys(
            self._fetched.select(match_id, *structs, *self._facts().values()),
            self.names,
        )

    def merged(self) -> DataFrame:
        """Return one flat row per match, partitioned for writing by ``healpix``.

        When column names collide, the last survey takes precedence.
        """
        return self._fetched.select(
            *reduce(or_, [*map(self._own_columns, self.names), self._facts()]).values()
        )

    def file_counts(self) -> dict[str, int]:
        """Return the number of files read and skipped per survey when fetching payloads."""
        read_counts = self.pairs.agg(
            *(count_distinct(f"{name}_file") for name in self.names)
        ).first()
        counts = {}
        for name, n_read in zip(self.names, read_counts):
            counts |= {
                f"{name}_files_read": n_read,
                f"{name}_files_skipped": self._folders[name].n_files - n_read,
            }
        return counts

    @cached_property
    def _fetched(self) -> DataFrame:
        def read_matched_files(name: str) -> DataFrame:
            return self._folders[name].records(
                self.pairs.selectExpr(f"{name}_file AS file").distinct()
            )

        return with_payloads_by_cell(
            self.pairs,
            map_concurrently(self.pairs.sparkSession, read_matched_files, self.names),
            "healpix",
        )

    def _own_columns(self, survey: str) -> dict[str, Column]:
        """Return a survey's columns under their original names, keyed by lowercase name since Spark ignores case."""
        names = self._folders[survey].scan.columns
        return {
            name.lower(): col(f"{survey}_own_{i}").alias(name)
            for i, name in enumerate(names)
        }

    def _facts(self) -> dict[str, Column]:
        source_by_alias = {f"{name}_place": f"{name}_row_id" for name in self.names}
        source_by_alias |= {name: name for name in (*self._separations, "healpix")}
        return {
            name.lower(): col(source).alias(name)
            for name, source in source_by_alias.items()
        }
