"""Named survey configs: file patterns for each split, plus documentation metadata."""

from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, exists, expr, lit, min_by

from skyweave.functions.paths import compile_pattern, depth, matches_compiled
from skyweave.sources.tables import RECORD_TABLES, read_table

DEFAULT_SPLIT = "train"
SPLIT = ("survey", "config", "split_name")
DOCUMENTATION = ("description", "homepage", "license", "citation")
MAX_PUSHED_STARTS = 64


def first_stated_sql(field: str) -> str:
    """Return a SQL aggregate for the first non-null value of ``field``, ordered by ``entry_id``."""
    return f"min_by({field}, if({field} IS NULL, NULL, entry_id)) AS {field}"


class SurveyConfigs:
    """The config table, with one row per file pattern. It is applied through joins, so it can be any size."""

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SurveyConfigs":
        """Read the ``survey_configs`` table from ``data_dir``."""
        return cls(read_table(spark, data_dir, "survey_configs"))

    def default(self, survey: str) -> str | None:
        """Return the name of the survey's default config, or ``None`` if it has none."""
        return (
            self._of(survey)
            .filter("is_default")
            .agg(min_by("config", "entry_id"))
            .first()[0]
        )

    def only(
        self,
        survey: str,
        config: str | None = None,
        split: str | None = None,
        default: bool = False,
    ) -> "SurveyConfigs":
        """Filter the entries by survey, and optionally by config and split.

        If ``default`` is set, omitting ``config`` selects the default config instead of all configs.
        """
        entries = self._of(survey) if config is None else self._of(survey, config)
        if default and config is None:
            entries = entries.filter("is_default")
        return SurveyConfigs(
            entries if split is None else entries.filter(col("split_name") == split)
        )

    def documentation(
        self, survey: str, config: str | None = None
    ) -> dict[str, str | None]:
        """Return the description, homepage, license and citation of the given or default config."""
        config = config or self.default(survey)
        docs_df = self._of(survey, config).selectExpr(
            *map(first_stated_sql, DOCUMENTATION)
        )
        return {"survey": survey, "config": config} | docs_df.first().asDict()

    def select(
        self,
        rows: DataFrame,
        survey: str,
        config: str | None = None,
        split: str = DEFAULT_SPLIT,
    ) -> DataFrame:
        """Return the rows whose ``file_path`` belongs to the split. Raise if no rows match."""
        split_key = (survey, config or self.default(survey), split)
        if self._of(*split_key).isEmpty():
            raise ValueError(
                "survey {!r} has no config {!r} with a split {!r}".format(*split_key)
            )
        selected_df = self.label(rows, *split_key).drop(*SPLIT)
        if selected_df.isEmpty():
            raise FileNotFoundError("{}/{}/{} resolves to no file".format(*split_key))
        return selected_df

    def label(self, rows: DataFrame, *scope: str) -> DataFrame:
        """Emit each row once per split that its ``file_path`` matches, labeled with that split.

        ``scope`` optionally limits matching to a survey, config and split. Wildcards never match a slash,
        so path depth and top-level directory serve as join keys.
        """
        top_dir = "substring_index(file_pattern, '/', 1)"
        patterns_df = (
            self._of(*scope)
            .groupBy(*SPLIT, depth("file_pattern").alias("_depth"))
            .agg(
                expr(
                    f"if(min({top_dir}) = max({top_dir}) AND NOT contains(min({top_dir}), '*'), min({top_dir}), '*') AS _top"
                ),
                collect_set(compile_pattern("file_pattern")).alias("_patterns"),
            )
        )
        top_dir_keys = expr(
            "explode(array_distinct(array(substring_index(file_path, '/', 1), '*')))"
        )
        return (
            rows.filter(self._begins_as_a_pattern(*scope))
            .withColumn("_depth", depth("file_path"))
            .withColumn("_top", top_dir_keys)
            .join(patterns_df, ["_depth", "_top"])
            .filter(
                exists(
                    "_patterns", lambda pattern: matches_compiled("file_path", pattern)
                )
            )
            .select(*SPLIT, *rows.columns)
        )

    def _begins_as_a_pattern(self, *scope: str) -> Column:
        """Build a predicate on the patterns' literal prefixes that is pushed down to skip unrelated row groups.

        Fall back to the longest common prefix if there are too many prefixes.
        """
        prefixes_df = (
            self._of(*scope)
            .selectExpr("substring_index(file_pattern, '*', 1) AS start")
            .dropna()
            .distinct()
        )
        prefixes = sorted(
            prefix for (prefix,) in prefixes_df.take(MAX_PUSHED_STARTS + 1)
        )
        if len(prefixes) > MAX_PUSHED_STARTS:
            prefixes = [
                commonprefix(
                    list(prefixes_df.selectExpr("min(start)", "max(start)").first())
                )
            ]
        return reduce(or_, map(col("file_path").startswith, prefixes), lit(False))

    def _of(self, *names: str | None) -> DataFrame:
        entries = self.entries
        for column, name in zip(SPLIT, names):
            entries = entries.filter(col(column) == name)
        return entries


def load_config(
    spark: SparkSession,
    data_dir: str,
    survey: str,
    config: str | None = None,
    split: str = DEFAULT_SPLIT,
) -> DataFrame:
    """Load the raw records for a config and split, using the survey's default config if none is given."""
    records_df = read_table(spark, data_dir, RECORD_TABLES[survey])
    return SurveyConfigs.read(spark, data_dir).select(records_df, survey, config, split)


def resolve_config(
    spark: SparkSession,
    data_dir: str,
    survey: str,
    config: str | None = None,
    split: str = DEFAULT_SPLIT,
) -> DataFrame:
    """Return the repository's distinct ``file_path`` values for a config and split."""
    file_paths_df = read_table(spark, data_dir, "repo_files").select("file_path")
    return (
        SurveyConfigs.read(spark, data_dir)
        .select(file_paths_df, survey, config, split)
        .distinct()
    )
