"""Column expressions for matching and parsing file paths."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    split,
    startswith,
    struct,
    substring_index,
)


def matches_any(path: str, patterns: Iterable[str]) -> Column:
    """Check whether any glob pattern matches the full path. ``*`` matches any characters except ``/``."""
    regexes = ["[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns]
    return col(path).rlike(rf"\A(?:{'|'.join(regexes)})\z") if regexes else lit(False)


def compile_pattern(pattern: str) -> Column:
    """Compile a glob pattern column into a struct of literal prefix and regex for :func:`matches_compiled`."""
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    regex = concat(lit(r"\A"), replace(escaped, lit("*"), lit("[^/]*")), lit(r"\z"))
    return struct(substring_index(pattern, "*", 1).alias("start"), regex.alias("regex"))


def matches_compiled(path: str, pattern: Column) -> Column:
    """Check whether a compiled pattern matches the full path. A cheap prefix check rejects most paths first."""
    return startswith(path, pattern["start"]) & regexp_like(path, pattern["regex"])


def depth(path: str) -> Column:
    """Return the number of path components."""
    return array_size(split(path, "/"))


def top_folder(path: str) -> Column:
    """Return the top-level directory of the path, or null for a bare file name."""
    return expr(f"if(contains({path}, '/'), substring_index({path}, '/', 1), NULL)")


def has_folder(path: str, folder: str) -> Column:
    """Check whether the path contains a directory named exactly ``folder``."""
    return concat(lit("/"), path).contains(f"/{folder}/")


def extract_partition_value(path: str, key: str) -> Column:
    """Extract the integer from the first ``key=<one to nine digits>`` partition directory, or null if absent."""
    pattern = rf"(?:\A|/){re.escape(key)}=([0-9]{{1,9}})/"
    return regexp_extract(path, pattern, 1).try_cast("int")
