"""Key-based prefilters applied at scan time, before any shuffle.

Two filters are built from the keys. A range predicate excludes the widest gaps between them, so Parquet can skip row
groups and pages without decoding them. A bitmap filter, sized from the key count, is sent to the tasks as one value.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit
from pyspark.sql.types import IntegralType, StringType

from skyweave.sources.pruning import prune_files_by_keys

KEYS_PER_WORD = 4
MAX_WORDS = 1 << 24
MAX_GAPS = 127

# Up to this many keys are collected to the driver to find gaps. Larger key sets use an aggregation.
_MAX_LISTED_KEYS = 1 << 16
# A gap below this fraction of the key range skips too little data to justify the extra comparisons.
_NARROWEST_GAP = 1 / 512
# The key range is split into 1,024 to 2,049 buckets, so each is narrower than the minimum useful gap.
_SLICE_BITS = 11
_SLICED_BYTES = 7
_WORDS_PER_STRETCH = 1 << 14
_RANKED_BYTES = 96

KeyGap = tuple[int, int] | tuple[str, str]


def prune_and_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply :func:`prefilter_by_keys` to wide rows, without reading non-key columns from files that have no match."""
    return prefilter_by_keys(prune_files_by_keys(rows, keys), keys)


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, hashed: bool = False
) -> DataFrame:
    """Filter ``rows`` by the materialized, single-column DataFrame ``keys``, allowing a few false positives.

    Dense integer keys, such as row numbers, use an exact bitmap with one bit per key. Other keys use a Bloom filter
    that sets four bits in one word, with a false positive rate below 1%. That rate rises once the bitmap reaches
    ``MAX_WORDS``, at 67 million keys. Gap detection is skipped for ``hashed`` keys, which have no useful order.
    """
    (field,) = keys.schema
    key_col, keys = field.name, keys.dropna()
    is_integer = isinstance(field.dataType, IntegralType)
    key_sql = f"bigint({key_col})" if is_integer else key_col
    if hashed or not (is_integer or isinstance(field.dataType, StringType)):
        return rows.filter(_build_bloom_filter(keys, key_sql, keys.count()))

    sorted_keys = sorted(
        keys.distinct().limit(_MAX_LISTED_KEYS + 1).toArrow()[key_col].to_pylist()
    )
    if not sorted_keys:
        return rows.filter(lit(False))
    if len(sorted_keys) > _MAX_LISTED_KEYS:
        n_keys, min_key, max_key = keys.agg(
            count(key_col), F.min(key_col), F.max(key_col)
        ).first()
        adjacent_keys = _find_key_gaps(keys, min_key, max_key)
    else:
        n_keys, min_key, max_key, adjacent_keys = (
            len(sorted_keys),
            sorted_keys[0],
            sorted_keys[-1],
            pairwise(sorted_keys),
        )
    gaps = [
        (lower, upper)
        for lower, upper in adjacent_keys
        if not is_integer or upper > lower + 1
    ]
    rows = rows.filter(col(key_col).between(min_key, max_key)).filter(
        _outside_gaps_sql(key_col, _select_widest_gaps(gaps))
    )
    if n_keys <= _MAX_LISTED_KEYS and len(gaps) <= MAX_GAPS:
        return rows

    n_words = (max_key >> 6) - (min_key >> 6) + 1 if is_integer else math.inf
    if n_words > min(max(n_keys, _WORDS_PER_STRETCH), MAX_WORDS):
        return rows.filter(_build_bloom_filter(keys, key_sql, n_keys))
    return rows.filter(
        _build_bitmap_filter(
            keys,
            f"pmod({key_sql} >> 6, {n_words})",
            f"shiftleft(1L, int({key_sql} & 63))",
            n_words,
        )
    )


def _build_bloom_filter(keys: DataFrame, key_sql: str, n_keys: int) -> Column:
    """Build a Bloom filter with :func:`_build_bitmap_filter`. Small key sets get extra words at negligible cost."""
    n_words = min(
        max(math.ceil(n_keys / KEYS_PER_WORD), min(4 * n_keys + 1, _WORDS_PER_STRETCH)),
        MAX_WORDS,
    )
    bits = " | ".join(
        f"shiftleft(1L, int((xxhash64({key_sql}) >> {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    return _build_bitmap_filter(
        keys, f"(xxhash64({key_sql}) >>> 24) % {n_words}", bits, n_words
    )


def _build_bitmap_filter(keys: DataFrame, word: str, bits: str, n_words: int) -> Column:
    """Build a predicate that is true when all of a row's ``bits`` are set at index ``word`` of the keys' bitmap."""
    bitmap = _build_bitmap(
        keys.selectExpr(f"{word} AS place", f"{bits} AS bits"), n_words
    )
    return get(bitmap, expr(f"int({word})")).bitwiseAND(expr(bits)) == expr(bits)


def _build_bitmap(bitmasks: DataFrame, n_words: int) -> Column:
    """OR the ``bits`` at each word index ``place`` into one array. Large bitmaps are built in fixed-size chunks."""
    zero_words = bitmasks.sparkSession.range(
        n_words, numPartitions=1 + (n_words >> 20)
    ).selectExpr("id AS place", "0L AS bits")
    words = (
        bitmasks.union(zero_words)
        .groupBy("place")
        .agg(expr("array(bit_or(bits)) AS bits"))
    )
    ordered_concat = expr(
        "flatten(sort_array(collect_list(struct(place, bits))).bits) AS bits"
    )
    if n_words > _WORDS_PER_STRETCH:
        words = (
            words.groupBy(expr(f"place div {_WORDS_PER_STRETCH}"))
            .agg(ordered_concat)
            .toDF("place", "bits")
        )
    return words.agg(ordered_concat).scalar()


def _find_key_gaps(
    keys: DataFrame, min_key: int | str, max_key: int | str
) -> list[KeyGap]:
    """Return the sorted pairs of adjacent keys that fall in different range buckets. These include every wide gap.

    Only each bucket's minimum and maximum key are shuffled. Strings are bucketed by the bytes after their common prefix.
    """
    (key_col,) = keys.columns
    if isinstance(min_key, int):
        numeric_key_sql = f"bigint({key_col})"
        key_range = max_key - min_key
    else:
        bounds = [min_key.encode(), max_key.encode()]
        prefix_len = len(commonprefix(bounds))
        hex_sql = f"rpad(hex(substr(binary({key_col}), {prefix_len + 1}, {_SLICED_BYTES})), {2 * _SLICED_BYTES}, '0')"
        low, high = (
            int.from_bytes(
                bound[prefix_len:][:_SLICED_BYTES].ljust(_SLICED_BYTES, b"\0")
            )
            for bound in bounds
        )
        numeric_key_sql = f"bigint(conv({hex_sql}, 16, 10))"
        key_range = high - low
    buckets = keys.groupBy(
        expr(f"{numeric_key_sql} >> {max(key_range.bit_length() - _SLICE_BITS, 0)}")
    )
    bucket_bounds = sorted(
        buckets.agg(
            F.min(key_col).alias("first"), F.max(key_col).alias("last")
        ).collect()
    )
    return [(lower.last, upper.first) for lower, upper in pairwise(bucket_bounds)]


def _select_widest_gaps(gaps: Sequence[KeyGap]) -> Sequence[KeyGap]:
    """Return all the sorted gaps if they fit in ``MAX_GAPS``, otherwise the widest ones above the minimum width."""
    if len(gaps) <= MAX_GAPS:
        return gaps
    min_width = _width((gaps[0][0], gaps[-1][1])) * _NARROWEST_GAP
    return sorted(
        gap
        for gap in heapq.nlargest(MAX_GAPS, gaps, key=_width)
        if _width(gap) > min_width
    )


def _width(gap: KeyGap) -> int:
    """Return the distance between two keys, interpreting the leading bytes of strings as integers."""
    lower, upper = (
        (
            key
            if isinstance(key, int)
            else int.from_bytes(
                key.encode()[:_RANKED_BYTES].ljust(_RANKED_BYTES, b"\0")
            )
        )
        for key in gap
    )
    return upper - lower


def _outside_gaps_sql(key_col: str, gaps: Sequence[KeyGap]) -> str:
    """Build a SQL predicate that excludes the gaps, nested as a binary search to limit comparisons per row."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    lower, upper = (
        f"{key}L" if isinstance(key, int) else f"string(X'{key.encode().hex()}')"
        for key in gaps[middle]
    )
    left_sql = _outside_gaps_sql(key_col, gaps[:middle])
    right_sql = _outside_gaps_sql(key_col, gaps[middle + 1 :])
    return (
        f"({key_col} <= {lower} AND {left_sql} OR {key_col} >= {upper} AND {right_sql})"
    )
