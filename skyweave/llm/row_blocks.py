"""Distributed multiplication of a vector column as a tall matrix, using MLlib's ``BlockMatrix``.

``BlockMatrix`` partitions a product with a square grid over the result's blocks. A tall matrix has a single block
column, so its scatter matrix would be computed by one task holding every row. To avoid this, the row blocks are
staggered across several block columns (*lanes*), and the empty blocks are not stored. Every task then receives the
same small number of blocks, and each block goes to one task per operand. No data passes through a Python worker.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    unwrap_udt,
    zip_with,
)
from pyspark.sql.types import StructType

from skyweave.operators.joins import union_all
from skyweave.sources.scratch import materialize, new_scratch_path
from skyweave.sources.writing import write_folders

VALUES_PER_BLOCK = 1 << 17
BLOCKS_PER_TASK = 32
# Planning a product collects all block coordinates, so larger matrices are multiplied in batches of blocks (slabs).
BLOCKS_PER_SLAB = 1 << 17

# Readers decode a whole row group at once, and by default Parquet only checks row group size after 100 rows.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


class RowBlocks:
    """The vectors in ``column`` minus ``centre``, materialized as row blocks. All must match ``centre`` in length."""

    def __init__(self, rows: DataFrame, column: str, centre: np.ndarray) -> None:
        self._width = len(centre)
        self._height = max(1, VALUES_PER_BLOCK // self._width)
        self._rows = _with_row_index(rows)
        centred = zip_with(
            col("row")[column], lit(centre), lambda value, mean: value - mean
        )
        sorted_rows = sort_array(collect_list(struct("index", centred.alias("vector"))))
        blocks = self._rows.groupBy(expr(f"index div {self._height} AS block")).agg(
            sorted_rows["vector"].alias("rows")
        )
        self._blocks = _materialize_matrices(blocks)
        self._n_blocks = self._blocks.count()

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``. Each block of the staggered product is a partial sum."""
        total = np.zeros(self._width**2)
        for slab in self._slabs():
            partial_sums = _from_block_matrix(
                slab.staggered().transpose().multiply(slab.staggered(stride=slab.lanes))
            )
            sums = (
                partial_sums.select(posexplode("values"))
                .groupBy("pos")
                .agg(F.sum("col").alias("sum"))
                .toArrow()
            )
            total[sums["pos"].to_numpy()] += sums["sum"].to_numpy()
        return total.reshape(self._width, self._width)

    def times(self, matrix: np.ndarray, output_col: str) -> DataFrame:
        """Return the rows with ``output_col`` set to the centred vector times ``matrix``. Requires at least one row."""
        matrix_table = pa.table({"block": [0], "rows": [list(matrix)]})
        matrix_df = _materialize_matrices(
            self._rows.sparkSession.createDataFrame(matrix_table)
        )
        products = union_all(
            materialize(slab.times(matrix_df, matrix.shape[1]))
            for slab in self._slabs()
        )
        joined = self._rows.join(products, "index")
        return joined.select(
            col("row").withField(f"`{output_col}`", col("product")).alias("row")
        ).select("row.*")

    def _slabs(self) -> Iterator["_Slab"]:
        for first_block in range(0, self._n_blocks, BLOCKS_PER_SLAB):
            n_blocks = min(BLOCKS_PER_SLAB, self._n_blocks - first_block)
            yield _Slab(self._blocks, first_block, n_blocks, self._height, self._width)


class _Slab:
    """A batch of ``n_blocks`` consecutive blocks, reindexed from 0 and partitioned for a ``lanes`` x ``lanes`` grid."""

    def __init__(
        self,
        blocks: DataFrame,
        first_block: int,
        n_blocks: int,
        height: int,
        width: int,
    ) -> None:
        self._first = first_block
        self._n_blocks = n_blocks
        self._height = height
        self._width = width
        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        self.lanes = math.ceil(
            math.sqrt(max(n_blocks / BLOCKS_PER_TASK, min(n_blocks, parallelism)))
        )
        slab_blocks = blocks.filter(
            col("block").between(first_block, first_block + n_blocks - 1)
        )
        slab_blocks = slab_blocks.withColumn("block", col("block") - first_block)
        # The operand's partition count determines the number of tasks in the grid.
        self._blocks = slab_blocks.repartitionById(self.lanes**2, expr("int(block)"))

    def staggered(self, stride: int = 1) -> BlockMatrix:
        """Build a ``BlockMatrix`` that assigns blocks to block columns round-robin, ``stride`` blocks at a time."""
        indexed_blocks = self._blocks.selectExpr(
            f"struct(block, block div {stride} % {self.lanes})", "entries"
        )
        return _to_block_matrix(
            indexed_blocks, (self._height, self._width), (self._n_blocks, self.lanes)
        )

    def times(self, matrix_df: DataFrame, n_columns: int) -> DataFrame:
        """Return each row's ``index`` and ``product`` with a single block, replicated on the diagonal for each lane."""
        replicas = matrix_df.selectExpr(
            f"explode(sequence(0L, {self.lanes - 1})) AS lane", "entries"
        )
        replicas = replicas.selectExpr("struct(lane AS i, lane AS j)", "entries")
        diagonal = _to_block_matrix(
            replicas, (self._width, n_columns), (self.lanes, self.lanes)
        )
        row_expr = "transform(sequence(0, numCols - 1), j -> values[j * numRows + i])"
        return (
            _from_block_matrix(self.staggered().multiply(diagonal))
            .selectExpr(
                "block",
                f"posexplode(transform(sequence(0, numRows - 1), i -> {row_expr})) AS (i, product)",
            )
            .selectExpr(
                f"(bigint(block) + {self._first}) * {self._height} + i AS index",
                "product",
            )
        )


def _with_row_index(rows: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a contiguous ``index`` from 0, materialized to be stable on retry."""
    id_cols = (
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("place"),
    )
    rows_with_ids = materialize(rows.select(struct("*").alias("row"), *id_cols))
    partition_stats = rows_with_ids.groupBy("task").agg(
        expr("count(*) AS size"), expr("min(place) AS start")
    )
    offset = F.sum("size").over(Window.orderBy("task")) - col("size") - col("start")
    partition_offsets = materialize(
        partition_stats.select("task", offset.alias("shift"))
    )
    return rows_with_ids.join(partition_offsets, "task").selectExpr(
        "row", "place + shift AS index"
    )


def _materialize_matrices(blocks: DataFrame) -> DataFrame:
    """Write each ``block``'s ``rows`` in MLlib's dense matrix layout and read them back as ``MatrixUDT``."""
    spark = blocks.sparkSession
    dense_matrix_expr = """struct(1Y AS type, size(rows) AS numRows, size(rows[0]) AS numCols,
        CAST(NULL AS array<int>) AS colPtrs, CAST(NULL AS array<int>) AS rowIndices,
        flatten(rows) AS values, true AS isTransposed) AS entries"""
    write_folders(
        blocks.selectExpr("block", dense_matrix_expr),
        path := new_scratch_path(spark),
        **_SMALL_ROW_GROUPS,
    )
    return spark.read.schema(
        StructType().add("block", "long").add("entries", MatrixUDT())
    ).parquet(path)


def _to_block_matrix(
    indexed_blocks: DataFrame, block_shape: tuple[int, int], grid_shape: tuple[int, int]
) -> BlockMatrix:
    """Build a ``BlockMatrix`` from (coordinates, block) rows. Going through an RDD would pickle every value."""
    shape = (size * count for size, count in zip(block_shape, grid_shape))
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *block_shape, *shape),
        *block_shape,
    )


def _from_block_matrix(matrix: BlockMatrix) -> DataFrame:
    """Return one row per block, with its ``block`` row index, shape and column-major ``values``."""
    blocks = callMLlibFunc(
        "getMatrixBlocks", matrix._java_matrix_wrapper._java_model
    ).toDF("place", "entries")
    unwrapped = blocks.select(
        expr("place._1 AS block"), unwrap_udt("entries").alias("entries")
    )
    return unwrapped.select(
        "block", "entries.numRows", "entries.numCols", "entries.values"
    )
