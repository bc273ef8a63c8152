"""Helpers for inspecting Spark query plans and execution metrics."""

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_metrics(
    executed_df: DataFrame, node_prefix: str, metric: str, column: str
) -> list[int]:
    """Return ``metric`` for each matching node in the executed plan.

    A node matches if its name starts with ``node_prefix`` and ``column`` is a substring of its output column list.
    The DataFrame must already have been collected.
    """
    values = []
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    while stack:
        name = (node := stack.pop()).nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if name.startswith(node_prefix) and column in node.output().mkString(","):
                values.append(node.metrics().apply(metric).value())
    return values
