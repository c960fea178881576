"""Inspect a query's executed physical plan, where reused exchanges are not duplicated."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute the query and return the nodes of its final physical plan."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def count_table_scans(nodes: list, path_suffix: str) -> int:
    """Count the file scan nodes whose table path ends with ``path_suffix``."""
    scans = (
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    paths = (scan.relation().location().rootPaths().head().toString() for scan in scans)
    return sum(path.endswith(path_suffix) for path in paths)


def _walk_plan(node) -> Iterator:
    yield node
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
