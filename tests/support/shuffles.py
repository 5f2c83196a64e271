"""Collect shuffle columns and record counts from a query's executed plan."""

from typing import NamedTuple


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int


def run_with_shuffles(df):
    """Collect ``df`` and return its rows and the shuffles executed since its last checkpoint."""
    rows = df.collect()
    return rows, list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))


def _iter_shuffles(node):
    if node.nodeName() == "Exchange":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(list(node.schema().fieldNames()), records_written)
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(k) for k in range(node.children().size())]
    for child in children:
        yield from _iter_shuffles(child)
