"""A user's SQL text as a continuous query over the live transactions topic.

How a result can be kept up to date depends on the text. Rows that are only filtered and
computed are added as they come. Groups are replaced by their keys when they change. Any
other aggregate (groups filtered or sorted afterwards, totals without a key, time windows,
whose late rows would be lost otherwise) is written anew after each batch. Which of these
holds is read from the query's analysed plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.plans.workflows import TRANSACTIONS_TABLE, transactions_table
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.streaming.result_table import ResultTable


def _items(found) -> list:
    """The members of a Scala sequence."""
    return [found.apply(i) for i in range(found.size())]


def _nodes(plan) -> Iterator:
    yield plan
    for child in _items(plan.children()):
        yield from _nodes(child)


def output_of(query: DataFrame) -> tuple[str, list[str]]:
    """The output mode that keeps a streaming query's result whole, and the key columns of its rows."""
    plan = query._jdf.queryExecution().analyzed()
    names = {node.nodeName() for node in _nodes(plan)}
    if not names & {"Aggregate", "Distinct"}:
        return "append", []
    if plan.nodeName() == "Distinct" and "Aggregate" not in names:
        return "update", query.columns
    keys = []
    if plan.nodeName() == "Aggregate":
        outputs = _items(plan.aggregateExpressions())
        for group in _items(plan.groupingExpressions()):
            timed = group.nodeName() == "AttributeReference" and "watermark" in group.metadata().json()
            same = [o.name() for o in outputs if o.semanticEquals(group) or _items(o.children())[:1] and _items(o.children())[0].semanticEquals(group)]
            if timed or not same:
                return "complete", []
            keys.append(same[0])
    return ("update", keys) if keys else ("complete", [])


def keep_result(messages: DataFrame, text: str, path: str, checkpoint: str, delay: str = "0 seconds",
                then: Callable[[], None] | None = None) -> tuple[ResultTable, DataStreamWriter]:
    """The table under ``path`` that holds the text's result, and the writer that keeps it so.

    ``messages`` is the transactions topic as a stream. The text reads it as the table
    ``transactions``, with event time on ``createdAt``.
    """
    live = transactions_table(messages, delay, name=None).select(*TRANSACTION_COLUMNS)
    live.createOrReplaceTempView(TRANSACTIONS_TABLE)
    query = messages.sparkSession.sql(text)
    mode, keys = output_of(query)
    table = ResultTable(messages.sparkSession, path, query.schema, keys)
    return table, table.attach(query, checkpoint, mode, then)
