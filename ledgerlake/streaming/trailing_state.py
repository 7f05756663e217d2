"""Trailing seven-day totals on a stream, with grouped per-customer state.

Spark has no range-frame window on streams, so this is a stateful operator
(``applyInPandasWithState``, Arrow batches). Customers are hashed into a fixed
number of state groups; each call handles all customers of a group at once
with vectorised pandas, so the number of Python calls per batch is bounded by
the group count, not by the number of customers.

Per group the state holds:

* rows waiting for the watermark to pass their time, so rows with equal times
  are emitted together and see the same frame;
* per-customer, per-time totals (count of amounts, cents) of emitted rows for
  seven days behind the watermark, which is all a later frame can reach; older
  totals are dropped.

An event-time timeout wakes the group when its earliest waiting row becomes
ready, or when its history has fully expired, so the state is removed. Amounts
travel as integer cents, so sums are exact.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.functions.money import from_cents, to_cents
from ledgerlake.streaming.incremental import state_rows
from ledgerlake.functions.timecols import duration_micros
from ledgerlake.schemas import TRANSACTION_AMOUNT

_OUTPUT = ("id string, customerId string, _t bigint, _cents bigint, "
           "one_week_total_count bigint, _total_cents bigint")
_STATE = "pending binary, history binary"
_KEY = ["_kn", "_kv"]
_PENDING_COLUMNS = ["id", "customerId", "_kn", "_kv", "_t", "_cents"]
_HISTORY_COLUMNS = ["_kn", "_kv", "_t", "_n", "_c"]


def _to_bytes(frame: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(frame, preserve_index=False)
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


def _from_bytes(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(io.BytesIO(data)).read_all().to_pandas()


def frame_totals(history: pd.DataFrame, ready: pd.DataFrame, width_us: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Frame totals of ``ready`` rows over ``history`` plus the ready rows themselves.

    Returns the ready rows with ``one_week_total_count`` and ``_total_cents``,
    and the merged per-customer, per-time history.
    """
    points = pd.concat([
        history[_HISTORY_COLUMNS],
        ready.assign(_n=ready["_cents"].notna().astype("int64"),
                     _c=ready["_cents"].fillna(0).astype("int64"))[_HISTORY_COLUMNS],
    ], ignore_index=True)
    points = points.groupby(_KEY + ["_t"], as_index=False, sort=False)[["_n", "_c"]].sum()
    points = points.sort_values("_t", kind="stable")
    points["_cn"] = points.groupby(_KEY, sort=False)["_n"].cumsum()
    points["_cc"] = points.groupby(_KEY, sort=False)["_c"].cumsum()
    cumulative = points[_KEY + ["_t", "_cn", "_cc"]]

    rows = ready.sort_values("_t", kind="stable").reset_index(drop=True)
    upto = pd.merge_asof(rows[["_t"] + _KEY], cumulative, on="_t", by=_KEY, direction="backward")
    before = pd.merge_asof(
        rows[_KEY].assign(_t=rows["_t"] - (width_us + 1)), cumulative, on="_t", by=_KEY, direction="backward")
    rows["one_week_total_count"] = (upto["_cn"].fillna(0) - before["_cn"].fillna(0)).astype("int64").values
    rows["_total_cents"] = (upto["_cc"].fillna(0) - before["_cc"].fillna(0)).astype("int64").values
    return rows, points[_HISTORY_COLUMNS]


def make_step(width_us: int):
    """The state function of one customer group, for a frame of ``width_us`` microseconds.

    The function and its helpers are shipped to the Python workers by value,
    so executors need pandas and pyarrow but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            pending = _from_bytes(state.get[0])
            history = _from_bytes(state.get[1])
        else:
            pending = pd.DataFrame({c: pd.Series(dtype="object") for c in _PENDING_COLUMNS})
            history = pd.DataFrame({c: pd.Series(dtype="int64") for c in _HISTORY_COLUMNS})
        parts = [frame for frame in (pending, *(pdf[_PENDING_COLUMNS] for pdf in batches)) if len(frame)]
        if parts:
            pending = pd.concat(parts, ignore_index=True)
        pending["_t"] = pending["_t"].astype("int64")
        pending["_cents"] = pending["_cents"].astype("Int64")
        pending["_kn"] = pending["_kn"].astype("bool")
        history = history.astype({"_kn": "bool", "_t": "int64", "_n": "int64", "_c": "int64"})

        watermark_us = max(state.getCurrentWatermarkMs(), 0) * 1000
        is_ready = pending["_t"] < watermark_us
        ready, pending = pending[is_ready], pending[~is_ready].reset_index(drop=True)
        if len(ready):
            rows, history = frame_totals(history, ready, width_us)
            yield rows[["id", "customerId", "_t", "_cents", "one_week_total_count", "_total_cents"]]
        history = history[history["_t"] >= watermark_us - width_us].reset_index(drop=True)
        if pending.empty and history.empty:
            state.remove()
            return
        state.update((_to_bytes(pending), _to_bytes(history)))
        if not pending.empty:
            wake = int(pending["_t"].min()) // 1000
        else:
            wake = (int(history["_t"].max()) + width_us) // 1000 + 1
        state.setTimeoutTimestamp(max(wake, watermark_us // 1000 + 1))

    return step


def trailing_totals_stream(settled_rows: DataFrame, delay: str, frame: str = "7 days",
                           time_col: str = "createdAt", state_groups: int = 256) -> DataFrame:
    """Trailing-frame totals per settled row, emitted in append mode once the
    watermark passes the row's time. Rows without a time are dropped.

    ``state_groups`` is the number of customer groups state is kept in.
    Output: id, customerId, createdAt, abs_amount, one_week_total_count,
    one_week_total_amount.
    """
    width = duration_micros(frame)
    prepared = (settled_rows.where(F.col(time_col).isNotNull())
                .withWatermark(time_col, delay)
                .select("id", "customerId", F.col(time_col),
                        F.col("customerId").isNull().alias("_kn"),
                        F.coalesce(F.col("customerId"), F.lit("")).alias("_kv"),
                        F.unix_micros(F.col(time_col)).alias("_t"),
                        to_cents(F.abs(F.col("amount"))).alias("_cents"),
                        F.pmod(F.xxhash64("customerId"), F.lit(state_groups)).alias("_group")))
    result = prepared.groupBy("_group").applyInPandasWithState(
        make_step(width), _OUTPUT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return _finalise(result)


def waiting_rows_in_state(spark, checkpoint: str, frame: str = "7 days") -> DataFrame | None:
    """Rows a stopped trailing-totals query still holds, with their frame totals.

    Each group's state holds its waiting rows and the history they need, so the
    totals are computed from the state alone (``mapInPandas`` over the state
    rows), as the query would have when the watermark passed them.
    """
    rows = state_rows(spark, checkpoint)
    if rows is None:
        return None
    width = duration_micros(frame)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for pending_bytes, history_bytes in zip(pdf["pending"], pdf["history"]):
                pending = _from_bytes(pending_bytes)
                if pending.empty:
                    continue
                pending = pending.astype({"_t": "int64", "_kn": "bool"})
                pending["_cents"] = pending["_cents"].astype("Int64")
                history = _from_bytes(history_bytes).astype(
                    {"_kn": "bool", "_t": "int64", "_n": "int64", "_c": "int64"})
                done, _ = frame_totals(history, pending, width)
                yield done[["id", "customerId", "_t", "_cents", "one_week_total_count", "_total_cents"]]

    value = F.col("value")
    if "groupState" in rows.schema["value"].dataType.names:
        value = value["groupState"]
    state = rows.select(value["pending"].alias("pending"), value["history"].alias("history"))
    return _finalise(state.mapInPandas(finish, _OUTPUT))


def _finalise(result: DataFrame) -> DataFrame:
    return result.select(
        "id", "customerId",
        F.timestamp_micros(F.col("_t")).alias("createdAt"),
        from_cents(F.col("_cents")).cast(TRANSACTION_AMOUNT).alias("abs_amount"),
        "one_week_total_count",
        F.when(F.col("one_week_total_count") > 0, from_cents(F.col("_total_cents"))).alias("one_week_total_amount"),
    )
