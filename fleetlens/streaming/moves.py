"""Track the latest state per key in Spark's state store and emit only the changes."""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A state store lookup costs far more than processing one key, so 16 consecutive ids share an entry.
_SHARED_BITS = 4
_HEX_DIGITS = 16


def state_count_deltas(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    state_cols: Sequence[str],
) -> DataFrame:
    """Return a stream of ``state_cols`` with ``count`` 1 when a key enters that state and -1 when it leaves.

    The first of ``keys`` is an id. A key's state is its latest row by ``order_by``, whose columns must be non-null
    integers. Rows may be out of order or duplicated. A batch reads the state entries for its own ids and writes only
    those that changed. Each task pre-aggregates its rows to one per key, so hot keys add little overhead.
    """
    state_schema = stream.select(*state_cols).schema
    prefix_length = _HEX_DIGITS * len(order_by)
    output_columns = pd.Index(["new", "old"])

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reduced = (
                pa.table(batch)
                .group_by(["entry", "key"], use_threads=False)
                .aggregate([("state", "max")])
            )
            yield from reduced.select(["entry", "key", "state_max"]).rename_columns(
                batch.schema.names
            ).to_batches()

    def update_state(
        _entry: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = json.loads(group_state.get[0]) if group_state.exists else {}
        updates = {}
        for pdf in pdfs:
            for key, state in zip(
                pdf["key"].tolist(), pdf["state"].tolist(), strict=True
            ):
                if state > (updates.get(key) or previous.get(key, "")):
                    updates[key] = state
        if updates:
            group_state.update((json.dumps(previous | updates),))
            changes = [
                (state[prefix_length:], previous.get(key, "")[prefix_length:])
                for key, state in updates.items()
            ]
            yield pd.DataFrame(changes, columns=output_columns, dtype=object)

    # Encode each state as a string that sorts in row order, avoiding type and time zone conversion in Python.
    sort_keys = (
        F.lpad(F.hex(col.cast("long").bitwiseXOR(F.lit(-(2**63)))), _HEX_DIGITS, "0")
        for col in order_by
    )
    encoded = stream.select(
        F.shiftright(F.col(keys[0]).cast("long"), _SHARED_BITS).alias("entry"),
        F.to_json(F.struct(*keys)).alias("key"),
        F.concat(*sort_keys, F.to_json(F.struct(*state_cols))).alias("state"),
    )
    by_entry = encoded.mapInArrow(
        keep_latest, "entry BIGINT, key STRING, state STRING"
    ).groupBy("entry")
    changes = by_entry.applyInPandasWithState(
        update_state,
        "new STRING, old STRING",
        "states STRING",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    deltas = (
        changes.where("new != old")
        .selectExpr("stack(2, new, 1L, old, -1L) AS (state, count)")
        .where("state != ''")
    )
    return deltas.withColumn("state", F.from_json("state", state_schema)).select(
        "state.*", "count"
    )
