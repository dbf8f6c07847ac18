"""A change feed of aircraft moving between altitude bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.operators import curation
from airmart.operators.sequences import offset_ordering, with_preceding_max
from airmart.scratch import materialize
from airmart.session import run_concurrently
from airmart.sources.tables import KeyedTable
from airmart.sources.topic import MESSAGE_POSITION
from airmart.streaming.live_tables import AppendedTable

_STATE_KEYS = ["partition_id", "icao24"]


class BandChanges(AppendedTable):
    """A live table with one row per message that updates an aircraft's state to a different altitude band.

    Events must include `partition_id` and `message_offset`. Each aircraft is tracked per partition in offset order,
    and only a strictly newer event replaces its state. The state is therefore a running maximum that can be computed
    in parallel, whereas a per-key state function would process a hot key in a single task.
    """

    needs_offset_order = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._states = KeyedTable(spark, f"{location}/states", _STATE_KEYS)

    def _transform(self, events: DataFrame) -> DataFrame:
        # Negate the offset so that ties on `observed_at` resolve to the earlier message.
        state = F.struct(
            "observed_at", (-col("message_offset")).alias("earliness"), "altitude_band"
        )
        return curation.clean_events(events, keep=MESSAGE_POSITION).select(
            *_STATE_KEYS, "message_offset", state.alias("state")
        )

    def _store(self, batch_df: DataFrame, label: str) -> None:
        states = self._with_stored_states(materialize(batch_df), label)
        latest_states = states.groupBy(*_STATE_KEYS).agg(F.max("state").alias("state"))
        run_concurrently(
            self.spark,
            lambda: self._table.put(_detect_band_changes(states), label),
            lambda: self._states.upsert(latest_states, label),
        )

    def _with_stored_states(self, batch_states: DataFrame, label: str) -> DataFrame:
        """Union the batch with the states stored for its aircraft before this batch, restoring their offsets."""
        stored_states = self._states.read_before(
            label, matching=batch_states.select(*_STATE_KEYS)
        )
        if stored_states is None:
            return batch_states
        return batch_states.unionByName(
            stored_states.withColumn("message_offset", -col("state.earliness"))
        )


def _detect_band_changes(states: DataFrame) -> DataFrame:
    return (
        with_preceding_max(states, offset_ordering(*_STATE_KEYS), "state", "current")
        .withColumns(
            {
                "from_band": col("current.altitude_band"),
                "to_band": col("state.altitude_band"),
            }
        )
        .filter(
            (col("state.observed_at") > col("current.observed_at"))
            & (col("from_band") != col("to_band"))
        )
        .select(
            *MESSAGE_POSITION, "icao24", "state.observed_at", "from_band", "to_band"
        )
    )
