"""Streaming jobs that consume registry events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from carebeacon.operators.alerts import (
    filter_alertable_events,
    evidence_columns,
    event_rank_struct,
)
from carebeacon.operators.joins import join_many_to_one
from carebeacon.operators.lookups import validate_lookups
from carebeacon.operators.surveillance import (
    FOLLOW_UP_PERIOD,
    get_first_load_times,
    find_missed_alerts,
    is_within_interval,
)
from carebeacon.schemas import EVENTS, LOOKUPS
from carebeacon.sources.scratch import materialize
from carebeacon.sources.versions import DraftVersion, ReplacePartitions, Upsert, Version
from carebeacon.vocabulary import VIOLENCE

BEST_ALERTS = "best_alerts"
FOLLOW_UPS = "follow_ups"

_PERSON_ID_COLUMN = "individuo_id"
_RESOLVED_LOOKUPS = "resolved_lookups"


def _get_earliest_loads(loads_df: DataFrame) -> DataFrame:
    return loads_df.groupBy(_PERSON_ID_COLUMN, "day").agg(
        expr("min(loaded_at) AS loaded_at")
    )
