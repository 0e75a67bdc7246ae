"""Named queries that replay stored tables through the streaming jobs and return their output.

Historical data arrives in several batches, and each job is stopped and restarted between them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from carebeacon.plans.demo import POLICY
from carebeacon.schemas import (
    COUNTERS,
    DELIVERED_RESULTS,
    EVENTS,
    LOAD_LOG,
    LOOKUPS,
    REGISTRY_TABLES,
    REQUESTS,
)
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import read_table, create_shallow_clone
from carebeacon.sources.versions import open_version
from carebeacon.streaming import registry, requests
