"""End-to-end pipeline: extract, load, answer lookups, aggregate daily counts and report."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from carebeacon.jobs.extract import extract_inputs, run_extract
from carebeacon.jobs.load import load_result_files
from carebeacon.jobs.lookups import RESPONSES, respond
from carebeacon.jobs.requests import DAILY_COUNTS
from carebeacon.operators.cohort import DEFAULT_RULES, CohortRules
from carebeacon.operators.counters import count_responses
from carebeacon.operators.extract import Probe
from carebeacon.operators.lookups import RESPONSE_COLUMNS
from carebeacon.operators.usage_reports import compute_monthly_method_mix
from carebeacon.schemas import EXTRACT
from carebeacon.sources.scratch import scratch_scope
from carebeacon.sources.versions import Replace, open_version


@scratch_scope()
def refresh(
    lookups: DataFrame,
    linkage: str,
    registry: str,
    output: str,
    run_time: datetime,
    rules: CohortRules = DEFAULT_RULES,
    probes: Sequence[Probe] = (),
) -> DataFrame:
    """Refresh the registry from the linkage, answer `lookups`, and return the monthly report.

    Writes the extract, responses and daily counts to `output`. The extract stores a fingerprint
    of its inputs and is rebuilt only when the linkage or settings change. Otherwise, later runs
    reuse it regardless of run date, and the load log prevents it from being loaded twice.
    """
    spark = lookups.sparkSession
    extract_version = open_version(spark, output)
    if extract_version.notes.get("extract_inputs") != extract_inputs(
        spark, linkage, rules, probes
    ):
        extract_version = run_extract(
            spark, linkage, output, run_time.date(), rules, probes
        )

    load_result_files(
        spark, extract_version.paths(EXTRACT), registry, run_time
    ).raise_for_failure()

    draft = open_version(spark, output).draft()
    draft.write(
        {RESPONSES: Replace(respond(lookups, registry).selectExpr(*RESPONSE_COLUMNS))}
    )
    draft.write({DAILY_COUNTS: Replace(count_responses(draft.written(RESPONSES)))})
    return compute_monthly_method_mix(draft.publish().read(DAILY_COUNTS))
