"""Jobs that write full or incremental extracts as result files for the load job."""

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carebeacon.operators.cohort import DEFAULT_RULES, CohortRules
from carebeacon.operators.extract import (
    Probe,
    append_probes,
    build_extract,
    find_changed_rows,
)
from carebeacon.schemas import EXTRACT, LINKAGE_TABLES
from carebeacon.sources import files
from carebeacon.sources.scratch import scratch_scope
from carebeacon.sources.tables import read_linkage
from carebeacon.sources.versions import Replace, Version, open_version, publish


@scratch_scope()
def run_extract(
    spark: SparkSession,
    linkage: str,
    output: str,
    run_date: date,
    rules: CohortRules = DEFAULT_RULES,
    probes: Sequence[Probe] = (),
    keep_unflagged: bool = False,
) -> Version:
    """Build the extract from the `linkage` folder and publish it to `output`, ready for loading.

    A rerun replaces the entire extract; the previous one remains readable by version number.
    """
    fingerprint = extract_inputs(spark, linkage, rules, probes, keep_unflagged)
    extract_df = build_extract(read_linkage(spark, linkage), rules, keep_unflagged)
    output_df = append_probes(extract_df, probes, run_date)
    metadata = {"extract_date": run_date.isoformat(), "extract_inputs": fingerprint}
    return publish(spark, output, {EXTRACT: output_df}, **metadata)


def extract_inputs(
    spark: SparkSession,
    linkage: str,
    rules: CohortRules,
    probes: Sequence[Probe],
    keep_unflagged: bool = False,
) -> str:
    """Return a fingerprint of the linkage file listing and settings, to detect a stale extract."""
    version = open_version(spark, linkage)
    paths = [path for name in LINKAGE_TABLES for path in version.paths(name)]
    listing = [files.list_files(spark, path) for path in paths]
    return hashlib.sha256(
        repr([listing, rules, *probes, keep_unflagged]).encode()
    ).hexdigest()


def write_extract_changes(
    previous_df: DataFrame, current_df: DataFrame, output: str
) -> DataFrame:
    """Write the rows that changed between two extracts as a separate result file and return them.

    The file also records each row's previous values, in columns that the load job ignores.
    """
    draft = open_version(current_df.sparkSession, output).draft()
    draft.write(
        {EXTRACT: Replace(find_changed_rows(previous_df, current_df))}
    ).publish()
    return draft.written(EXTRACT)
