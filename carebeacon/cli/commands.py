"""Subcommand handlers. Each runs a job with the parsed arguments and returns its result."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from carebeacon import schemas
from carebeacon.cli import options as opt
from carebeacon.cli.options import option
from carebeacon.jobs import corrections, lookups, maintenance, requests
from carebeacon.jobs.delivery import Delivery, list_result_files
from carebeacon.jobs.extract import write_extract_changes, run_extract
from carebeacon.jobs.load import load_delivery, quarantine_bad_rows
from carebeacon.jobs.load_database import load_into_database
from carebeacon.jobs.refresh import refresh
from carebeacon.jobs.roster import audit_roster_file
from carebeacon.jobs.service_logs import ingest_logs
from carebeacon.jobs.serving_database import (
    add_counts_to_database,
    report_from_database,
)
from carebeacon.jobs.snapshot import snapshot_linkage, snapshot_registry
from carebeacon.models.facility_forecast import forecast_detections
from carebeacon.models.notification_risk import (
    RISK_SCORES,
    build_person_features,
    score_people,
    train_risk_model,
)
from carebeacon.models.roster_matching import match_roster
from carebeacon.operators.roster import get_roster_people
from carebeacon.plans.catalog import discover_queries
from carebeacon.sources.datasets import read_files
from carebeacon.sources.roster import read_roster
from carebeacon.sources.tables import create_empty_tables, read_linkage, read_table
from carebeacon.sources.versions import (
    open_version,
    publish,
    list_unreferenced_data_dirs,
)
from carebeacon.streaming import lookups as lookup_streams
from carebeacon.streaming import registry as registry_streams
from carebeacon.streaming import requests as request_streams
from carebeacon.streaming.deliveries import load_arriving_results

Handler = Callable[[SparkSession, Namespace], object]


class Command(NamedTuple):
    """A subcommand's handler and the options it accepts."""

    handler: Handler
    options: tuple[opt.Option, ...]


COMMANDS: dict[str, Command] = {}

_ROSTER = option("roster", help="CSV export of the spreadsheet")
_RESPONSES = option("responses", help="output folder of lookup")
_LOOKUP_STREAM = (opt.INBOX, opt.REGISTRY, opt.OUTPUT, opt.TRIGGER_INTERVAL, opt.INDEX)
_CUTOFF = option(
    "--cutoff", type=date.fromisoformat, required=True, help="first day not known"
)


def _register_command(name: str, *options: opt.Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


@_register_command(
    "snapshot",
    opt.OUTPUT,
    option(
        "--normalized", action="store_true", help="the database has a table per system"
    ),
    *opt.DATABASE,
)
def _snapshot(spark: SparkSession, args: Namespace) -> object:
    """Snapshot the linkage tables from the source database to Parquet."""
    return snapshot_linkage(
        spark, opt.build_database_config(args), args.output, args.normalized
    )


@_register_command("snapshot-registry", opt.OUTPUT, *opt.DATABASE)
def _snapshot_registry(spark: SparkSession, args: Namespace) -> object:
    """Snapshot the registry and counters from the serving database to a registry folder."""
    return snapshot_registry(spark, opt.build_database_config(args), args.output)


@_register_command("report-database", _ROSTER, opt.PATHS, opt.OUTPUT, *opt.DATABASE)
def _report_database(spark: SparkSession, args: Namespace) -> object:
    """Audit a roster, answer lookups and report usage from a snapshot of the serving database."""
    lookups_df = read_files(spark, args.paths, schemas.LOOKUPS)
    roster_df = read_roster(spark, args.roster)
    return report_from_database(
        opt.build_database_config(args), lookups_df, roster_df, args.output
    )


@_register_command(
    "extract",
    opt.LINKAGE,
    opt.OUTPUT,
    opt.RUN_TIME,
    option(
        "--keep-unflagged",
        action="store_true",
        help="include non-visitors, without alert",
    ),
    opt.PROBES,
    *opt.COHORT,
)
def _extract(spark: SparkSession, args: Namespace) -> object:
    """Build the result file from the linked records."""
    rules = opt.cohort_rules(args)
    run_date = args.run_time.date()
    return run_extract(
        spark,
        args.linkage,
        args.output,
        run_date,
        rules,
        args.probes,
        args.keep_unflagged,
    )


@_register_command(
    "extract-changes", option("extract", help="output folder of extract"), opt.OUTPUT
)
def _extract_changes(spark: SparkSession, args: Namespace) -> object:
    """Write the changes between the last two extracts as a result file."""
    current = open_version(spark, args.extract)
    previous = open_version(spark, args.extract, max(current.number - 1, 0))
    extracts = previous.read_or_empty(schemas.EXTRACT), current.read(schemas.EXTRACT)
    return write_extract_changes(*extracts, args.output).groupBy("change").count()


@_register_command("init-registry", opt.REGISTRY)
def _init_registry(spark: SparkSession, args: Namespace) -> object:
    """Create an empty registry."""
    return create_empty_tables(
        spark, args.registry, (*schemas.REGISTRY_TABLES, schemas.COUNTERS)
    )


@_register_command("list-files", opt.PATHS)
def _list_files(spark: SparkSession, args: Namespace) -> object:
    """List the result files under the given paths in load order."""
    return list_result_files(spark, args.paths).orderBy("load_order")


@_register_command("check-files", opt.PATHS, opt.OUTPUT, opt.TIME_ZONE)
def _check_files(spark: SparkSession, args: Namespace) -> object:
    """Validate result files and quarantine invalid rows, without loading."""
    checked_df = Delivery.from_paths(spark, args.paths, args.time_zone).checked
    return (
        quarantine_bad_rows(checked_df, args.output)
        .groupBy("file_seq", "reason")
        .count()
    )


@_register_command("load", opt.PATHS, opt.REGISTRY, opt.RUN_TIME, *opt.LOAD)
def _load(spark: SparkSession, args: Namespace) -> object:
    """Load result files into a registry folder."""
    delivery = Delivery.from_paths(spark, args.paths, args.time_zone)
    return load_delivery(delivery, args.registry, args.run_time, opt.load_options(args))


@_register_command("load-database", opt.PATHS, *opt.LOAD, *opt.DATABASE)
def _load_database(spark: SparkSession, args: Namespace) -> object:
    """Load result files into a registry database, one transaction per file."""
    delivery = Delivery.from_paths(spark, args.paths, args.time_zone)
    return load_into_database(
        delivery, opt.build_database_config(args), opt.load_options(args)
    )


@_register_command("lookup", opt.PATHS, opt.REGISTRY, opt.OUTPUT)
def _lookup(spark: SparkSession, args: Namespace) -> object:
    """Answer the lookups in the given files."""
    lookups_df = read_files(spark, args.paths, schemas.LOOKUPS)
    return lookups.write_responses(lookups_df, args.registry, args.output)


@_register_command(
    "count",
    _RESPONSES,
    option("--counters", required=True, help="folder with the daily counters"),
    opt.RUN_TIME,
    opt.TIME_ZONE,
    opt.BATCH,
)
def _count(spark: SparkSession, args: Namespace) -> object:
    """Update the daily counters from lookup responses."""
    responses_df = open_version(spark, args.responses).read(lookups.RESPONSES)
    return lookups.update_counters(
        responses_df, args.counters, args.batch, args.run_time, args.time_zone
    )


@_register_command(
    "count-database", _RESPONSES, opt.BATCH, opt.RUN_TIME, opt.TIME_ZONE, *opt.DATABASE
)
def _count_database(spark: SparkSession, args: Namespace) -> object:
    """Update the daily counters in the serving database from lookup responses."""
    responses_df = open_version(spark, args.responses).read(lookups.RESPONSES)
    updated_count = add_counts_to_database(
        responses_df,
        opt.build_database_config(args),
        args.batch,
        args.run_time,
        args.time_zone,
    )
    return [f"{updated_count} counters grew"]


@_register_command(
    "refresh",
    opt.PATHS,
    opt.LINKAGE,
    opt.REGISTRY,
    opt.OUTPUT,
    opt.RUN_TIME,
    opt.PROBES,
    *opt.COHORT,
)
def _refresh(spark: SparkSession, args: Namespace) -> object:
    """Run the extract, load, lookup and report steps, resuming an interrupted run."""
    lookups_df = read_files(spark, args.paths, schemas.LOOKUPS)
    rules = opt.cohort_rules(args)
    return refresh(
        lookups_df,
        args.linkage,
        args.registry,
        args.output,
        args.run_time,
        rules,
        args.probes,
    )


@_register_command("audit-roster", _ROSTER, opt.REGISTRY, opt.OUTPUT)
def _audit_roster(spark: SparkSession, args: Namespace) -> object:
    """Report the alert status of each person in a roster spreadsheet."""
    return audit_roster_file(spark, args.roster, args.registry, args.output)


@_register_command("audit-requests", opt.PATHS, opt.OUTPUT, *opt.POLICY)
def _audit_requests(spark: SparkSession, args: Namespace) -> object:
    """Check captured requests against the access policy."""
    requests_df = read_files(spark, args.paths, schemas.REQUESTS)
    return requests.audit_requests(requests_df, opt.access_policy(args), args.output)


@_register_command("serve-requests", opt.PATHS, opt.REGISTRY, opt.OUTPUT, *opt.POLICY)
def _serve_requests(spark: SparkSession, args: Namespace) -> object:
    """Compute the response to each captured request."""
    requests_df = read_files(spark, args.paths, schemas.REQUESTS)
    return requests.serve_requests(
        requests_df, args.registry, opt.access_policy(args), args.output
    )


@_register_command(
    "ingest-logs", option("folders", nargs="+", help="folders of text logs"), opt.OUTPUT
)
def _ingest_logs(spark: SparkSession, args: Namespace) -> object:
    """Parse service logs into request, error and conflict tables."""
    return ingest_logs(spark, args.folders, args.output)


@_register_command("publish-index", opt.REGISTRY, opt.OUTPUT)
def _publish_index(spark: SparkSession, args: Namespace) -> object:
    """Publish the index that maps each identifier to its owner and best alert."""
    return lookups.publish_alert_index(spark, args.registry, args.output)


@_register_command("publish-screen", opt.REGISTRY, opt.OUTPUT)
def _publish_screen(spark: SparkSession, args: Namespace) -> object:
    """Publish a Bloom filter of the identifiers with an alert."""
    return lookups.publish_alert_screen(spark, args.registry, args.output)


@_register_command("erase", _ROSTER, opt.REGISTRY)
def _erase(spark: SparkSession, args: Namespace) -> object:
    """Erase the people listed in a roster spreadsheet from the registry."""
    return maintenance.erase_people(
        get_roster_people(read_roster(spark, args.roster)), args.registry
    )


@_register_command(
    "reassign", opt.PATHS, opt.LINKAGE, opt.REGISTRY, opt.OUTPUT, opt.RUN_TIME
)
def _reassign(spark: SparkSession, args: Namespace) -> object:
    """Reassign misattributed identifiers and count the affected lookups in the given files."""
    linkage = read_linkage(spark, args.linkage)
    lookups_df = read_files(spark, args.paths, schemas.LOOKUPS)
    reassignments_df = corrections.reassign_identifiers(
        linkage, lookups_df, args.registry, args.run_time
    )
    return publish(spark, args.output, {"moves": reassignments_df})


@_register_command("correct-events", opt.PATHS, opt.REGISTRY, opt.OUTPUT, opt.TIME_ZONE)
def _correct_events(spark: SparkSession, args: Namespace) -> object:
    """Update each event's date and flag from its latest delivery in the given loaded files."""
    delivery = Delivery.from_paths(spark, args.paths, args.time_zone)
    effects_df = corrections.apply_corrections(delivery, args.registry)
    return publish(spark, args.output, {"effects": effects_df})


@_register_command(
    "retract",
    opt.PATHS,
    option(
        "--load-order", type=int, required=True, help="the file's number in list-files"
    ),
    opt.REGISTRY,
    opt.OUTPUT,
    opt.RUN_TIME,
    opt.TIME_ZONE,
)
def _retract(spark: SparkSession, args: Namespace) -> object:
    """Roll back one of the given loaded result files from the registry."""
    delivery = Delivery.from_paths(spark, args.paths, args.time_zone)
    effects_df = corrections.retract_file(
        delivery, args.load_order - 1, args.registry, args.run_time
    )
    return publish(spark, args.output, {"effects": effects_df})


@_register_command("compact", opt.REGISTRY)
def _compact(spark: SparkSession, args: Namespace) -> object:
    """Deduplicate events and compact tables that have many small parts."""
    maintenance.compact_events(spark, args.registry)
    return maintenance.compact_registry(spark, args.registry)


@_register_command(
    "list-unused",
    option("folder", help="any folder that jobs publish to"),
    option("--keep", type=int, default=1, help="how many versions must stay readable"),
)
def _list_unused(spark: SparkSession, args: Namespace) -> object:
    """List data directories that no retained version references, for a retention job to delete."""
    return list_unreferenced_data_dirs(spark, args.folder, args.keep)


@_register_command("upgrade-events", opt.PATHS, opt.OUTPUT)
def _upgrade_events(spark: SparkSession, args: Namespace) -> object:
    """Migrate event files from legacy schemas to the current schema."""
    return maintenance.upgrade_events(spark, args.paths, args.output)


@_register_command("upgrade-counters", opt.PATHS, opt.OUTPUT)
def _upgrade_counters(spark: SparkSession, args: Namespace) -> object:
    """Migrate counter files from legacy schemas to the current schema."""
    return maintenance.upgrade_counters(spark, args.paths, args.output)


@_register_command("consolidate", opt.PATHS, opt.REGISTRY, opt.OUTPUT)
def _consolidate(spark: SparkSession, args: Namespace) -> object:
    """Write a trial registry that merges people linked by shared identifiers in result files."""
    staged_df = Delivery.from_paths(spark, args.paths).staged()
    return maintenance.consolidate_people(staged_df, args.registry, args.output)


@_register_command("train-risk", opt.LINKAGE, opt.OUTPUT, _CUTOFF, *opt.COHORT)
def _train_risk(spark: SparkSession, args: Namespace) -> object:
    """Train and save a model that predicts official notifications after a cutoff date."""
    linkage = read_linkage(spark, args.linkage)
    return train_risk_model(linkage, args.cutoff, args.output, opt.cohort_rules(args))


@_register_command(
    "score-risk",
    option("model", help="output folder of train-risk"),
    opt.LINKAGE,
    opt.OUTPUT,
    _CUTOFF,
    *opt.COHORT,
)
def _score_risk(spark: SparkSession, args: Namespace) -> object:
    """Use a saved model to score everyone seen before a cutoff date, such as today."""
    linkage = read_linkage(spark, args.linkage)
    features_df = build_person_features(linkage, args.cutoff, opt.cohort_rules(args))
    scores_df = score_people(features_df, open_version(spark, args.model)).drop(
        "held_out", "label"
    )
    return publish(spark, args.output, {RISK_SCORES: scores_df})


@_register_command("forecast", opt.LINKAGE, opt.OUTPUT, _CUTOFF, *opt.COHORT)
def _forecast(spark: SparkSession, args: Namespace) -> object:
    """Forecast weekly detections per facility, starting at a cutoff date."""
    linkage = read_linkage(spark, args.linkage)
    return forecast_detections(
        linkage, args.cutoff, args.output, opt.cohort_rules(args)
    )


@_register_command("match-roster", _ROSTER, opt.LINKAGE, opt.OUTPUT)
def _match_roster(spark: SparkSession, args: Namespace) -> object:
    """Match roster entries to linked people by name and birth date."""
    people_df = read_table(spark, args.linkage, schemas.PEOPLE)
    return match_roster(read_roster(spark, args.roster), people_df, args.output)


@_register_command(
    "stream-load", opt.INBOX, opt.REGISTRY, opt.TIME_ZONE, opt.TRIGGER_INTERVAL
)
def _stream_load(spark: SparkSession, args: Namespace) -> object:
    """Load result files as they arrive in file_seq=N partition folders."""
    return load_arriving_results(
        spark, args.inbox, args.registry, args.time_zone, args.every
    )


@_register_command("stream-lookups", *_LOOKUP_STREAM)
def _stream_lookups(spark: SparkSession, args: Namespace) -> object:
    """Answer lookups as they arrive."""
    return lookup_streams.answer_arriving_lookups(
        spark, args.inbox, args.registry, args.output, args.every, args.index
    )


@_register_command(
    "stream-closed-days",
    opt.OUTPUT,
    option("--lateness", default="24 hours"),
    opt.TRIGGER_INTERVAL,
)
def _stream_closed_days(spark: SparkSession, args: Namespace) -> object:
    """Consume the output of stream-lookups and publish each day's final totals once."""
    return lookup_streams.publish_closed_days(
        spark, args.output, args.lateness, args.every
    )


@_register_command("stream-counters", *_LOOKUP_STREAM, opt.TIME_ZONE)
def _stream_counters(spark: SparkSession, args: Namespace) -> object:
    """Update the daily counters as lookups arrive."""
    return lookup_streams.count_arriving_lookups(
        spark,
        args.inbox,
        args.registry,
        args.output,
        args.time_zone,
        args.every,
        args.index,
    )


@_register_command("stream-sessions", *_LOOKUP_STREAM)
def _stream_sessions(spark: SparkSession, args: Namespace) -> object:
    """Group lookups into sessions as they arrive."""
    return lookup_streams.track_sessions(
        spark, args.inbox, args.registry, args.output, args.every, args.index
    )


@_register_command("stream-best-alerts", opt.INBOX, opt.OUTPUT, opt.TRIGGER_INTERVAL)
def _stream_best_alerts(spark: SparkSession, args: Namespace) -> object:
    """Update each person's best alert as events arrive."""
    return registry_streams.track_best_alerts(
        spark, args.inbox, args.output, args.every
    )


@_register_command(
    "stream-missed-alerts",
    *_LOOKUP_STREAM,
    option("--event-inbox", required=True, help="folder to watch for events"),
)
def _stream_missed_alerts(spark: SparkSession, args: Namespace) -> object:
    """Track lookups made shortly before their alert was loaded."""
    return registry_streams.track_missed_alerts(
        spark,
        args.inbox,
        args.event_inbox,
        args.registry,
        args.output,
        args.every,
        args.index,
    )


@_register_command(
    "stream-auth-failures",
    opt.INBOX,
    opt.OUTPUT,
    opt.LATENESS,
    opt.TRIGGER_INTERVAL,
    *opt.POLICY,
)
def _stream_auth_failures(spark: SparkSession, args: Namespace) -> object:
    """Count rejected requests per API key as they arrive."""
    return request_streams.track_auth_failures(
        spark,
        args.inbox,
        opt.access_policy(args),
        args.output,
        args.lateness,
        args.every,
    )


@_register_command("stream-scans", *_LOOKUP_STREAM, opt.LATENESS, *opt.POLICY)
def _stream_scans(spark: SparkSession, args: Namespace) -> object:
    """Detect clients that look up many unknown identifiers."""
    policy = opt.access_policy(args)
    return request_streams.track_identifier_scans(
        spark,
        args.inbox,
        args.registry,
        policy,
        args.output,
        args.lateness,
        args.every,
        args.index,
    )


@_register_command(
    "query",
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    ),
    option("--data", required=True, help="folder with the tables that the query reads"),
    option(
        "--output", help="folder to write the result to; default: show its first rows"
    ),
    option(
        "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    ),
    *opt.COHORT,
    *opt.POLICY,
)
def _query(spark: SparkSession, args: Namespace) -> object:
    """Run a report, audit or model by name, without modifying its data folder."""
    query = discover_queries()[args.name]
    result = query(spark, args.data, **opt.build_query_arguments(query, args))
    return publish(spark, args.output, {args.name: result}) if args.output else result
