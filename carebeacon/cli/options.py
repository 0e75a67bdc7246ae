"""Shared command-line options and helpers that build configuration objects from them.

Credentials are read from the environment, because arguments show up in process lists and logs.
"""

import inspect
import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from carebeacon.jobs.load_plan import LoadOptions, OnFailure
from carebeacon.operators.access import AccessPolicy
from carebeacon.operators.cohort import DEFAULT_RULES, CohortRules
from carebeacon.operators.extract import Probe
from carebeacon.sources.database import Database

Option = Callable[[ArgumentParser], object]

_PARSERS = {date: date.fromisoformat, int: int}


def option(*names: str, **kwargs: Any) -> Option:
    """Return a deferred `add_argument` call that can be applied to any command's parser."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def instant(text: str) -> datetime:
    """Parse an ISO date or datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def probe_file(path: str) -> list[Probe]:
    """Read probes from a local JSON file containing a list of `Probe` objects."""
    return [
        Probe(**fields) for fields in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


PATHS = option("paths", nargs="+", help="Parquet files or folders, in order")
LINKAGE = option("--linkage", required=True, help="folder with the linkage tables")
REGISTRY = option("--registry", required=True, help="folder with the registry tables")
OUTPUT = option("--output", required=True, help="folder that receives a new version")
INBOX = option("--inbox", required=True, help="folder to watch for Parquet files")
TRIGGER_INTERVAL = option(
    "--every", help='keep running at this interval, e.g. "1 minute"'
)
INDEX = option("--index", help="folder of a lookup index that several streams share")
BATCH = option(
    "--batch", required=True, help="name under which these responses count only once"
)
LATENESS = option("--lateness", help='ignore requests later than this, e.g. "2 days"')
TIME_ZONE = option(
    "--time-zone", default="UTC", help="zone in which instants get their day"
)
PROBES = option(
    "--probes", type=probe_file, default=(), help="JSON file of probe rows to append"
)
RUN_TIME = option(
    "--run-time", type=instant, default=datetime.now(UTC), help="default: now"
)

COHORT = (
    option("--cohort-since", type=date.fromisoformat, default=DEFAULT_RULES.since),
    option("--min-age", type=int, default=DEFAULT_RULES.min_age),
    option("--sex", default=DEFAULT_RULES.sex),
    option(
        "--facilities",
        type=int,
        nargs="+",
        default=DEFAULT_RULES.facilities,
        metavar="CNES",
    ),
)
LOAD = (
    option(
        "--strict",
        action="store_true",
        help="fail a file that claims another's identifier",
    ),
    option(
        "--on-failure", type=OnFailure, choices=list(OnFailure), default=OnFailure.STOP
    ),
    option(
        "--reload", action="store_true", help="load files again that were loaded before"
    ),
    option(
        "--skip-repeats", action="store_true", help="never add a copy of a stored event"
    ),
    TIME_ZONE,
)
POLICY = (
    option("--origins", nargs="+", default=(), help="allowed origins; default: all"),
    option(
        "--tolerance", type=int, default=300, help="allowed clock difference in seconds"
    ),
    option("--no-origin-check", action="store_true"),
    option("--no-signature-check", action="store_true"),
)
DATABASE = (
    option("--schema", help="schema of the tables in the database"),
    option("--connections", type=int, default=8, help="parallel connections per table"),
)


def cohort_rules(args: Namespace) -> CohortRules:
    """Build the cohort rules from the COHORT options."""
    return CohortRules(
        args.cohort_since, args.min_age, args.sex, tuple(args.facilities)
    )


def load_options(args: Namespace) -> LoadOptions:
    """Build the load settings from the LOAD options."""
    return LoadOptions(args.strict, args.on_failure, args.reload, args.skip_repeats)


def access_policy(args: Namespace) -> AccessPolicy:
    """Build the access policy from the POLICY options.

    The comma-separated API keys and the signing secret are read from the environment.
    """
    keys = (key.strip() for key in _require_env("CAREBEACON_API_KEYS").split(","))
    return AccessPolicy(
        api_keys=tuple(key for key in keys if key),
        secret="" if args.no_signature_check else get_signing_secret(),
        origins=tuple(args.origins),
        tolerance_seconds=args.tolerance,
        check_origin=not args.no_origin_check,
        check_signature=not args.no_signature_check,
    )


def get_signing_secret() -> str:
    """Read the request signing secret from the environment."""
    return _require_env("CAREBEACON_API_SECRET")


def build_database_config(args: Namespace) -> Database:
    """Build the JDBC config from the DATABASE options.

    The URL, user and password are read from the environment.
    """
    env_vars = {"user": "CAREBEACON_JDBC_USER", "password": "CAREBEACON_JDBC_PASSWORD"}
    properties = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(
        _require_env("CAREBEACON_JDBC_URL"), properties, args.schema, args.connections
    )


def build_query_arguments(
    query: Callable[..., object], args: Namespace
) -> dict[str, object]:
    """Build a named query's keyword arguments from the site configuration and `--set` values."""
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    providers = {
        "rules": cohort_rules,
        "policy": access_policy,
        "secret": lambda _: get_signing_secret(),
    }
    arguments = {
        name: provider(args)
        for name, provider in providers.items()
        if name in parameters
    }
    settable = sorted(parameters.keys() - providers.keys())
    for name, text in args.set:
        if name not in settable:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}; it has {settable}"
            )
        arguments[name] = _PARSERS.get(parameters[name].annotation, str)(text)
    return arguments


def _require_env(name: str) -> str:
    if not os.environ.get(name):
        raise SystemExit(f"Set the environment variable {name}")
    return os.environ[name]
