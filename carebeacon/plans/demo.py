"""Demo site settings used as defaults by the named queries. All values are fictitious."""

from datetime import UTC, date, datetime

from carebeacon.operators.access import AccessPolicy
from carebeacon.operators.extract import Probe
from carebeacon.vocabulary import (
    CLASSIFIER_METHOD,
    PRIMARY_CARE_SOURCE,
    SEMANTIC_METHOD,
)

RUN_TIME = datetime(2026, 10, 1, tzinfo=UTC)
PREVIOUS_EXTRACT_DATE = date(2026, 7, 1)
RISK_CUTOFF = date(2026, 1, 1)
FIRST_FORECAST_WEEK = date(2026, 8, 3)
LAST_STUDY_DAY = date(2026, 9, 30)
BAD_FILE_SEQ = 12

PROBES = (
    Probe(15_000_000, CLASSIFIER_METHOD, "00000000001"),
    Probe(
        15_000_001,
        SEMANTIC_METHOD,
        "00000000002",
        banco_origem_identificacao=PRIMARY_CARE_SOURCE,
        id_registro_identificacao=654321,
    ),
)

POLICY = AccessPolicy(
    api_keys=tuple(f"demo-key-{number}" for number in range(1, 9)),
    secret="demo-secret",
    origins=("https://clinica.example", "https://painel.example"),
)
NEXT_SECRET = "demo-secret-next"
