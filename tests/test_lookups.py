"""Hand-computed test cases for lookups, counters and usage reports. All CPFs are synthetic."""

from datetime import date

import pytest
from carebeacon.operators import usage_reports
from carebeacon.schemas import COUNTERS, LOOKUPS
from carebeacon.sources.tables import read_table
from carebeacon.vocabulary import NO_METHOD, NOTIFICATION_METHOD, SEMANTIC_METHOD
from tests.rows import (
    parse_utc,
    event,
    identifier,
    lookup,
    table,
    values,
    write_registry,
)

CASES = [
    (["1-1"], "related", True),
    (["11", "12", "99"], "related", True),
    (["11"] * 10, "related", True),
    (["22"], "no_event", False),
    (["99"], "unknown", False),
    (["abc"], "unknown", False),
    (["11", "22"], "conflict", None),
    ([], "invalid", None),
    (["11"] * 11, "invalid", None),
    (["11", None], "invalid", None),
]


@pytest.fixture
def registry(spark, tmp_path) -> str:
    identifiers = [
        identifier(1, "11"),
        identifier(1, "12"),
        identifier(1, ""),
        identifier(2, "22"),
    ]
    events = [
        event(1, SEMANTIC_METHOD, "2026-06-01", "1"),
        event(1, NOTIFICATION_METHOD, "2020-01-01", "10"),
        event(1, NOTIFICATION_METHOD, "2020-01-01", "9"),
        event(1, NOTIFICATION_METHOD, "2026-01-01", "2", gera_alerta=False),
        event(2, NO_METHOD),
        event(2, NOTIFICATION_METHOD, tipo_evento="outro"),
    ]
    return write_registry(tmp_path / "registry", identifiers, events)


@pytest.fixture
def lookups(spark):
    return table(
        spark,
        LOOKUPS,
        [lookup(lookup_id, *case[0]) for lookup_id, case in enumerate(CASES)],
    )


def test_usage_reports_are_sorted(spark, sample_dir):
    counters_df = usage_reports.filter_report_scope(
        read_table(spark, sample_dir, COUNTERS)
    )
    call_counts = [
        row.chamadas for row in usage_reports.method_distribution(counters_df).collect()
    ]
    months = [row.mes for row in usage_reports.monthly_trend(counters_df).collect()]
    assert len(call_counts) > 1 and call_counts == sorted(call_counts, reverse=True)
    assert len(months) > 1 and months == sorted(months)


def test_summary_of_empty_input_has_zero_active_days(spark):
    summary_df = usage_reports.positivity_summary(table(spark, COUNTERS, []))
    assert values(summary_df) == [(None, None, None, None, None, 0)]
