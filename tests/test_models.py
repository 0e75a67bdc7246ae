"""Evaluate models on held-out rows and check for data leakage. All personal data is synthetic."""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import when

from carebeacon import schemas
from carebeacon.functions.numbers import parse_unsigned_int
from carebeacon.models.facility_forecast import FORECASTS, forecast_detections
from carebeacon.models.method_accuracy import (
    fit_latent_classes,
    estimate_method_accuracy,
)
from carebeacon.models.notification_risk import (
    RISK_SCORES,
    build_person_features,
    train_risk_model,
)
from carebeacon.models.roster_matching import ROSTER_MATCHES, match_roster
from carebeacon.plans.catalog import build_duckdb_sql
from carebeacon.plans.demo import FIRST_FORECAST_WEEK, RISK_CUTOFF
from carebeacon.plans.epidemiology import queries
from carebeacon.plans.roster.queries import link_roster_people
from carebeacon.sources.tables import read_linkage, read_tables
from carebeacon.vocabulary import (
    CLASSIFIER_METHOD,
    NOTIFICATION_METHOD,
    SEMANTIC_METHOD,
)
from tests.comparison import assert_matches_sql
from tests.rows import table, values


def before(linkage, cutoff):
    return linkage._replace(
        records=linkage.records.where(f"to_date(dt_registro) < DATE '{cutoff}'")
    )


def compute_roc_auc(scores, labels) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_risk_scores_beat_baselines_on_held_out_set(spark, large_sample_dir, tmp_path):
    result = train_risk_model(
        read_linkage(spark, large_sample_dir), RISK_CUTOFF, str(tmp_path)
    )
    scores_pdf = result.read(RISK_SCORES).toArrow().to_pandas()
    held_out = scores_pdf[scores_pdf.held_out]
    base_rate = scores_pdf[~scores_pdf.held_out].label.mean()
    metrics = {
        "people": len(held_out),
        "squared_error": ((held_out.score - held_out.label) ** 2).mean(),
        "squared_error_of_base_rate": ((base_rate - held_out.label) ** 2).mean(),
        "auc": compute_roc_auc(held_out.score, held_out.label),
        "auc_of_event_count": compute_roc_auc(held_out.earlier_events, held_out.label),
    }
    assert result.notes["quality"] == pytest.approx(metrics, abs=1e-4)
    assert metrics["auc"] >= metrics["auc_of_event_count"] - 0.02
    assert metrics["squared_error"] < metrics["squared_error_of_base_rate"]


def test_risk_features_ignore_records_after_cutoff(spark, awkward_dir):
    linkage = read_linkage(spark, awkward_dir)
    full_df = build_person_features(linkage, RISK_CUTOFF)
    pre_cutoff_df = build_person_features(before(linkage, RISK_CUTOFF), RISK_CUTOFF)
    assert values(full_df, "id_pessoa", "inputs") == values(
        pre_cutoff_df, "id_pessoa", "inputs"
    )


def test_risk_model_scores_everyone_seen_before_cutoff(spark, awkward_dir):
    scores_df = queries.notification_risk_model(spark, awkward_dir)
    sql = build_duckdb_sql("notification_labels")
    assert_matches_sql(scores_df.drop("score"), sql, awkward_dir)
    assert all(0 <= score <= 1 for score in values(scores_df, "score"))


def test_forecasts_beat_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    linkage = read_linkage(spark, sample_dir)
    full_result, pre_cutoff_result = (
        forecast_detections(tables, FIRST_FORECAST_WEEK, str(tmp_path))
        for tables in (linkage, before(linkage, FIRST_FORECAST_WEEK))
    )
    forecasts_pdf = full_result.read(FORECASTS).toArrow().to_pandas()
    errors = {
        "forecast_error": (forecasts_pdf.forecast - forecasts_pdf.actual).abs().mean(),
        "baseline_error": (forecasts_pdf.baseline - forecasts_pdf.actual).abs().mean(),
    }
    assert full_result.notes["quality"] == pytest.approx(errors)
    assert errors["forecast_error"] < errors["baseline_error"]
    assert forecasts_pdf.expected.sum() == pytest.approx(
        forecasts_pdf.actual.sum(), rel=0.25
    )
    assert values(pre_cutoff_result.read(FORECASTS), "expected") == pytest.approx(
        sorted(forecasts_pdf.expected)
    )


def test_forecasts_eight_weeks_for_each_facility_with_history(spark, awkward_dir):
    forecasts_df = queries.forecast_facility_detections(spark, awkward_dir)
    sql = build_duckdb_sql("weekly_facility_counts")
    assert_matches_sql(forecasts_df.drop("forecast"), sql, awkward_dir)
    assert all(
        0 <= forecast < math.inf for forecast in values(forecasts_df, "forecast")
    )


def test_roster_matching_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    roster_df, people_df = read_tables(
        spark, sample_dir, schemas.ROSTER, schemas.PEOPLE
    )
    result = match_roster(roster_df, people_df, str(tmp_path))
    held_out = values(
        result.read(ROSTER_MATCHES).where("held_out"), "label", "predicted"
    )
    accuracy = sum(label == predicted for label, predicted in held_out) / len(held_out)
    false_match_rate = sum(
        predicted not in (label, None) for label, predicted in held_out
    ) / len(held_out)
    assert len(held_out) >= 100 and accuracy >= 0.9 and false_match_rate <= 0.03
    assert list(result.notes["quality"].values()) == pytest.approx(
        [len(held_out), accuracy, false_match_rate]
    )

    corrupted_label = when(
        parse_unsigned_int("id_pessoa") % 5 == 0, str(held_out[0][0])
    )
    corrupted_df = roster_df.withColumn(
        "id_pessoa", corrupted_label.otherwise(roster_df["id_pessoa"])
    )
    rerun_df = match_roster(corrupted_df, people_df, str(tmp_path)).read(ROSTER_MATCHES)
    columns = ("nome", "mae", "nascimento", "predicted")
    assert values(rerun_df, *columns) == values(result.read(ROSTER_MATCHES), *columns)


def test_roster_spelling_variants_get_same_prediction(spark, sample_dir, tmp_path):
    roster_df, people_df = read_tables(
        spark, sample_dir, schemas.ROSTER, schemas.PEOPLE
    )

    def make_variant(text: str) -> str:
        return f" {text.replace(' ', '  ').replace('a', 'á').replace('ç', 'c').upper()}"

    originals = values(roster_df.fillna(""), "nome", "mae", "nascimento")
    variants = [
        (make_variant(name), make_variant(mother_name), birth_date)
        for name, mother_name, birth_date in originals
    ]
    combined_df = roster_df.unionByName(
        spark.createDataFrame(variants, ["nome", "mae", "nascimento"]), True
    )
    matches_df = match_roster(combined_df, people_df, str(tmp_path)).read(
        ROSTER_MATCHES
    )
    predictions = {row[:3]: row[-2:] for row in values(matches_df)}
    assert [predictions[row] for row in variants] == [
        predictions[row] for row in originals
    ]


def test_matches_person_when_all_blocking_keys_are_shared(spark, tmp_path):
    mother_names = [
        f"{''.join(letters)}ina Rocha" for letters in product("abcdefgh", repeat=3)
    ]
    people = [
        {"id_pessoa": person_id, "nome": "Maria Silva", "nome_mae": mother_name}
        | {"dt_nascimento": date(1980, 1, 1) + timedelta(days=person_id)}
        for person_id, mother_name in enumerate(
            ["Carmelita Albuquerque", *mother_names]
        )
    ]
    roster_rows = [
        {"nome": "Maria Silva", "mae": "Karmelita Alhbuquerque", "nascimento": ""}
    ]
    tables = table(spark, schemas.ROSTER, roster_rows), table(
        spark, schemas.PEOPLE, people
    )
    matches_df = match_roster(*tables, str(tmp_path), threshold=0).read(ROSTER_MATCHES)
    assert values(matches_df, "predicted") == [0]


def get_total_shuffle_bytes(spark) -> int:
    """Return the cumulative shuffle write bytes for the session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_duplicate_names_do_not_inflate_shuffle_size(spark, tmp_path):
    given_names = ("Ana", "Bia", "Clara", "Dora")
    surnames = ("Lima", "Melo", "Nunes", "Prado", "Rocha")
    people = [
        {
            "id_pessoa": person_id,
            "nome": " ".join(tokens[:3]),
            "nome_mae": " ".join(tokens[3:]),
        }
        | {"dt_nascimento": date(1980, 1, 1 + person_id % 3)}
        for person_id, tokens in enumerate(
            product(given_names, surnames, surnames, given_names, surnames)
        )
    ]
    roster_rows = [
        {"nome": person["nome"], "mae": person["nome_mae"]}
        | {
            "nascimento": str(person["dt_nascimento"]),
            "id_pessoa": str(person["id_pessoa"]),
        }
        for person in people
    ]
    tables = table(spark, schemas.ROSTER, roster_rows), table(
        spark, schemas.PEOPLE, people
    )
    initial_bytes = get_total_shuffle_bytes(spark)
    matches_df = match_roster(*tables, str(tmp_path), threshold=0).read(ROSTER_MATCHES)
    assert (
        0
        < get_total_shuffle_bytes(spark) - initial_bytes
        < 1500 * (len(people) + len(roster_rows))
    )
    assert matches_df.where("predicted = label").count() == len(roster_rows)


def test_returns_one_row_per_distinct_roster_identity(spark, awkward_dir):
    matches_df = link_roster_people(spark, awkward_dir)
    sql = build_duckdb_sql("roster_labels")
    assert_matches_sql(matches_df.drop("predicted", "score"), sql, awkward_dir)
    assert matches_df.where("isnull(predicted) <> isnull(score)").isEmpty()
    assert matches_df.where("score NOT BETWEEN 0 AND 1").isEmpty()


def test_latent_class_model_recovers_known_rates():
    sensitivity = np.array([0.3, 0.6, 0.8])
    false_positive_rate = np.array([0.01, 0.05, 0.2])
    patterns = np.array(list(product((0, 1), repeat=3)), dtype=float)
    pattern_probs = sum(
        weight * np.where(patterns == 1, rates, 1 - rates).prod(axis=1)
        for weight, rates in ((0.1, sensitivity), (0.9, false_positive_rate))
    )
    model = fit_latent_classes(patterns, 1e9 * pattern_probs)
    assert model.prevalence == pytest.approx(0.1, abs=1e-4)
    assert model.sensitivity == pytest.approx(sensitivity, abs=1e-4)
    assert model.false_alarm_rate == pytest.approx(false_positive_rate, abs=1e-4)


def test_method_accuracy_flags_incorrect_priority_order(spark):
    detections_df = spark.range(300_000, numPartitions=4).selectExpr(
        "rand(10) < if(id % 5 = 0, 0.4, 0.002) AS notified",
        "rand(20) < if(id % 5 = 0, 0.6, 0.2) AS semantic",
        "rand(30) < if(id % 5 = 0, 0.8, 0.05) AS classifier",
    )
    rows = estimate_method_accuracy(detections_df).orderBy("precision_rank").collect()
    assert [row.metodo_identificacao for row in rows] == [
        NOTIFICATION_METHOD,
        CLASSIFIER_METHOD,
        SEMANTIC_METHOD,
    ]
    assert [row.sensitivity for row in rows] == pytest.approx([0.4, 0.8, 0.6], abs=0.02)
    assert [row.priority_confirmed for row in rows] == [True, False, False]


def test_method_accuracy_counts_detected_people_per_method(spark, awkward_dir):
    accuracy_df = queries.method_accuracy_model(spark, awkward_dir)
    sql = build_duckdb_sql("people_found_per_method")
    assert_matches_sql(
        accuracy_df.select("metodo_identificacao", "people_found"), sql, awkward_dir
    )
