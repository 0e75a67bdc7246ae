"""Identity resolution: cluster person ids that share identifiers and are likely the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from carebeacon.functions.text import is_placeholder
from carebeacon.operators.alerts import filter_alertable_events, select_best_events
from carebeacon.operators.components import connected_components
from carebeacon.operators.joins import join_many_to_one, materialize_unless_small
from carebeacon.schemas import IDENTIFIER_KEY
from carebeacon.sources.tables import Registry
from carebeacon.vocabulary import VIOLENCE


def find_identity_clusters(staged: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return each person who shares an identifier, with their cluster's id (minimum id) and size.

    Both staged and registered identifiers are used, excluding placeholders. Each person is linked
    only to the minimum person id for the identifier, which yields the same connected components as
    linking every pair.
    """
    person_identifiers = (
        staged.select(*IDENTIFIER_KEY, "id_pessoa")
        .union(identifiers.select(*IDENTIFIER_KEY, "individuo_id"))
        .filter(~is_placeholder("valor_identificador"))
    )
    shared_identifiers = (
        person_identifiers.groupBy(*IDENTIFIER_KEY)
        .agg(expr("min(id_pessoa) AS lowest"), expr("max(id_pessoa) AS highest"))
        .filter("lowest < highest")
    )
    edges = join_many_to_one(
        person_identifiers, materialize_unless_small(shared_identifiers), IDENTIFIER_KEY
    )
    members = connected_components(edges, "id_pessoa", "lowest").toDF(
        "id_pessoa", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(expr("count(*) AS cluster_size"))
    members_with_size = join_many_to_one(members, cluster_sizes, "cluster_id")
    return members_with_size.select("id_pessoa", "cluster_id", "cluster_size")


def merge_people(registry: Registry, clusters: DataFrame) -> Registry:
    """Merge each cluster into a single registry person, keeping the earliest `created_at`."""

    def remap_person_ids(df: DataFrame, person_col: str) -> DataFrame:
        id_mapping = clusters.selectExpr(f"id_pessoa AS {person_col}", "cluster_id")
        joined = join_many_to_one(df, id_mapping, person_col, "left")
        return joined.withColumn(person_col, coalesce("cluster_id", person_col)).select(
            *df.columns
        )

    individuals = remap_person_ids(registry.individuals, "id")
    return Registry(
        individuals.groupBy("id").agg(expr("min(created_at) AS created_at")),
        remap_person_ids(registry.identifiers, "individuo_id"),
        remap_person_ids(registry.events, "individuo_id"),
    )


def summarize_clusters(
    clusters: DataFrame, before: Registry, after: Registry
) -> DataFrame:
    """Return each cluster's registry counts before the merge and its alert after the merge."""

    def count_per_member(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(expr("individuo_id AS id_pessoa")).agg(
            count("*").alias(count_col)
        )

    registered = before.individuals.selectExpr(
        "id AS id_pessoa", "created_at AS registered_at"
    )
    alerts = select_best_events(after.events, VIOLENCE).selectExpr(
        "individuo_id AS cluster_id", "metodo_identificacao", "data_identificacao"
    )
    return (
        clusters.join(registered, "id_pessoa", "left")
        .join(
            count_per_member(before.identifiers, "n_identifiers"), "id_pessoa", "left"
        )
        .join(count_per_member(before.events, "n_events"), "id_pessoa", "left")
        .join(
            count_per_member(
                filter_alertable_events(before.events, VIOLENCE), "alerts"
            ),
            "id_pessoa",
            "left",
        )
        .groupBy("cluster_id")
        .agg(
            expr("count(*) AS people"),
            expr("count(registered_at) AS registered"),
            expr("min(registered_at) AS created_at"),
            expr("coalesce(sum(n_identifiers), 0) AS identifiers"),
            expr("coalesce(sum(n_events), 0) AS events"),
            expr("count(alerts) AS alerted_members"),
        )
        .join(alerts, "cluster_id", "left")
    )
