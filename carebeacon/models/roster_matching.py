"""Fuzzy-match manually entered names and birth dates to linked people.

Candidates are generated with blocking keys: combinations of name parts, mother's name and birth
date, each tolerant of a different typo. A key that identifies one person yields that person as a
candidate. When several people share a key, a multi-pass sorted neighbourhood search orders them by
their other fields and selects those adjacent to the roster row. No key has to be dropped, and a
common name or default birth date never causes a pairwise join within a block. A logistic
regression trained on previously matched rows then scores the candidates on the full field values.
"""

from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    day,
    explode,
    expr,
    isnotnull,
    lit,
    month,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split_part,
    struct,
    substring_index,
    when,
    xxhash64,
    year,
)

from carebeacon.functions.dates import parse_manual_date
from carebeacon.functions.numbers import parse_unsigned_int
from carebeacon.functions.text import normalize_name
from carebeacon.models import glm
from carebeacon.operators.joins import join_many_to_one
from carebeacon.operators.neighbours import find_sorted_neighbours
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.versions import Replace, Version, open_version

ROSTER_MATCHES = "roster_matches"

# People whose id is divisible by this value are held out of training for evaluation.
_HOLDOUT_MODULUS = 5

_IDENTITY_COLUMNS = ("nome", "mae", "nascimento")

# Name particles that are entered inconsistently, and placeholders used for unknown names.
_NAME_PARTICLES = "d|da|das|de|do|dos|e"
_UNKNOWN_NAME_PATTERN = "ignorad[ao]|desconhecid[ao]|nao (informad|identificad)[ao]"

# Each family maps a base blocking key to the profile components that each extend it into a narrower
# key. Rows are shuffled only once per family. `whole` hashes all three fields, even if null.
_BLOCKING_KEY_FAMILIES = {
    ("name",): (
        "whole",
        "mother",
        "born",
        "year",
        "birthday",
        "mother_given",
        "mother_last",
    ),
    ("mother",): ("whole", "born", "given", "last"),
    ("given", "born"): ("second", "last", "mother_given"),
    ("last", "born"): ("second", "mother_last"),
    ("given", "last"): ("mother_given",),
    ("given", "second", "third"): (),
}

# Sort orders within a block. Each field leads once as is and once reversed, so a roster row with a
# single typo is still adjacent to its true match in another order.
_SORT_ORDERS = (
    ("name", "mother", "born"),
    ("mother", "born", "name"),
    ("born", "name", "mother"),
)

# Similarity of name, mother's name, given name and birth date: 1 for full agreement, -1 for none,
# and 0 if unknown.
_SIMILARITY_EXPRS = (
    *(
        f"""2 * size(array_intersect(typed.{grams}, known.{grams}))
            / nullif(least(size(typed.{grams}), size(known.{grams})), 0) - 1"""
        for grams in ("name_grams", "mother_grams")
    ),
    """1 - 2 * levenshtein(typed.given, known.given)
       / greatest(length(typed.given), length(known.given))""",
    """CASE WHEN typed.born = known.born THEN 1
            WHEN date_format(typed.born, 'yyyyddMM') = date_format(known.born, 'yyyyMMdd')
              OR abs(datediff(typed.born, known.born)) = 1
              OR levenshtein(string(typed.born), string(known.born)) = 1 THEN 0.5
            WHEN typed.born <> known.born THEN -1 END""",
)


@scratch_scope()
def match_roster(
    roster: DataFrame, people: DataFrame, output: str, threshold: float = 0.5
) -> Version:
    """Publish the `predicted` person and `score` for each distinct identity in a roster.

    Both are null if no candidate reaches `threshold`. The `quality` metadata reports the fractions
    of holdout rows matched to the correct person and to an incorrect one.
    """
    identities_df = materialize(_get_roster_identities(roster, people))
    reference_df = materialize(
        people.select(
            "id_pessoa", _normalize_identity("nome", "nome_mae", col("dt_nascimento"))
        )
    )
    pairs_df = materialize(_generate_candidate_pairs(identities_df, reference_df))
    labeled_df = pairs_df.filter("target IS NOT NULL")
    training_df = labeled_df.filter("NOT may_repeat").union(
        labeled_df.filter("may_repeat").distinct()
    )
    prior = [
        ([similarity] * len(_SIMILARITY_EXPRS), float(similarity > 0))
        for similarity in (-1.0, 0.0, 1.0)
    ]
    best_matches_df = (
        glm.predict(glm.fit(training_df, "binomial", prior), pairs_df, "score")
        .filter(col("score") >= threshold)
        .groupBy("identity")
        .agg(expr("min(struct(-score, id_pessoa AS predicted, score)) AS best"))
    )
    matches_df = identities_df.join(best_matches_df, "identity", "left").select(
        *_IDENTITY_COLUMNS, "label", "held_out", "best.predicted", "best.score"
    )
    draft = open_version(roster.sparkSession, output).draft()
    draft.write({ROSTER_MATCHES: Replace(matches_df)})
    holdout_df = draft.written(ROSTER_MATCHES).filter("held_out")
    metrics_df = holdout_df.selectExpr(
        "count(*) AS rows",
        "avg(int(predicted <=> label)) AS right_person",
        "avg(int((predicted <> label) IS TRUE)) AS wrong_person",
    )
    return draft.publish(quality=metrics_df.first().asDict())


def _get_roster_identities(roster: DataFrame, people: DataFrame) -> DataFrame:
    """Deduplicate roster identities and label each with the lowest known person id matched to it."""
    parsed_df = roster.select(
        *_IDENTITY_COLUMNS, parse_unsigned_int("id_pessoa").alias("id_pessoa")
    ).fillna("")
    labels_df = people.selectExpr("id_pessoa", "id_pessoa AS label")
    identities_df = (
        join_many_to_one(parsed_df.distinct(), labels_df, "id_pessoa", "left")
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(expr("min(label) AS label"))
        .selectExpr(
            "*",
            f"label % {_HOLDOUT_MODULUS} <=> 0 AS held_out",
            f"unhex(md5(to_json(array({', '.join(_IDENTITY_COLUMNS)})))) AS identity",
        )
    )
    return identities_df.select(
        "*", _normalize_identity("nome", "mae", parse_manual_date("nascimento"))
    )


def _normalize_identity(name_col: str, mother_col: str, birth_date: Column) -> Column:
    """Build a `profile` struct of the identity fields, normalizing case, accents and whitespace."""

    def clean_name(column: str) -> Column:
        cleaned = regexp_replace(
            normalize_name(column),
            rf"^({_UNKNOWN_NAME_PATTERN})$| ({_NAME_PARTICLES})(?= )",
            "",
        )
        return nullif(cleaned, lit(""))

    fields = (
        clean_name(name_col).alias("name"),
        clean_name(mother_col).alias("mother"),
        birth_date.alias("born"),
    )
    return struct(*fields).alias("profile")


def _key_components(profile: Column) -> dict[str, Column]:
    """Return the components of the blocking keys and sort keys. Missing components are null."""
    name = profile["name"]
    mother = profile["mother"]
    birth_date = profile["born"]

    def token_at(text: Column, position: int) -> Column:
        return nullif(split_part(text, lit(" "), lit(position)), lit(""))

    return {
        "name": replace(name, lit(" ")),
        "given": substring_index(name, " ", 1),
        "second": token_at(name, 2),
        "third": token_at(name, 3),
        "last": substring_index(name, " ", -1),
        "mother": replace(mother, lit(" ")),
        "mother_given": substring_index(mother, " ", 1),
        "mother_last": substring_index(mother, " ", -1),
        "born": birth_date,
        "year": year(birth_date),
        "birthday": 100 * month(birth_date) + day(birth_date),
        "whole": xxhash64(name, lit("/"), mother, lit("/"), birth_date),
    }


def _blocking_keys(components: dict[str, Column]) -> Column:
    """Return each family's base blocking key. A key is null if any of its components is null."""

    def hash_key(family_id: int, names: tuple[str, ...]) -> Column:
        key_cols = [components[name] for name in names]
        return when(
            reduce(and_, map(isnotnull, key_cols)), xxhash64(lit(family_id), *key_cols)
        )

    return array(*starmap(hash_key, enumerate(_BLOCKING_KEY_FAMILIES)))


def _family_keys(components: dict[str, Column]) -> Column:
    """Return a row's `block` key and its `family`'s narrower keys, null where they do not apply."""
    keys = [col("block")]
    for component_id, (name, component) in enumerate(components.items()):
        if family_ids := [
            i
            for i, extensions in enumerate(_BLOCKING_KEY_FAMILIES.values())
            if name in extensions
        ]:
            is_applicable = col("family").isin(family_ids) & component.isNotNull()
            keys.append(
                when(is_applicable, xxhash64("block", lit(component_id), component))
            )
    return array(*keys)


def _generate_candidate_pairs(
    identities_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Generate candidate (identity, person) pairs with their similarity features.

    A pair is emitted once per key family that finds it, so `may_repeat` is true only when both
    sides share more than one base key. `target` is null when there is no training label.
    """
    features_expr = ", ".join(
        f"coalesce(double({similarity}), 0D)" for similarity in _SIMILARITY_EXPRS
    )
    shared_key_count_expr = " + ".join(
        f"if({' AND '.join(f'typed.{component} = known.{component}' for component in key)}, 1, 0)"
        for key in _BLOCKING_KEY_FAMILIES
    )
    return (
        _find_neighbours(identities_df, reference_df)
        .select(
            "probe.identity",
            "probe.label",
            _comparison_struct("probe", "typed"),
            "neighbours",
        )
        .select("identity", "label", "typed", explode("neighbours").alias("person"))
        .select(
            "identity",
            "label",
            "typed",
            "person.id_pessoa",
            _comparison_struct("person", "known"),
        )
        .selectExpr(
            "identity",
            "id_pessoa",
            "id_pessoa = label AS target",
            f"{shared_key_count_expr} > 1 AS may_repeat",
            f"array({features_expr}) AS inputs",
        )
    )


def _find_neighbours(identities_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """For each identity and key family, find the adjacent people under every key and sort order."""
    blocked_df = (
        identities_df.selectExpr(
            "identity", "if(held_out, NULL, label) AS label", "profile"
        )
        .unionByName(reference_df, allowMissingColumns=True)
        .select(
            "*",
            posexplode(_blocking_keys(_key_components(col("profile")))).alias(
                "family", "block"
            ),
        )
        .filter("block IS NOT NULL")
        .select("block", "family", "identity", "label", "id_pessoa", "profile.*")
    )
    components = _key_components(struct("name", "mother", "born"))
    string_cols = {
        field: coalesce(components[field].cast("string"), lit(""))
        for field in _SORT_ORDERS[0]
    }
    sort_keys = [
        concat_ws(" ", *(transform(string_cols[field]) for field in fields))
        for fields in _SORT_ORDERS
        for transform in (lambda text: text, reverse)
    ]
    # People identical in all three fields are indistinguishable, so the lowest id represents them.
    return find_sorted_neighbours(
        blocked_df, "identity", "id_pessoa", _family_keys(components), sort_keys
    )


def _comparison_struct(profile_col: str, alias: str) -> Column:
    components = _key_components(col(profile_col))

    def extract_trigrams(field: str) -> Column:
        trigrams = regexp_extract_all(
            coalesce(components[field], lit("")), lit("(?=(...))")
        )
        return array_distinct(trigrams).alias(f"{field}_grams")

    key_cols = [
        components[name].alias(name)
        for name in sorted(set().union(*_BLOCKING_KEY_FAMILIES))
    ]
    return struct(
        *key_cols, extract_trigrams("name"), extract_trigrams("mother")
    ).alias(alias)
