"""Test the sorted-neighbourhood search against a brute-force implementation."""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import array, col, reverse, sort_array

from carebeacon.operators.neighbours import find_sorted_neighbours
from carebeacon.sources.tables import create_local_dataframe

SCHEMA = "block BIGINT, asked INT, stored INT, wide BIGINT, narrow BIGINT, text STRING"


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Reduce the Arrow batch size so that blocks span multiple batches within a task."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "7")
    yield
    spark.conf.set(conf_key, original_value)


def generate_random_rows() -> list[dict]:
    """Generate skewed rows, with about half in block 0 and many duplicate text values."""
    rng = random.Random(3)

    def generate_row(row_id: int) -> dict:
        block = rng.choice([0, rng.randrange(-60, 60)])
        return {
            "block": block,
            rng.choice(["asked", "stored"]): row_id,
            "wide": 100 * block,
            "narrow": rng.choice([None, 100 * block + rng.randrange(1, 9)]),
            "text": "".join(rng.choices("abç", k=rng.randrange(5))),
        }

    return [generate_row(row_id) for row_id in rng.sample(range(600), 600)]


def find_neighbours_brute_force(rows: list[dict]) -> dict[int, list[int]]:
    def iter_neighbour_ids(probe: dict) -> Iterator[int]:
        for key in ("wide", "narrow") if probe["narrow"] is not None else ("wide",):
            candidates = [
                row for row in rows if "stored" in row and row[key] == probe[key]
            ]
            for step in (1, -1):
                probe_sort_key = probe["text"][::step]
                entries = [(row["text"][::step], row["stored"]) for row in candidates]
                predecessor = max(
                    (sort_key for sort_key, _ in entries if sort_key < probe_sort_key),
                    default=None,
                )
                successor = min(
                    (sort_key for sort_key, _ in entries if sort_key >= probe_sort_key),
                    default=None,
                )
                for nearest in {predecessor, successor} - {None}:
                    yield min(
                        row_id for sort_key, row_id in entries if sort_key == nearest
                    )

    neighbours_by_probe = {
        row["asked"]: sorted({*iter_neighbour_ids(row)})
        for row in rows
        if "asked" in row
    }
    return {
        probe_id: neighbour_ids
        for probe_id, neighbour_ids in neighbours_by_probe.items()
        if neighbour_ids
    }


def run_neighbour_search(
    spark, rows: list[dict], **options
) -> list[tuple[int, list[int]]]:
    blocking_keys = array("wide", "narrow")
    sort_keys = [col("text"), reverse("text")]
    df = create_local_dataframe(spark, rows, SCHEMA)
    neighbours_df = find_sorted_neighbours(
        df, "asked", "stored", blocking_keys, sort_keys, **options
    )
    ids_df = neighbours_df.select("probe.asked", sort_array("neighbours.stored"))
    return sorted(map(tuple, ids_df.collect()))


@pytest.mark.parametrize("block_rows", [1, 100, 100_000])
def test_neighbours_match_brute_force_for_any_block_size_threshold(
    spark, small_batches, block_rows
):
    rows = generate_random_rows()
    assert run_neighbour_search(spark, rows, block_rows=block_rows) == sorted(
        find_neighbours_brute_force(rows).items()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [{"asked": 1, "wide": 1}],
        [{"stored": 1, "wide": 1}],
        [{"asked": 1}, {"stored": 2}],
    ],
)
def test_rows_without_shared_blocking_key_have_no_neighbours(spark, rows):
    assert (
        run_neighbour_search(spark, [row | {"block": 0, "text": "a"} for row in rows])
        == []
    )
