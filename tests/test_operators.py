"""Test the skew-safe operators against brute-force references on data with one hot key."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from waitscope.errors import UnsafeFolderError
from waitscope.operators.chains import resolve_chains
from waitscope.operators.checkpoints import get_checkpoint_root, new_work_folder
from waitscope.operators.histograms import histogram, percentiles, with_rank
from waitscope.operators.joins import salted_lookup
from waitscope.operators.nesting import count_nesting
from waitscope.operators.sequences import with_running_totals

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = random.Random(7)
ROWS = [
    {
        "id": row_id,
        "key": RNG.choice(["hot"] * 8 + ["cold", None]),
        "value": RNG.randrange(70),
    }
    for row_id in range(600)
] + [{"id": -1, "key": "alone", "value": 3}]
GROUPS = defaultdict(list)
for member in ROWS:
    GROUPS[member["key"]].append(member)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS))


def test_running_totals_carry_across_range_partitions(rows):
    expected = {}
    for group in GROUPS.values():
        ordered = sorted((record["value"], record["id"]) for record in group)
        amounts = [value for value, _ in ordered]
        for index, following in enumerate([*ordered[1:], None]):
            expected[ordered[index][1]] = (
                sum(amounts[:index]),
                sum(amounts),
                following,
            )
    totals_df = with_running_totals(rows, ["key"], ["value", "id"], F.col("value"))
    actual = values(totals_df, "id", "below", "group_size", "following")
    assert {row_id: tuple(rest) for row_id, *rest in actual} == expected


def test_percentiles_use_nearest_rank_method(rows):
    levels = {"p50": 50, "p90": 90}
    result = (
        histogram(rows, ["key"], "value")
        .groupBy("key")
        .agg(*percentiles("value", levels))
    )
    for key, *actual in result.collect():
        waits = [record["value"] for record in GROUPS[key]]
        assert actual == [
            min(
                w
                for w in waits
                if 100 * sum(other <= w for other in waits) >= level * len(waits)
            )
            for level in levels.values()
        ]


def test_tied_rows_share_a_rank(rows):
    ranked_df = with_rank(rows, ["key"], F.nullif("value", F.lit(0)), "rank")
    assert dict(values(ranked_df, "id", "rank")) == {
        row["id"]: (
            1 + sum(0 < other["value"] < row["value"] for other in GROUPS[row["key"]])
            if row["value"]
            else None
        )
        for row in ROWS
    }


def test_salted_lookup_is_an_inner_join(spark, rows):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", None, "unused"], "answer": [1, 2, 3]})
    )
    actual = values(
        salted_lookup(rows, lookup_df, ["key"], spread_by="id"), "id", "answer"
    )
    answers = {"hot": 1, None: 2}
    assert sorted(actual) == [
        (r["id"], answers[r["key"]]) for r in ROWS if r["key"] in answers
    ]


def test_nested_spans_are_counted_exactly(rows):
    expected = {}
    for key, group in GROUPS.items():
        spans = [
            (record["value"], record["value"] + record["id"] ** 2 % 31)
            for record in group
        ]
        nested_counts = [
            sum(start < s and e < end for s, e in spans) for start, end in spans
        ]
        expected[key] = (len(spans), sum(nested_counts), sum(map(bool, nested_counts)))
    spans = rows.selectExpr(
        "id", "key", "value AS start", "value + id * id % 31 AS end"
    )
    counts_df = count_nesting(spans, ["key"], "id")
    actual = values(counts_df, "key", "span_count", "nested_pairs", "enclosing_spans")
    assert {key: tuple(rest) for key, *rest in actual} == expected


def test_resolve_chains_handles_long_chains_branches_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 65)}
    branches = dict.fromkeys(range(100, 140), 20)
    cycles = {200: 200, 201: 202, 202: 203, 203: 201, 204: 201}
    edges = chain | branches | cycles
    table = pa.table(
        {"node": list(edges), "target": list(edges.values()), "payload": list(edges)}
    )
    actual = values(
        resolve_chains(spark.createDataFrame(table)),
        "node",
        "target",
        "payload",
        "steps",
    )
    assert {node: tuple(rest) for node, *rest in actual} == {
        **{node: (0, 1, node) for node in chain},
        **dict.fromkeys(branches, (0, 1, 21)),
        **dict.fromkeys(cycles, (None, None, None)),
    }


def session_without_checkpoint_folder(master: str) -> Mock:
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_root_falls_back_to_temp_folder_only_in_local_mode():
    local_session = session_without_checkpoint_folder("local[2]")
    root = get_checkpoint_root(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(root)
    with pytest.raises(UnsafeFolderError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session_without_checkpoint_folder("yarn"))


def test_work_folders_are_unique_and_under_checkpoint_root(spark):
    folders = {new_work_folder(spark, "trial") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(f"{get_checkpoint_root(spark)}/trial-") for folder in folders
    )
