"""Test hospital rename detection across releases and time-zone-independent revision handling."""

import random
from datetime import date

from tests.builders import REVISIONS, fact, frame, make_revision, row, values
from waitscope.releases import renames
from waitscope.releases.revisions import backlog_as_of, revision_history


def history(hospital: str, waiting_counts, authority: str = "North") -> list[dict]:
    return [
        row(authority=authority, hospital=hospital, waiting=count)
        for count in waiting_counts
    ]


def test_rename_requires_five_shared_records_and_half_of_prior_history(spark):
    prior = (
        history("Old", range(11))
        + history("Small", range(90, 94))
        + history("Kept", range(9))
    )
    current = (
        history("Enough", range(5, 20)) * 2
        + history("Too few", range(5))
        + history("Elsewhere", range(11), authority="South")
        + history("Still small", range(90, 94))
        + history("Kept", range(11))
    )
    pairs = renames.renamed_hospitals(
        fact(spark, prior), fact(spark, current)
    ).collect()
    assert pairs == [("North", "Old", "Enough", 6, 11)]


def test_records_shared_by_all_hospitals_add_no_candidate_pairs(spark, monkeypatch):
    def make_release(prefix: str) -> list[dict]:
        histories = ([0, 1, 2, *range(10 * i, 10 * i + 7)] for i in range(1, 31))
        return [
            r
            for n, counts in enumerate(histories)
            for r in history(f"{prefix} {n}", counts)
        ]

    find_candidates = renames._candidates
    candidates = []
    monkeypatch.setattr(
        renames,
        "_candidates",
        lambda *args: candidates.append(find_candidates(*args)) or candidates[0],
    )
    pairs = renames.renamed_hospitals(
        fact(spark, make_release("Old")), fact(spark, make_release("New"))
    )
    assert pairs.count() == candidates[0].count() == 30


def test_frequent_records_yield_few_candidates_and_no_missed_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    old, new = ([rng.choices(range(8), k=40) for _ in range(400)] for _ in range(2))
    for overlap in range(16, 26):
        new[overlap][:overlap] = old[overlap][:overlap]

    def make_release(prefix: str, histories: list[list[int]]) -> list[dict]:
        return [
            row(
                hospital=f"{prefix} {hospital_id}",
                procedure=procedure_id,
                waiting=count,
            )
            for hospital_id, waiting_counts in enumerate(histories)
            for procedure_id, count in enumerate([*waiting_counts, 0, 0, 0, 0])
        ]

    find_candidates = renames._candidates
    candidates = []
    monkeypatch.setattr(renames, "_PAIRS_PER_SALT", 500)
    monkeypatch.setattr(
        renames,
        "_candidates",
        lambda *args: candidates.append(find_candidates(*args)) or candidates[0],
    )
    prior = fact(spark, make_release("Old", old))
    current = fact(spark, make_release("New", new))
    pairs = renames.renamed_hospitals(prior, current).collect()
    assert sorted(pairs) == sorted(
        ("North", f"Old {old_id}", f"New {new_id}", shared_count, 44)
        for old_id, before in enumerate(old)
        for new_id, after in enumerate(new)
        if (shared_count := 4 + sum(map(int.__eq__, before, after))) >= 22
    )
    assert 5 <= len(pairs) <= candidates[0].count() <= 20


def test_hot_key_has_contiguous_revision_history(spark, many_partitions):
    changes = ["upsert", "upsert", "delete"]
    feed = [make_revision(n, hour=n // 2, change=changes[n % 3]) for n in range(200)]
    history_df = revision_history(frame(spark, feed * 2, REVISIONS)).orderBy("version")
    upsert_ids = [n for n in range(200) if n % 3 != 2]
    assert values(history_df, "version", "revision_id", "ended_by") == [
        (
            version,
            revision_id,
            changes[(revision_id + 1) % 3] if revision_id < 199 else None,
        )
        for version, revision_id in enumerate(upsert_ids, 1)
    ]


def test_backlog_uses_latest_revision_per_day(spark, options):
    options({"spark.sql.session.timeZone": "Pacific/Auckland"})
    release_df = fact(spark, [row(), row(), row(hospital="Other", waiting=100)])
    feed = [
        make_revision(1, hour=1, waiting=50),
        make_revision(2, hour=23, waiting=7),
        make_revision(3, hour=24, change="delete"),
        make_revision(4, hour=72, hospital="New", waiting=1),
    ]
    result = backlog_as_of(release_df, frame(spark, feed, REVISIONS)).orderBy(
        "as_of_date"
    )
    assert values(result, "as_of_date", "published_waiting", "waiting_as_of") == [
        (date(2025, 4, 1), 120, 107),
        (date(2025, 4, 2), 120, 100),
        (date(2025, 4, 4), 120, 101),
    ]
