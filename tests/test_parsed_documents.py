"""Tests for the parsed document cache shared by a sync run and its backfill."""

from trackmill.plans.syncs import sync_run_provenance
from trackmill.sources.landing import Landing
from trackmill.storage.scratch import CountedRows
from trackmill.sync import passes


def test_run_and_backfill_parse_once_and_validate_separately(
    spark, odd_site, monkeypatch
):
    calls = []

    def spy_on(name):
        original = getattr(passes, name)
        monkeypatch.setattr(
            passes, name, lambda *args: calls.append(name) or original(*args)
        )

    for name in ("read_copies", "read_detail_pages", "screen"):
        spy_on(name)
    monkeypatch.setattr(Landing, "polls", lambda *_: [min(odd_site.polls)])
    assert not sync_run_provenance(spark, odd_site.folder).isEmpty()
    assert calls == ["read_copies", "read_detail_pages", "screen", "screen"]


def test_cache_misses_for_different_polls_or_teams(spark):
    def make_scopes(*teams):
        return CountedRows(
            spark.sql(f"SELECT 1 AS poll_no, explode(array{teams}) AS team_key"),
            len(teams),
            len(teams),
        )

    parsed = passes._ParseResult(make_scopes("A", "B"), None, None, None)
    with passes.ParsedDocumentCache(spark) as cache:
        cache.remember([1], parsed)
        assert cache.find([1], make_scopes("B", "A")) is parsed
        assert cache.find([1, 2], make_scopes("A", "B")) is None
        assert cache.find([1], make_scopes("A", "C")) is None
        assert cache.find([1], make_scopes("A", "B", "C")) is None
