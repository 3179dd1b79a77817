from datetime import datetime
from threading import Barrier

from graphpeel.plans import feed


def test_both_graphs_are_worked_on_at_the_same_time(spark, scratch, monkeypatch):
    day = datetime(2024, 1, 1)
    seen = [(1, 1, 3, "crawl", day, day)]  # made up for this test
    spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint").write.parquet(f"{scratch}/links.parquet")
    spark.createDataFrame(
        seen, "feed_id bigint, src bigint, dst bigint, source string, seen_at timestamp, loaded_at timestamp"
    ).write.parquet(f"{scratch}/link_feed.parquet")
    spark.createDataFrame([], "src bigint, dst bigint, retracted_at timestamp").write.parquet(f"{scratch}/link_retractions.parquet")
    both, cores = Barrier(2, timeout=60), feed.core_numbers

    def met(edges):
        both.wait()
        return cores(edges)

    monkeypatch.setattr(feed, "core_numbers", met)
    changes = {tuple(r) for r in feed.core_number_changes(spark, scratch).collect()}
    assert changes == {(1, 1, 2), (2, 1, 2), (3, 1, 2)}
