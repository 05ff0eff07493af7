import pytest

from reelhouse.functions.instants import at_most
from reelhouse.operators.reads import before_cursor
from reelhouse.plans import reads
from tests.oracle import assert_same

CASES = [
    (reads.replay_topic, reads.REPLAY_TOPIC_SQL),
    (reads.replay_topic_page, reads.REPLAY_TOPIC_PAGE_SQL),
    (reads.replay_entity, reads.REPLAY_ENTITY_SQL),
    (reads.replay_entity_page, reads.REPLAY_ENTITY_PAGE_SQL),
    (reads.replay_dedup_value, reads.REPLAY_DEDUP_VALUE_SQL),
    (reads.replay_ingestion_order, reads.REPLAY_INGESTION_ORDER_SQL),
    (reads.last_n, reads.LAST_N_SQL),
    (reads.batch_replay, reads.BATCH_REPLAY_SQL),
    (reads.tail_peek, reads.TAIL_PEEK_SQL),
    (reads.predicate_filter, reads.PREDICATE_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql):
    assert_same(job(spark, data_root), data_root, sql)


def test_page_after_an_id_that_ends_like_a_time(spark):
    ids = spark.createDataFrame([("ABCA",), ("ABCZ",), ("ABD",)], "entity_id string")
    assert [r[0] for r in before_cursor(ids, ["entity_id"], ("ABCZ",), False).collect()] == ["ABD"]


def test_time_limits_hold_to_the_microsecond(spark):
    times = spark.sql("SELECT timestamp'2026-02-01 00:00:00' a, timestamp'2026-02-01 00:30:00' b, "
                      "timestamp'2026-02-01 00:30:00.000001' c")
    assert tuple(times.select(at_most("b", "a", 1_800_000), at_most("c", "a", 1_800_000)).first()) == (True, False)
