import pytest

from reelhouse.plans import registry
from tests.oracle import assert_same

CASES = [
    (registry.topic_stats, registry.TOPIC_STATS_SQL),
    (registry.bucket_stats, registry.BUCKET_STATS_SQL),
    (registry.list_entities, registry.LIST_ENTITIES_SQL),
    (registry.search_entities, registry.SEARCH_ENTITIES_SQL),
    (registry.rebuild_registry, registry.REBUILD_REGISTRY_SQL),
    (registry.duplicate_delivery_report, registry.DUPLICATE_DELIVERY_REPORT_SQL),
    (registry.clock_skew_report, registry.CLOCK_SKEW_REPORT_SQL),
    (registry.entity_activity_daily, registry.ENTITY_ACTIVITY_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql):
    assert_same(job(spark, data_root), data_root, sql)


def test_offset_gaps_matches_sql(spark, data_root):
    assert_same(registry.offset_gaps(spark, data_root), data_root, registry.OFFSET_GAPS_SQL)


def test_registry_drift_matches_sql(spark, data_root):
    assert_same(registry.registry_drift(spark, data_root), data_root, registry.REGISTRY_DRIFT_SQL)
