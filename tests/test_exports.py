import pytest

from reelhouse.plans import exports
from tests.oracle import assert_same

CASES = [
    (exports.export_parquet, exports.EXPORT_PARQUET_SQL),
    (exports.export_ndjson, exports.EXPORT_NDJSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql):
    assert_same(job(spark, data_root), data_root, sql)


def test_schema_drift(spark, data_root):
    got = sorted(tuple(r) for r in exports.schema_drift_report(spark, data_root).collect())
    assert got == [("bucket", "extra_in_files"), ("entity_id", "extra_in_files"), ("entity_type", "extra_in_files")]


def test_adhoc_sql(spark, data_root):
    res = exports.run_sql(spark, data_root, exports.BUSIEST_ENTITIES_SQL, max_rows=10)
    assert res.truncated and res.rows.count() == 10
    assert res.columns == [("entity_type", "string"), ("entity_id", "string"), ("message_count", "bigint")]
    small = exports.run_sql(spark, data_root, "SELECT DISTINCT topic FROM topic_records", max_rows=100)
    assert not small.truncated
