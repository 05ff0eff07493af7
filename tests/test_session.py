from reelhouse import session


def test_shared_folder_is_stable_and_new_folders_are_unique(spark):
    first = session.shared_folder(spark)
    assert first and session.shared_folder(spark) == first
    a, b = session.new_folder(spark, "x"), session.new_folder(spark, "x")
    assert a != b and a.startswith(first) and b.startswith(first)


def test_configure_pins_utc_and_adaptive_execution(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.mapKeyDedupPolicy") == "LAST_WIN"
