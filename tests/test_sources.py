"""Reading raw CSV uploads and committed snapshots."""

from trailpulse.schemas import INFRARED
from trailpulse.sources.feeds import read_feed_csv
from trailpulse.sources.snapshots import latest_snapshot_path, new_run_id, read_latest, write_snapshot


def test_csv_upload_keeps_ids_as_text_and_numbers_upload_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("dev_id,datetime,peopleCount,nonNegPeopleCount,battery,extra\n"
                                    "0012,2024-01-01 00:00:00,5.0,1,3.1,x\nNA,2024-01-01 01:00:00,NA,2,,y\n")
    (tmp_path / "b.csv").write_text("dev_id,datetime,peopleCount,nonNegPeopleCount,battery\n"
                                    "ab,2024-01-01 02:00:00,7,3,1.0\n")
    rows = [tuple(r) for r in read_feed_csv(spark, str(tmp_path), INFRARED).orderBy("seq").collect()]
    assert rows == [(1, "0012", "2024-01-01 00:00:00", 5, 1, 3.1, None),
                    (2, None, "2024-01-01 01:00:00", None, 2, None, None),
                    (3, "ab", "2024-01-01 02:00:00", 7, 3, 1.0, None)]


def test_quoted_csv_fields_may_hold_commas_and_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"note","dev_id",datetime,"peopleCount"\n"moved, again","gate ""A"", north",2024-01-01 00:00:00,"5"\n'
                                    'x,plain,"2024-01-01 01:00:00",\n')
    rows = read_feed_csv(spark, str(tmp_path), INFRARED).orderBy("seq").select("dev_id", "datetime", "peopleCount").collect()
    assert [tuple(r) for r in rows] == [('gate "A", north', "2024-01-01 00:00:00", 5), ("plain", "2024-01-01 01:00:00", None)]


def test_rerun_replaces_the_committed_snapshot(spark, tmp_path):
    root = str(tmp_path)
    assert latest_snapshot_path(spark, root, "t") is None
    write_snapshot(spark.range(3), root, "t", new_run_id())
    write_snapshot(spark.range(5), root, "t", new_run_id())
    assert read_latest(spark, root, "t").count() == 5


def test_feed_catalog_loads_every_family_as_views(spark, data_root):
    import os

    from trailpulse.schemas import ALL_FEEDS
    from trailpulse.sources.catalog import load_feed_catalog
    base = os.path.join(data_root, "sf0.001")
    catalog = load_feed_catalog(spark, base)
    assert set(catalog) == {spec.family for spec in ALL_FEEDS}
    for spec in ALL_FEEDS:
        assert catalog[spec.family].schema == spec.schema
        assert spark.sql(f"SELECT count(*) AS n FROM {spec.table}").first()["n"] == catalog[spec.family].count()
