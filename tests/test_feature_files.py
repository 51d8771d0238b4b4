"""Collection files are read whole, however they are laid out and wherever Spark cuts them."""

import json

import pytest

from trailpulse.sources.feature_files import read_feature_collections


def feature(k):
    """A made-up feature whose texts hold braces, quotes and backslashes."""
    return {"type": "Feature", "properties": {"name": f"trail {k} }}{{ \"x\" \\", "note": '}","type":"Feature"' * (k % 3), "more": {"a": [{"b": {}}]}},
            "geometry": {"type": "LineString", "coordinates": [[k, j / 7] for j in range(k % 40)]}}


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 700 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "700")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_features_of_collections_in_any_layout(spark, tmp_path, small_blocks):
    features = [feature(k) for k in range(120)]
    crs = {"type": "name", "properties": {"name": "a {made-up} system"}}
    backwards = [dict(reversed(f.items())) for f in features[:50]]
    files = {"a": json.dumps({"type": "FeatureCollection", "features": features}, separators=(",", ":")),
             "b": json.dumps({"crs": crs, "type": "FeatureCollection", "features": features[:50]}, indent=2),
             "c": json.dumps({"features": backwards, "crs": crs, "type": "FeatureCollection"}) + "\n",
             "d": json.dumps({"type": "FeatureCollection", "features": []}), "e": ""}
    for name, text in files.items():
        (tmp_path / f"{name}.geojson").write_text(text)
    rows = read_feature_collections(spark, str(tmp_path)).orderBy("source_file", "feature_no").collect()
    found = {}
    for row in rows:
        own = found.setdefault(row.source_file[-9], [])
        own.append(json.loads(row.feature))
        assert row.feature_no == len(own)
    assert found == {"a": features, "b": features[:50], "c": backwards}
    assert spark.read.option("lineSep", "}").text(str(tmp_path / "a.geojson")).rdd.getNumPartitions() > 20
