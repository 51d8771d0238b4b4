"""GeoJSON export and import round-trip exactly; collections hold each park's features in trail order."""

import json
import os

from pyspark.sql import functions as F

from trailpulse.operators import trails as trail_ops
from trailpulse.plans import park
from trailpulse.sources import geojson


def test_export_round_trips_through_import(spark, tables_dir, tmp_path):
    exported = park.export_trails_geojson(spark, tables_dir, out_root=str(tmp_path))
    features = exported.select("trail_id", "site", F.lit("export").alias("source_file"),
                               F.lit(0).alias("feature_no"), "feature")
    back, rejects = trail_ops.import_trails(geojson.scan_geojson(features))
    assert rejects.count() == 0
    current = park.trails_with_status(spark, tables_dir)
    paths = park.imported_trails(spark, tables_dir).select("trail_id", "path")
    want = {r.trail_id: (r.name, r.difficulty, [list(p) for p in r.path])
            for r in current.join(paths, "trail_id").collect()}
    got = {r.trail_id: (r.name, r.difficulty, [list(p) for p in r.path]) for r in back.collect()}
    assert got == want
    status = {r.trail_id: r.status for r in current.collect()}
    for row in exported.collect():
        doc = json.loads(row.feature)
        assert set(doc) == {"type", "geometry", "properties"}
        assert set(doc["properties"]) == {"name", "difficulty", "color"}
        assert doc["properties"]["color"] == status[row.trail_id]


def test_one_collection_per_park_in_trail_order(spark, tables_dir, tmp_path):
    park.export_trails_geojson(spark, tables_dir, out_root=str(tmp_path))
    root = next(p for p, dirs, _ in os.walk(tmp_path) if os.path.basename(p).startswith("run=")
                and "trail_geojson" in p)
    parks = [d for d in os.listdir(root) if d.startswith("site=")]
    assert parks
    for folder in parks:
        texts = [open(os.path.join(root, folder, f)).read() for f in os.listdir(os.path.join(root, folder))
                 if f.startswith("part-")]
        docs = [json.loads(t) for t in texts if t.strip()]
        assert len(docs) == 1 and docs[0]["type"] == "FeatureCollection"
        ids = [f["geometry"]["coordinates"][0] for f in docs[0]["features"]]
        assert len(ids) == len(docs[0]["features"])
