"""Reading and writing tables: stored park tables, raw uploads, GeoJSON and job snapshots."""
