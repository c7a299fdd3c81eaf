"""District jobs against plain SQL over containment pairs from JTS; layer and latency jobs against plain Python."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from geointake.plans import district_statements as sql
from geointake.plans import districts, placement, reports, statement_sql
from helpers import assert_same_bag, duck_rows, duckdb_views, spark_rows
from jts import Jts, geojson_to_wkt


def positions(text):
    """Every ring of a GeoJSON polygon or multipolygon."""
    shape = json.loads(text)
    parts = [shape["coordinates"]] if shape["type"] == "Polygon" and shape["coordinates"] else shape["coordinates"]
    return [ring for part in parts for ring in part]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def city(request, spark, data_root):
    """The folder, a connection with the statements' two tables, and what JTS says of each footprint and district."""
    folder = os.path.join(data_root, request.param)
    con, jts = duckdb_views(folder), Jts(spark)
    read = lambda table, key: {
        k: jts.read(geojson_to_wkt(g)) for k, g in con.execute(f"SELECT DISTINCT {key}, geometry FROM {table} WHERE geometry IS NOT NULL").fetchall() if positions(g)}
    footprints, areas = read("footprints", "doitt_id"), read("districts", "object_id")
    boxes = {k: d.getEnvelopeInternal() for k, d in areas.items()}
    near = [(f, d, g) for f, g in footprints.items() for d, box in boxes.items() if box.intersects(g.getEnvelopeInternal())]
    within = pd.DataFrame([(f, d) for f, d, g in near if g.within(areas[d])], columns=["doitt_id", "object_id"])
    meets = {f for f, d, g in near if g.relate(areas[d], "T********")}
    con.register("within_districts", within)
    con.execute(f"CREATE TABLE valid_lines AS SELECT * FROM ({statement_sql('checked_file_lines')}) WHERE verdict")
    return folder, con, set(footprints), set(within["doitt_id"]), meets


@pytest.mark.parametrize("job, statement", [
    (districts.district_summary, sql.DISTRICT_SUMMARY),
    (districts.daily_district_counts, sql.DAILY_DISTRICT_COUNTS),
    (districts.cumulative_district_counts, sql.CUMULATIVE_DISTRICT_COUNTS),
    (districts.insurance_coverage_by_district, sql.INSURANCE_COVERAGE_BY_DISTRICT),
    (districts.district_rank_by_damage, sql.DISTRICT_RANK_BY_DAMAGE),
    (districts.zip_district_crosswalk, sql.ZIP_DISTRICT_CROSSWALK),
    (districts.export_reports_by_district, sql.EXPORT_REPORTS_BY_DISTRICT),
    (districts.district_footprint_counts, sql.DISTRICT_FOOTPRINT_COUNTS),
    (districts.district_damage_rate, sql.DISTRICT_DAMAGE_RATE),
    (districts.district_building_profile, sql.DISTRICT_BUILDING_PROFILE),
], ids=lambda x: getattr(x, "__name__", ""))
def test_district_jobs_against_sql(spark, city, job, statement):
    found = job(spark, city[0])
    want = duck_rows(city[1], statement, found.columns)
    assert want
    assert_same_bag(spark_rows(found), want)


def test_estimates_and_samples_by_district(spark, city):
    folder, con, *_ = city
    exact = dict(duck_rows(con, sql.APPROX_DISTINCT_BINS_BY_DISTRICT, ["object_id", "approx_bins"]))
    guess = {r.object_id: r.approx_bins for r in districts.approx_distinct_bins_by_district(spark, folder).collect()}
    assert guess.keys() == exact.keys() and all(abs(guess[k] - n) <= 0.05 * n for k, n in exact.items())

    pairs = set(duck_rows(con, sql.EXPORT_REPORTS_BY_DISTRICT, ["object_id", "file_id", "line_no", "doitt_id"]))
    sample, other = ({tuple(r) for r in districts.sample_reports_by_district(spark, folder, 5, seed).collect()} for seed in (1, 2))
    assert sample <= pairs and sample != other
    assert Counter(r[0] for r in sample) == {k: min(5, n) for k, n in Counter(r[0] for r in pairs).items()}


def test_footprints_outside_districts(spark, city):
    folder, con, footprints, within, meets = city
    found = {r.doitt_id: r.reason for r in districts.footprints_outside_districts(spark, folder).collect()}
    assert found == {f: "straddles" if f in meets else "outside" for f in footprints - within}


def test_assignment_disagreement(spark, city):
    folder, con, *_ = city
    by_building = {(r[0], *r[1:3]) for r in duck_rows(con, sql.EXPORT_REPORTS_BY_DISTRICT, ["object_id", "file_id", "line_no", "doitt_id"])}
    by_point = {(r.object_id, r.file_id, r.line_no) for r in placement.report_point_district(spark, folder).collect()}
    count = lambda rows, district: sum(r[0] == district for r in rows)
    ids = [r[0] for r in con.execute("SELECT object_id FROM districts").fetchall()]
    found = [tuple(r[c] for c in ("object_id", "by_footprint", "by_point", "both")) for r in placement.district_assignment_disagreement(spark, folder).collect()]
    assert sorted(found) == sorted((d, count(by_building, d), count(by_point, d), count(by_building & by_point, d)) for d in ids)


def test_duplicate_district_geometries(spark, city):
    groups = defaultdict(list)
    for key, text in city[1].execute("SELECT object_id, geometry FROM districts").fetchall():
        shape = text and json.loads(text)
        groups[shape and (shape["type"], json.dumps(shape["coordinates"]))].append(key)
    want = sorted((k, min(g), len(g)) for shape, g in groups.items() if shape and len(g) > 1 for k in g)
    assert sorted(map(tuple, districts.duplicate_district_geometries(spark, city[0]).collect())) == want and want


def test_latency_quantiles(spark, city):
    delays = sorted(r[0] for r in city[1].execute(
        "SELECT epoch(received_at - submitted_at) FROM (SELECT DISTINCT report_id, received_at, submitted_at FROM app_reports)").fetchall() if r[0] is not None)
    for q, delay in map(tuple, reports.approx_latency_quantiles(spark, city[0]).collect()):
        at = [i for i, d in enumerate(delays, 1) if abs(d - delay) < 1e-6]
        assert at and at[0] - 0.01 * len(delays) - 1 <= q * len(delays) <= at[-1] + 0.01 * len(delays) + 1


def test_too_large_counts_are_errors(spark):
    from pyspark.sql import functions as F

    counts = spark.createDataFrame([(districts.INT32_MAX,), (districts.INT32_MAX + 1,)], "n long")
    assert counts.limit(1).select(districts.narrow_int(F.col("n"), "n")).first()[0] == districts.INT32_MAX
    with pytest.raises(Exception, match="n overflows int32"):
        counts.select(districts.narrow_int(F.col("n"), "n")).collect()


def test_exported_reports_of_one_building_are_spread(spark, sf001, monkeypatch):
    written = []
    monkeypatch.setattr(districts, "write_feature_collections_by", lambda rows, *_: written.append(rows))
    districts.export_reports_by_district(spark, sf001)
    assert "_salt" in written[0]._jdf.queryExecution().optimizedPlan().toString()
