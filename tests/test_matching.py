"""Cross-channel matching against brute force; the address matcher's held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from geointake.plans import matching
from geointake.plans.ingest import FLAG_FIELDS, valid_app_reports, valid_file_reports
from geointake.sources.tables import DataFolder


def test_cross_channel_matches_pick_the_nearest_line(spark, sf001):
    folder = DataFolder(spark, sf001)
    exported = {r.file_id: r.exported_at for r in folder.report_files.collect()}
    lines = {}
    for r in valid_file_reports(folder).collect():
        key = (r.bin, *[r[f] for f in FLAG_FIELDS])
        lines.setdefault(key, []).append((exported[r.file_id], r.file_id, r.line_no))
    want = {}
    for r in valid_app_reports(folder.app_reports).collect():
        key = (r.bin, *[r[f] for f in FLAG_FIELDS])
        gaps = [abs((r.submitted_at - t).total_seconds()) / 3600 for t, _, _ in lines.get(key, [])]
        best = min((g for g in gaps if g <= 48), default=None)
        if best is not None:
            want[r.report_id] = (key, best)
    got = matching.cross_channel_matches(spark, sf001).collect()
    assert {r.report_id for r in got} == set(want)
    line_flags = {
        (r.file_id, r.line_no): (r.bin, *[r[f] for f in FLAG_FIELDS])
        for r in valid_file_reports(folder).collect()
    }
    for r in got:
        key, best = want[r.report_id]
        assert line_flags[(r.file_id, r.line_no)] == key
        assert abs(abs(r.hours_apart) - best) < 1e-6


def test_address_matcher_is_accurate_on_held_out_files(spark, sf01):
    folder = DataFolder(spark, sf01)
    proposals = matching.address_bin_matcher(spark, sf01)
    assert proposals.count() > 0
    assert proposals.where(F.col("bin").rlike(r"\A[0-9]{7,}\z")).count() == 0
    stats = matching.held_out_accuracy(valid_file_reports(folder)).first()
    assert stats["covered"] > 0.5 * stats["held_out"]
    assert stats["correct"] >= 0.9 * stats["covered"]


def test_the_next_line_is_found_without_a_frame_per_row(spark, sf001):
    plan = matching.cross_channel_matches(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
