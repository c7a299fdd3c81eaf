"""A geocoding service that fails leaves no rows behind."""

import pytest

from geointake.plans.geocoding import ingest_with_geocoding
from geointake.sources.tables import DataFolder, table_exists


def test_a_failed_lookup_stores_nothing(spark, tmp_path, odd):
    def unavailable(asked):
        raise RuntimeError("status 503")

    folder = DataFolder(spark, odd)
    with pytest.raises(Exception, match="status 503"):
        ingest_with_geocoding(spark, folder.report_files, folder.report_rows, unavailable, str(tmp_path))
    assert not table_exists(spark, f"{tmp_path}/reports")
