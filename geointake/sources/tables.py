"""Named Parquet tables of one data folder.

The storm-report data arrives as five tables: the delivered-file manifest
(``report_files``), the text of each delivered data line (``report_rows``),
the typed phone-app feed (``app_reports``) and the two map layers
(``footprints``, ``districts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_FILES = "report_files"
REPORT_ROWS = "report_rows"
APP_REPORTS = "app_reports"
FOOTPRINTS = "footprints"
DISTRICTS = "districts"

TABLES = (REPORT_FILES, REPORT_ROWS, APP_REPORTS, FOOTPRINTS, DISTRICTS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``, on whatever file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


class DataFolder:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def report_files(self) -> DataFrame:
        return self.table(REPORT_FILES)

    @property
    def report_rows(self) -> DataFrame:
        return self.table(REPORT_ROWS)

    @property
    def app_reports(self) -> DataFrame:
        return self.table(APP_REPORTS)

    @property
    def footprints(self) -> DataFrame:
        return self.table(FOOTPRINTS)

    @property
    def districts(self) -> DataFrame:
        return self.table(DISTRICTS)
