"""DataFrame views of a landing folder's committed and uncommitted contents, used by the audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from loglake.sources.storage import join, literal_path


class LandingInventory:
    """The files, lines and commits of a landing folder. Spark does not list zero-byte files."""

    def __init__(self, spark: SparkSession, landing: str):
        self._spark = spark
        # Reading a glob instead of the folder makes Spark bypass the commit log.
        self._data_files = join(literal_path(landing), "[^_.]*")
        self._log_files = join(literal_path(landing), "_spark_metadata", "[0-9]*")

    @property
    def files(self) -> DataFrame:
        """The ``file_name``, ``size_bytes`` and ``modified_at`` of each file."""
        return self._spark.read.load(self._data_files, "binaryFile").select(
            "_metadata.file_name",
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
        )

    @property
    def lines(self) -> DataFrame:
        """The ``file_name`` and ``json_line`` of each line."""
        text_df = self._spark.read.text(self._data_files, lineSep="\n")
        return text_df.select("_metadata.file_name", col("value").alias("json_line"))

    @property
    def commits(self) -> DataFrame:
        """The ``file_name`` and ``size_bytes`` of each commit log entry, including duplicates."""
        # Spark's file sources skip the commit log folder, so read it as a text RDD.
        log_rdd = self._spark.sparkContext.textFile(self._log_files)
        entries_df = self._spark.read.json(log_rdd, "path string, size bigint").filter(
            col("size") > 0
        )
        file_name = substring_index("path", "/", -1).alias("file_name")
        return entries_df.select(file_name, col("size").alias("size_bytes"))
