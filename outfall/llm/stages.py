"""Staging tables that limit a corpus job's disk usage to that of a single step by cleaning up shuffle files."""

from pyspark.sql import DataFrame

from outfall.session import overriding
from outfall.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StagingTables(Scratch):
    """Intermediate tables in the shared directory. Spark deletes the upstream shuffle files after each write."""

    def save(self, df: DataFrame) -> DataFrame:
        with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().save(df)
