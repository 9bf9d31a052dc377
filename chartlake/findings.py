"""Record and log invalid input without failing the job."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartlake.workspace import new_scratch_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FindingsStore:
    """An append-only store of data quality findings, with one Parquet table per category."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> FindingsStore:
        """Create a store in the session's shared scratch directory, for jobs with no storage."""
        return cls(spark, new_scratch_folder(spark, "findings"))

    def report(self, category: str, df: DataFrame) -> None:
        """Append the rows, if any, and log a warning with the row count and output path."""
        if row_count := df.count():
            df.write.parquet(self._path(category), mode="append")
            logger.warning(
                "%d %s, listed in %s", row_count, category, self._path(category)
            )

    def read(self, category: str) -> DataFrame:
        """Return the deduplicated findings reported for a category."""
        return self.spark.read.parquet(self._path(category)).distinct()

    def _path(self, category: str) -> str:
        return f"{self.root}/{category.replace(' ', '_')}"
