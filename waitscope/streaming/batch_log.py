"""An append-only streaming table that never modifies the output of earlier micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waitscope.errors import MissingFilesError
from waitscope.folders import is_committed, list_entry_names, store


@dataclass(frozen=True)
class BatchLog:
    """A log-structured table where each batch writes a run named ``<first batch>-<last batch>``.

    Every ``fan_in`` runs of equal length are compacted by ``combine`` into a longer run that
    supersedes them. Both the rewrites per row and the runs opened per read are therefore
    logarithmic in the number of batches. Superseded runs are never read again and may be expired.
    """

    folder: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch and compact as needed. Replays are idempotent and skip committed runs."""
        spark, run_length = df.sparkSession, 1
        while (batch_id + 1) % run_length == 0:
            first = batch_id + 1 - run_length
            if not is_committed(spark, run_path := f"{self.folder}/{first}-{batch_id}"):
                store(
                    self.combine(
                        df if run_length == 1 else self.runs(spark, first, batch_id)
                    ),
                    run_path,
                )
            run_length *= self.fan_in

    def runs(
        self, spark: SparkSession, first: int = 0, last: float = math.inf
    ) -> DataFrame | None:
        """Read the committed runs in a batch range without merging; return None if none exist."""
        names = (
            name for name in list_entry_names(spark, self.folder) if name[0].isdigit()
        )
        batch_ranges = (tuple(map(int, name.split("-"))) for name in names)
        selected_paths = []
        for start, end in sorted(
            batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            run_path = f"{self.folder}/{start}-{end}"
            if first <= start and end <= last and is_committed(spark, run_path):
                selected_paths.append(run_path)
                first = end + 1
        return spark.read.parquet(*selected_paths) if selected_paths else None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot. Raise ``MissingFilesError`` if no batch has been stored."""
        if (df := self.runs(spark)) is None:
            raise MissingFilesError(f"no batch has been stored in {self.folder}")
        return self.combine(df)
