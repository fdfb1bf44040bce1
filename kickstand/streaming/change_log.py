"""An append-only change log for persisting streaming results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kickstand.sources.folders import Folder
from kickstand.sources.tables import NumberedFolders, read_folders

# The number of folders that are compacted into one.
FAN_IN = 10


@dataclass(frozen=True)
class ChangeLog:
    """A log stored under `part` in each batch folder. `merge` reduces it to the current rows.

    Each batch writes its own entries. Compaction is tiered: every tenth batch also writes the last
    ten merged, every hundredth the last hundred, and so on. The digits of the batch count thus
    determine the few folders to read, without a listing, and an entry is rewritten once per tier.
    """

    batches: NumberedFolders
    part: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def append(self, entries: DataFrame, staging: Folder, number: int) -> DataFrame:
        """Write a batch's entries to its staging folder and read them back."""
        entries.write.parquet(self._folder(staging, 1).path)
        stored = read_folders(
            self.batches.spark, [self._folder(staging, 1)], self.schema
        )
        span = _compaction_span(number + 1)
        if span > 1:
            compacted = self.merge(
                self.entries(number, first=number + 1 - span).union(stored)
            )
            compacted.write.parquet(self._folder(staging, span).path)
        return stored

    def entries(self, stop: int, first: int = 0) -> DataFrame:
        """Read the entries of batches `first` to `stop` (exclusive), not yet fully merged."""
        folders = []
        while stop > first:
            folders.append(self._folder(self.batches[stop - 1], _compaction_span(stop)))
            stop -= _compaction_span(stop)
        return read_folders(self.batches.spark, folders, self.schema)

    def _folder(self, batch_folder: Folder, span: int) -> Folder:
        return batch_folder / (
            self.part if span == 1 else f"{self.part}_of_last_{span}"
        )


def _compaction_span(batch_count: int) -> int:
    """Return how many batches to compact: the highest power of `FAN_IN` dividing `batch_count`."""
    span = 1
    while batch_count % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span
