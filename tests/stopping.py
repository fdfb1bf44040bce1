"""Fault injection helpers that simulate job and task failures."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kickstand.sources.folders import Folder


@contextmanager
def stopped_before(name: str):
    """Make the block fail when the folder `name` is fully written but not yet published."""
    original_publish = Folder.publish

    @contextmanager
    def publish_or_fail(folder: Folder):
        with original_publish(folder) as staging:
            yield staging
            if folder.path.endswith(f"/{name}"):
                raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it reads its input."""

    def read_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")

    return rows.mapInArrow(read_then_fail, rows.schema)
