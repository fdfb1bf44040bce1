"""Atomic writes of Parquet outputs.

Every change is a new folder, published atomically. Published files are never modified
or removed, so concurrent readers are unaffected and an interrupted job can safely be rerun.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.sources.folders import Folder


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType | None
) -> DataFrame:
    """Read Parquet folders into one DataFrame. `folders` may be empty if `schema` is given."""
    if schema is not None and not folders:
        return create_empty_df(spark, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*(folder.path for folder in folders))


def repartition_by_group(
    df: DataFrame, group: Column, num_partitions: Mapping, salt: Column
) -> DataFrame:
    """Repartition so that each value of `group` gets `num_partitions[value]` dedicated partitions.

    The integer column `salt` selects a row's partition within its group.
    """
    if not num_partitions:
        return df
    *offsets, total = accumulate(num_partitions.values(), initial=0)
    index = (F.array_position(F.lit([*num_partitions]), group) - 1).cast("int")
    offset, count = (
        F.get(F.lit(array), index) for array in (offsets, [*num_partitions.values()])
    )
    return df.repartitionById(total, (offset + F.pmod(salt, count)).cast("int"))


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back. Fails if `path` exists."""
    spark = df.sparkSession
    with Folder(spark, path).publish() as staging:
        df.write.mode("append").parquet(staging.path)
    return spark.read.schema(df.schema).parquet(path)


def create_catalog_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Write `df` under `location` as the new catalog table `name`. Fails if the table exists.

    Each attempt writes to a unique subfolder, then publishes it by registering it in the catalog.
    This needs no folder rename, so it is atomic on any object store.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"the table {name} already exists")
    path = (Folder(spark, location) / uuid4().hex).uri()
    df.write.parquet(path)
    return spark.catalog.createTable(name, path, "parquet", df.schema)


class NumberedFolders:
    """The subfolders `<label>=0`, `<label>=1`, ... of a path: loads, batches or versions.

    Each can hold several datasets, such as rows and their log, that are published together.
    """

    def __init__(self, spark: SparkSession, path: str, label: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.label = label

    def __getitem__(self, number: int) -> Folder:
        return self.root / f"{self.label}={number}"

    def numbers(self) -> list[int]:
        """Return the published folder numbers in ascending order."""
        entries = (name.partition("=") for name in self.root.names())
        return sorted(
            int(number) for label, _, number in entries if label == self.label
        )

    def latest(self) -> Folder:
        """Return the folder with the highest number."""
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"{self.root.path} holds no {self.label} yet")
        return self[numbers[-1]]

    def next_number(self) -> int:
        """Return the highest published number plus one, or 0 if there is none."""
        return max(self.numbers(), default=-1) + 1

    def publish_next(self) -> AbstractContextManager[Folder]:
        """Stage the next folder and publish it on exit. If two runs race to do so, one fails."""
        return self[self.next_number()].publish()

    def read(self, dataset: str, schema: StructType | None = None) -> DataFrame:
        """Read one dataset from all published folders. `schema` is required if there are none."""
        return read_folders(
            self.spark, [self[n] / dataset for n in self.numbers()], schema
        )
