"""A container for the source tables, with readers for Parquet files and the Spark catalog."""

from collections.abc import Callable
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.errors import SchemaMismatchError
from tradeloom.folders import Folder
from tradeloom.sources.layouts import pick_one_file_per_schema
from tradeloom.sources.schemas import SOURCE_SCHEMAS

STREAM_BATCH_BYTES = 64 * 2**30


class Shop:
    """Provides the shop's tables by name, opening each lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **overrides: DataFrame) -> "Shop":
        """Return a new shop with the named tables overridden by the given DataFrames."""
        return Shop(lambda name: overrides[name] if name in overrides else self[name])


def get_table_path(source_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{source_dir}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, skipping schema inference and validation."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        get_table_path(source_dir, name)
    )


def read_checked_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table, raising if a declared column is missing or has the wrong type in any file."""
    df = read_table(spark, source_dir, name)
    for file in pick_one_file_per_schema(spark, df.inputFiles()):
        # A file in a partition directory needs basePath to pick up the partition columns from its path.
        is_single_file = file.endswith(get_table_path("", name))
        read_options = (
            {} if is_single_file else {"basePath": get_table_path(source_dir, name)}
        )
        actual_types = dict(
            spark.read.options(**read_options).parquet(unquote(file)).dtypes
        )
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in df.dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)} in {file}")
    return df


def open_shop(spark: SparkSession, source_dir: str, checked: bool = False) -> Shop:
    """Open the tables in ``source_dir``. If ``checked``, validate each table's schema on first access."""
    read = read_checked_table if checked else read_table
    return Shop(lambda name: read(spark, source_dir, name))


def open_catalog_shop(spark: SparkSession, namespace: str) -> Shop:
    """Open the tables in a Spark catalog namespace, conforming each to its declared schema."""
    return Shop(
        lambda name: spark.table(f"{namespace}.{name}").to(
            StructType.fromDDL(SOURCE_SCHEMAS[name])
        )
    )


def open_validated_shop(spark: SparkSession, source_dir: str) -> Shop:
    """Open the tables in ``source_dir`` with schema validation, failing fast if the directory does not exist."""
    if not Folder(spark, source_dir).exists():
        raise FileNotFoundError(f"the source {source_dir} cannot be reached")
    return open_shop(spark, source_dir, checked=True)


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Stream a source table as its files arrive, in micro-batches of about ``batch_bytes`` and at least one file."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, the file source skips files over a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(get_table_path(source_dir, f"{{{name}}}"))
