"""Detects distinct schemas across a Parquet table's files, since Spark infers the schema from only one file."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tradeloom.shipping import ship_library


def pick_one_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return one file per distinct schema. Only the Parquet footers are read, on the executors."""
    if len(files) < 2:
        return list(files)
    ship_library(spark)
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    schemas_df = files_df.mapInArrow(_with_file_schemas, "file string, layout string")
    return sorted(
        file for _, file in schemas_df.groupBy("layout").agg(F.min("file")).collect()
    )


def _with_file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "layout",
            pa.array(map(_read_file_schema, batch["file"].to_pylist()), pa.string()),
        )


def _read_file_schema(file: str) -> str:
    try:
        filesystem, path = FileSystem.from_uri(file)
        return str(
            [
                (column.name, column.type)
                for column in pq.read_schema(path, filesystem=filesystem)
            ]
        )
    except (OSError, pa.ArrowException):
        # Treat a file that PyArrow cannot open as having a unique schema, so that Spark inspects it instead.
        return file
