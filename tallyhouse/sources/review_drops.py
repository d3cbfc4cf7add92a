"""Read and write small CSV files of late-arriving and edited reviews, each with its own header."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    posexplode,
    size,
    substring_index,
    transform,
)

from tallyhouse.functions.csv_text import split_fields, split_records, unquote
from tallyhouse.functions.text import marker_to_null, parse_decimal
from tallyhouse.sources import filesystem
from tallyhouse.sources.tables import REVIEWS

# Session settings for reading many small files. By default, Spark launches one listing task per
# file and one read task per 32 files.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.files.openCostInBytes": "128k",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def write_review_files(review_files: DataFrame, output_dir: str) -> None:
    """Write each row's `content` to `<output_dir>/<file_id>.csv` from the executors.

    Each file is written to a temporary path and then renamed, so tasks can safely fail or rerun.
    """
    uri = filesystem.make_folder(review_files.sparkSession, output_dir).replace(
        "s3a:", "s3:", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(row["content"].encode())
                fs.move(temp_path, f"{root}/{row['file_id']}.csv")
            yield batch.select(["file_id"])

    written_ids = review_files.select("file_id", "content").mapInArrow(
        write_files, "file_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()


def read_review_files(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> DataFrame:
    """Read each CSV file as one row with `file_id` (parsed from the file name) and `content`."""
    reader = spark.readStream if streaming else spark.read
    files = reader.load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.csv"
    )
    file_id = substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    return files.select(file_id.alias("file_id"), col("content").cast("string"))


def parse_review_files(files: DataFrame) -> DataFrame:
    """Parse `content` into one `REVIEWS` row per CSV record, passing other columns through.

    Fields are matched by name against each file's header, and missing fields are null. Also adds
    `record_number` (zero-based within each file), `record` (the raw text) and `has_extra_fields`
    (whether the record has more fields than its header).
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    data_records = F.slice("records", 2, size("records"))
    positions = {
        f"place_of_{name}": array_position("header", name) for name in REVIEWS.columns
    }
    return (
        files.withColumn("records", split_records(col("content")))
        .withColumn("header", transform(split_fields(get("records", 0)), unquote))
        .withColumns({**positions, "width": size("header")})
        .select("*", posexplode(data_records).alias("record_number", "record"))
        .withColumn("fields", split_fields(col("record")))
        .select(
            *passthrough_columns,
            *(
                _parse_field(name, dtype).alias(name)
                for name, dtype in REVIEWS.types.items()
            ),
            "record_number",
            "record",
            (size("fields") > col("width")).alias("has_extra_fields"),
        )
    )


def _parse_field(name: str, dtype: str) -> Column:
    text = unquote(get("fields", col(f"place_of_{name}").cast("int") - 1))
    return parse_decimal(text) if dtype == "double" else marker_to_null(text)
