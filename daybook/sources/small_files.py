"""Write, list and read large numbers of small Parquet files on a file system mounted on all executors.

Spark's file source keeps every file's status on the driver and creates a Hadoop reader or writer per file,
which costs far more than processing a few rows. Here Spark still distributes the rows and paths, but tasks open
the files with Arrow and the driver holds neither. Pass folders as returned by :func:`files.get_mounted_path`.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.operators.spread import repartition_by_keys

# In partition paths, Spark percent-encodes these characters and uses one placeholder for nulls and empty strings.
ESCAPE_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_BATCH_ROWS = 10_000


def write_partitions(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write one Snappy Parquet file per partition to the new ``folder``, using Spark's partition naming."""
    data_columns = [name for name in df.columns if name not in partition_by]
    schema = to_arrow_schema(df.select(*data_columns).schema)
    file_name = f"part-{uuid.uuid4().hex}.snappy.parquet"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every task attempt renames its temp file to the same final name, so retries do not duplicate rows.
        temp_name = f".draft-{uuid.uuid4().hex}"
        for path, chunks in groupby(
            _split_by_partition(batches, partition_by), key=itemgetter(0)
        ):
            partition_dir = f"{folder}/{path}"
            os.makedirs(partition_dir, exist_ok=True)
            buffer = pa.BufferedOutputStream(
                pa.OSFile(f"{partition_dir}/{temp_name}", "wb"), 1 << 16
            )
            with buffer, pq.ParquetWriter(
                buffer,
                schema,
                compression="snappy",
                use_dictionary=False,
                store_schema=False,
                write_page_checksum=True,
            ) as writer:
                for _, chunk in chunks:
                    writer.write_batch(chunk)
            os.replace(f"{partition_dir}/{temp_name}", f"{partition_dir}/{file_name}")
        return iter(())

    normalized_df = df.withColumns(
        {name: F.nullif(F.col(name).cast("string"), F.lit("")) for name in partition_by}
    )
    sorted_df = repartition_by_keys(
        normalized_df.fillna(NULL_PARTITION_NAME, list(partition_by)), partition_by
    ).sortWithinPartitions(*partition_by)
    sorted_df.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()


def list_files(
    spark: SparkSession, folder: str, within: str | None = None
) -> DataFrame:
    """List data files recursively on the executors. Each ``path`` is relative to ``folder``, with a leading slash.

    If ``within`` is set, search only the subfolder with that name in each top-level folder.
    """

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_path_batches(
            f"/{entry.name}" for entry in _iter_visible_entries(folder)
        )

    def list_leaf_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = (path for batch in batches for path in batch["path"].to_pylist())
        if within:
            prefixes = (
                f"{prefix}/{within}"
                for prefix in prefixes
                if _exists(f"{folder}{prefix}/{within}")
            )
        return _iter_path_batches(
            path.removeprefix(folder)
            for prefix in prefixes
            for path in _iter_data_files(folder + prefix)
        )

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "path string"
    )
    return repartition_by_keys(
        repartition_by_keys(top_level_df, ["path"]).mapInArrow(
            list_leaf_files, "path string"
        ),
        ["path"],
    )


def extract_partition_value(column_name: str) -> Column:
    """Extract and decode the value of partition column ``column_name`` from the ``path`` column."""
    escaped = F.nullif(
        F.regexp_extract("path", f"/{column_name}=([^/]*)/", 1),
        F.lit(NULL_PARTITION_NAME),
    )
    # Unlike in URL encoding, "+" is a literal, and so is a "%" that does not start an escape sequence.
    return F.url_decode(
        F.replace(
            F.regexp_replace(escaped, r"%(?!\p{XDigit}{2})", "%25"),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


def sample_file_per_schema(files_df: DataFrame, folder: str) -> list[str]:
    """Read the footer of every listed file and return one path per distinct schema."""

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = [
                _read_footer_schema(folder + path) for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pydict(
                {"path": batch["path"], "schema": pa.array(schemas, pa.string())}
            )

    schemas_df = files_df.select("path").mapInArrow(
        read_schemas, "path string, schema string"
    )
    return sorted(
        row.path
        for row in schemas_df.groupBy("schema")
        .agg(F.min("path").alias("path"))
        .collect()
    )


def read_files(files_df: DataFrame, folder: str, schema: str) -> DataFrame:
    """Read the listed files with ``schema``, passing through all columns of ``files_df`` except ``path``."""
    data_schema = StructType.fromDDL(schema)
    passthrough_schema = files_df.drop("path").schema
    target_schema = to_arrow_schema(data_schema)

    def combine_chunks(
        file_batch: pa.RecordBatch, chunks: list[tuple[int, pa.RecordBatch]]
    ) -> list[pa.RecordBatch]:
        file_indices = np.repeat(
            [index for index, _ in chunks], [chunk.num_rows for _, chunk in chunks]
        )
        try:
            table = _conform_to_schema([chunk for _, chunk in chunks], target_schema)
        except pa.ArrowException:
            # Retry each chunk separately so that the error names the incompatible file.
            for index, chunk in chunks:
                with _annotate_read_errors(folder + file_batch["path"][index].as_py()):
                    _conform_to_schema([chunk], target_schema)
            raise
        for name in passthrough_schema.names:
            table = table.append_column(name, file_batch[name].take(file_indices))
        return table.to_batches()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            chunks, n_rows = [], 0
            for index, path in enumerate(file_batch["path"].to_pylist()):
                for chunk in _read_file(folder + path):
                    chunks.append((index, chunk))
                    n_rows += chunk.num_rows
                    if n_rows >= _BATCH_ROWS:
                        yield from combine_chunks(file_batch, chunks)
                        chunks, n_rows = [], 0
            if chunks:
                yield from combine_chunks(file_batch, chunks)

    return files_df.mapInArrow(
        read_batches,
        StructType(data_schema.fields + passthrough_schema.toNullable().fields),
    )


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], partition_by: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(partition path, batch)`` for each run of consecutive rows with the same partition key."""
    for batch in batches:
        data_columns = [name for name in batch.schema.names if name not in partition_by]
        is_run_start = np.arange(batch.num_rows) == 0
        for name in partition_by:
            is_run_start[1:] |= pc.not_equal(
                batch[name][1:], batch[name][:-1]
            ).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(is_run_start)
        data = batch.select(data_columns)
        keys = batch.select(list(partition_by)).take(starts).to_pylist()
        for key, start, end in zip(keys, starts, [*starts[1:], batch.num_rows]):
            yield "/".join(
                f"{name}={_escape_partition_value(value)}"
                for name, value in key.items()
            ), data.slice(start, end - start)


def _escape_partition_value(value: str) -> str:
    return re.sub(ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value)


def _iter_path_batches(paths: Iterator[str]) -> Iterator[pa.RecordBatch]:
    while batch_paths := list(islice(paths, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pydict({"path": batch_paths})


def _exists(path: str) -> bool:
    """Like ``os.path.exists``, but raise on permission errors so that data is never silently skipped."""
    try:
        os.stat(path)
    except (FileNotFoundError, NotADirectoryError):
        return False
    return True


def _iter_visible_entries(folder: str) -> Iterator[os.DirEntry]:
    """Yield the entries in ``folder``, skipping the hidden and temporary ones that Spark's readers ignore."""
    with os.scandir(folder) as entries:
        for entry in entries:
            name = entry.name
            if not (
                name.startswith(".")
                or (name.startswith("_") and "=" not in name)
                or name.endswith("._COPYING_")
            ):
                yield entry


def _iter_data_files(path: str) -> Iterator[str]:
    if os.path.isdir(path):
        for entry in _iter_visible_entries(path):
            yield from _iter_data_files(entry.path)
    elif os.path.getsize(path):
        yield path


def _read_footer_schema(path: str) -> str:
    with pa.OSFile(path) as source:
        columns = pq.ParquetFile(source).schema
        return repr(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in columns
            ]
        )


def _read_file(path: str) -> Iterator[pa.RecordBatch]:
    with _annotate_read_errors(path), pa.OSFile(path) as source:
        parquet_file = pq.ParquetFile(
            source,
            pre_buffer=False,
            page_checksum_verification=True,
            coerce_int96_timestamp_unit="us",
        )
        yield from parquet_file.iter_batches(_BATCH_ROWS, use_threads=False)


def _conform_to_schema(
    batches: Iterable[pa.RecordBatch], target_schema: pa.Schema
) -> pa.Table:
    """Cast ``batches`` to ``target_schema`` and combine them into one table.

    As in Spark's reader, column names match case-insensitively and missing columns are filled with nulls.
    Cast setup dominates the cost for small files, so consecutive batches with the same schema are cast together.
    """
    tables = []
    for _, group in groupby(batches, key=attrgetter("schema")):
        table = pa.Table.from_batches(group)
        if table.schema != target_schema:
            columns_by_name = dict(
                zip(map(str.lower, table.schema.names), table.columns)
            )
            columns = [
                (
                    columns_by_name[name]
                    if name in columns_by_name
                    else pa.nulls(table.num_rows)
                )
                for name in target_schema.names
            ]
            table = pa.Table.from_arrays(columns, schema=target_schema)
        tables.append(table)
    return pa.concat_tables(tables).combine_chunks()


@contextmanager
def _annotate_read_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        error.add_note(f"while reading {path}")
        raise
