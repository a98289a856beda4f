"""Helpers for applying vectorized functions to documents and joining the results back to their rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.operators.joins import join_null_safe

# Texts are processed in chunks of about this many bytes to bound the size of intermediate arrays.
CHUNK_BYTES = 1 << 20

# Each Arrow batch sent to Python has several copies in off-heap memory. Spark's default is 16 times this size.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Join key for matching results to rows. The hash distinguishes rows with the same id but different texts.
ROW_KEY = ("doc_id", "text_hash")

# Maximum number of 64-bit rows in the bitmap that :func:`drop_rows` broadcasts.
_BITMAP_CELLS = 1 << 20


def text_hash(text: str = "text") -> Column:
    """Return the ``text_hash`` column of :data:`ROW_KEY`."""
    return F.xxhash64(text).alias("text_hash")


def prepare_text_column(docs: DataFrame) -> Column:
    """Return ``text`` cast to string, and limit the session's Arrow batch size unless it is already configured."""
    if docs.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return F.col("text").cast("string")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield small chunks of consecutive rows and their texts, with nulls as empty strings. Texts are never split."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(texts)]):
            yield batch[start:end], texts[start:end]


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Mapping],
    schema: str,
    *passthrough_cols: Column | str
) -> DataFrame:
    """Apply ``func`` to each chunk of texts and return ``passthrough_cols`` followed by the ``schema`` columns.

    ``func`` returns a mapping from column name to one value per text. To emit any number of rows per text, it
    also returns an ``owner`` entry with the index of the source text for each output row.
    """
    input_df = docs.select(*passthrough_cols, prepare_text_column(docs))
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            results, passthrough_arrays = func(texts), chunk.columns[:-1]
            if "owner" in results:
                passthrough_arrays = [
                    column.take(results["owner"]) for column in passthrough_arrays
                ]
            result_arrays = [
                pa.array(results[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(
                passthrough_arrays + result_arrays,
                chunk.schema.names[:-1] + arrow_schema.names,
            )

    return input_df.mapInArrow(
        map_batches,
        StructType(input_df.schema.fields[:-1] + result_schema.fields).toNullable(),
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.StringArray], np.ndarray]
) -> DataFrame:
    """Keep the rows whose text satisfies ``predicate``, without a shuffle."""

    @F.arrow_udf("boolean")
    def apply_predicate(column: pa.Array) -> pa.Array:
        masks = [
            predicate(texts)
            for _, texts in iter_text_chunks([pa.record_batch({"text": column})])
        ]
        return pa.array(np.concatenate([np.zeros(0, bool), *masks]))

    return docs.where(apply_predicate(prepare_text_column(docs)))


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on :data:`ROW_KEY`. Each document is wrapped in a ``doc`` struct to avoid column name collisions."""
    return join_null_safe(_wrap_docs(docs), results, ROW_KEY, how)


def drop_rows(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :data:`ROW_KEY` is in ``keys_to_drop``, a small materialized table.

    A broadcast bitmap of hashed keys lets most rows skip the shuffle. Only possible matches are anti-joined.
    """
    key_hash = F.xxhash64(F.col("doc_id").cast("string"), "text_hash")
    cell = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_CELLS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys_to_drop.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    joined = (
        _wrap_docs(docs)
        .withColumn("cell", cell)
        .join(F.broadcast(bitmap), "cell", "left")
    )
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0
    false_positives = join_null_safe(
        joined.where(is_candidate), keys_to_drop, ROW_KEY, "left_anti"
    )
    return joined.where(~is_candidate).unionByName(false_positives).select("doc.*")


def _wrap_docs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_hash(), F.struct("*").alias("doc"))
