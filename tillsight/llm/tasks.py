"""Run NumPy code over texts inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillsight.llm.columns import text_or_empty
from tillsight.runtime import create_scratch_dir
from tillsight.sources.files import HadoopPath

# Intermediate arrays are tens of times larger than the text and are fastest when they fit in cache.
SLICE_BYTES = 2**20
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Make this library importable on the executors and limit the Arrow batch size.

    Spark's default suits narrow rows. Batches of texts and their output token ids would use
    hundreds of megabytes of off-heap memory. A limit already set on the session is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        _ship_library(spark)
        _prepared_contexts.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        directories = [("tillsight", resources.files("tillsight"))]
        for path, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    archive_path = (
        HadoopPath(spark, create_scratch_dir(spark, "library")) / "tillsight-tasks.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.path)


def slice_batch(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``max_bytes`` plus its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    compute: Callable[..., Mapping[str, object]], schema: str
) -> Callable[..., Column]:
    """Wrap ``compute`` in an Arrow UDF that returns a struct with the given DDL ``schema``.

    ``compute`` receives Arrow arrays: first the texts, with nulls replaced by empty strings, then
    any extra columns. It returns an array for each field.
    """
    prepare_session(SparkSession.active())
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for batch_slice in slice_batch(columns[0]):
            result = compute(*(column[batch_slice] for column in columns))
            arrays = [
                pa.array(result[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    return lambda text, *extra_cols: process_batch(text_or_empty(text), *extra_cols)


def select_document_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select ``doc_id`` and expand the fields of ``struct_col`` into top-level columns."""
    return docs.select("doc_id", struct_col.alias("result")).select(
        "doc_id", "result.*"
    )
