"""CSV readers and writers for the retailer's export and the sales team's call list."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, lit, shiftleft, struct
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.errors import MissingInputError, OutputConflictError, SchemaError
from tillsight.functions.amounts import money_as_double
from tillsight.operators.ingest import validate_header, source_column
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.ordering import (
    ROW_INDEX_BITS,
    row_index_in_partition,
    with_global_rank,
)
from tillsight.settings import SourceSettings
from tillsight.sources.files import HadoopPath

# Standard CSV: quotes are escaped by doubling; backslashes and surrounding spaces are preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches a line in which every quoted field is closed and no unquoted field contains a quote.
_COMPLETE_RECORD_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,|\z))*+\z'

# (column name, data type, CSV header) for each call list column.
CALL_LIST_LAYOUT = (
    ("risk_rank", "bigint", "Rank"),
    ("customer_id", "string", "Customer"),
    ("segment", "string", "Segment"),
    ("region", "string", "Region"),
    ("churn_probability", "double", "Churn prob."),
    ("recency_days", "bigint", "Days silent"),
    ("frequency", "bigint", "Orders"),
    ("revenue_365d", "double", "TTM revenue ({currency})"),
    ("monetary", "double", "Lifetime ({currency})"),
)


def build_string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.options(**CSV_DIALECT).csv(path, mode=mode, header=True)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or a directory's first file, without reading rows."""
    try:
        return (
            spark.read.options(**CSV_DIALECT)
            .csv(path, header=True, multiLine=True)
            .columns
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"There is no CSV export at {path}.") from error
        raise


def read_raw_header(spark: SparkSession, path: str) -> list[str]:
    """Return a file's header fields verbatim, without triggering a Spark job."""
    with closing(HadoopPath(spark, path).lines()) as lines:
        records = csv.reader(line.removeprefix("\N{BYTE ORDER MARK}") for line in lines)
        try:
            return next(filter(None, records), [])
        except csv.Error:
            return []


def read_validated_header(spark: SparkSession, source: SourceSettings) -> list[str]:
    """Return the export's column names. Raise if it is missing or does not match the mapping."""
    if not source.path:
        raise MissingInputError("The settings name no CSV export under source.path.")
    header = read_header(spark, source.path)
    validate_header(header, source.columns)
    if source.sequence_column not in (None, *header):
        raise SchemaError(
            f"The header lacks {source.sequence_column!r}. It has {header}."
        )
    return header


def _piece() -> Column:
    return struct("_metadata.file_path", "_metadata.file_block_start").alias("_piece")


@dataclass(frozen=True)
class _ScanSpec:
    """A scan's file filter, multiline flag (``whole``) and repartition count (``spread``)."""

    files: Column
    whole: bool
    spread: int = 0


class CsvReader:
    """Read CSV files that share a schema with as much parallelism as their content allows.

    A file is splittable unless a field contains a line break. If ``multiline`` is unset, a text
    scan detects this per file. A non-splittable file is parsed by a single task and, if large,
    repartitioned immediately afterwards.
    """

    def __init__(
        self, spark: SparkSession, paths: str | list[str], multiline: bool | None = None
    ) -> None:
        self._spark, self._paths = spark, paths
        self._scans = (
            self._plan_scans()
            if multiline is None
            else [_ScanSpec(lit(True), multiline)]
        )

    def cells(self, columns: list[str], **options: object) -> DataFrame:
        """Return the data rows with all columns as strings."""
        return self._placed_cells(columns, options).drop("_piece", "_place")

    def numbered_cells(
        self, columns: list[str], number: str, **options: object
    ) -> DataFrame:
        """Return the data rows with a sequence column ``number``, increasing by file path and row.

        The high bits hold the rank of the file split, and the low bits hold the row index
        within the partition.
        """

        def list_splits(scan: _ScanSpec) -> DataFrame:
            reader = self._spark.read.format("binaryFile" if scan.whole else "text")
            return reader.load(self._paths).filter(scan.files).select(_piece())

        splits = reduce(DataFrame.union, map(list_splits, self._scans))
        ranked_splits, _ = with_global_rank(splits.distinct(), "_piece_rank", "_piece")
        return (
            skew_aware_join(
                self._placed_cells(columns, options),
                ranked_splits,
                ["_piece"],
                spread_by="_place",
            )
            .withColumn(
                number, shiftleft("_piece_rank", ROW_INDEX_BITS) + col("_place")
            )
            .drop("_piece", "_piece_rank", "_place")
        )

    def _placed_cells(
        self, columns: list[str], options: dict[str, object]
    ) -> DataFrame:
        def read_scan(scan: _ScanSpec) -> DataFrame:
            reader = self._spark.read.schema(build_string_schema(columns)).options(
                **CSV_DIALECT, **options
            )
            df = reader.csv(self._paths, header=True, multiLine=scan.whole).filter(
                scan.files
            )
            df = df.select("*", _piece(), row_index_in_partition().alias("_place"))
            return (
                df.repartition(scan.spread, "_piece", "_place") if scan.spread else df
            )

        return reduce(DataFrame.union, map(read_scan, self._scans))

    def _plan_scans(self) -> list[_ScanSpec]:
        """Group files into scans. Collects only one row per file, like any scan's file listing."""
        file_path = col("_metadata.file_path")
        line = col("value")
        has_incomplete_record = bool_or(
            line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
        )
        last_offset = F.max("_metadata.file_block_start")
        split_size = F.max("_metadata.file_block_length")
        by_file = self._spark.read.text(self._paths).groupBy(file_path)
        file_stats = by_file.agg(
            has_incomplete_record, floor(last_offset / split_size) + 1
        ).collect()

        multiline_files = {
            path: n_splits
            for path, is_multiline, n_splits in file_stats
            if is_multiline
        }
        scans = (
            [_ScanSpec(~file_path.isin(*multiline_files), False)]
            if len(multiline_files) < max(len(file_stats), 1)
            else []
        )
        if small_files := [
            path for path in multiline_files if multiline_files[path] == 1
        ]:
            scans.append(_ScanSpec(file_path.isin(small_files), True))
        if large_files := [
            path for path in multiline_files if multiline_files[path] > 1
        ]:
            scans.append(
                _ScanSpec(
                    file_path.isin(large_files),
                    True,
                    sum(map(multiline_files.get, large_files)),
                )
            )
        return scans


def read_export(spark: SparkSession, source: SourceSettings) -> DataFrame:
    """Read the export as string columns with their source names, and add ``row_seq``.

    The header is validated against the mapping eagerly. For a directory, executors check each
    file's header against it at read time; see :func:`stray_headers_explained`.
    """
    header = read_validated_header(spark, source)
    is_single_file = len(spark.read.text(source.path).inputFiles()) == 1
    options = {"columnPruning": False, "enforceSchema": is_single_file}
    reader = CsvReader(spark, source.path, source.multiline)
    if not source.sequence_column:
        return reader.numbered_cells(header, "row_seq", **options)
    row_seq = source_column(source.sequence_column).cast("long")
    return reader.cells(header, **options).withColumn("row_seq", row_seq)


@contextmanager
def stray_headers_explained(
    spark: SparkSession, source: SourceSettings
) -> Iterator[None]:
    """Re-raise an executor's CSV header mismatch as an error that lists the columns."""
    try:
        yield
    except Py4JJavaError as error:
        path_match = re.search(r"while reading file (\S+)\. ", str(error))
        if not path_match or "CSV header" not in str(error):
            raise
        path = path_match.group(1)
        header = read_header(spark, path)
        validate_header(header, source.columns)
        raise SchemaError(
            f"{path} has another header than the rest: {header}."
        ) from error


def write_call_list(
    call_list: DataFrame, output_dir: str, scored_on: date | None, currency: str
) -> str:
    """Export a sorted call list and return its path. Part file names preserve the sort order."""
    path = f"{output_dir}/at_risk_customers_{scored_on}.csv"
    if HadoopPath(call_list.sparkSession, path).exists():
        raise OutputConflictError(
            f"{path} has been exported already; choose another folder."
        )
    output_columns = [
        col(name).alias(header.format(currency=currency))
        for name, _, header in CALL_LIST_LAYOUT
    ]
    write_csv(money_as_double(call_list).select(*output_columns), path)
    return path


def read_call_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported call list, adding each row's ``list_position`` in file order."""
    headers = read_header(spark, path)
    typed_columns = [
        source_column(header).cast(data_type).alias(name)
        for header, (name, data_type, _) in zip(headers, CALL_LIST_LAYOUT, strict=True)
    ]
    numbered_rows = CsvReader(spark, path, multiline=True).numbered_cells(
        headers, "_order"
    )
    call_list, _ = with_global_rank(numbered_rows, "list_position", "_order")
    return call_list.select("list_position", *typed_columns)
