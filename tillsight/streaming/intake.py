"""Streaming ingestion and cleaning."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from tillsight.errors import SettingsError
from tillsight.functions.amounts import total
from tillsight.functions.documents import from_records
from tillsight.operators import cleaning
from tillsight.operators.ingest import coerce_types
from tillsight.runtime import cached, run_concurrently
from tillsight.schema import LINE_COLUMNS, REQUIRED_COLUMNS
from tillsight.sources.csv_files import CsvReader, read_raw_header, build_string_schema
from tillsight.sources.keyed_table import KeyedTable
from tillsight.sources.ledger import TABLE_BY_KIND
from tillsight.streaming.job import StreamJob
from tillsight.streaming.sightings import deduplicate_lines

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_REJECTED_FILES_SCHEMA = (
    "file string, columns_present array<string>, missing_required array<string>"
)


def csv_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each CSV file that arrives in a landing directory.

    Streaming the rows would require a fixed column count, so each batch reads its own files.
    """
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.schema(_BINARY_FILE_SCHEMA).load(folder).select("path")


class Ingest(StreamJob):
    """Appends the lines of each incoming CSV file in the canonical schema, exactly once.

    Each file is parsed using its own header, so column count and order may vary. A file missing a
    required column is recorded in ``refused_files`` without failing the stream.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.settings.source.sequence_column:
            raise SettingsError(
                "A streamed export needs source.sequence_column to order its rows."
            )
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        source = self.settings.source
        mapping = {"row_seq": source.sequence_column, **source.columns}
        files_by_layout = defaultdict(list)
        rejected_files = []
        # maxFilesPerTrigger bounds this collect. Spark repeats paths if a name looks like a glob.
        for (file,) in sorted(set(batch_df.collect())):
            header = read_raw_header(self.spark, file)
            column_indices = {
                name: header.index(raw_name)
                for name, raw_name in mapping.items()
                if raw_name in header
            }
            if missing := [
                name
                for name in ("row_seq", *REQUIRED_COLUMNS)
                if name not in column_indices
            ]:
                rejected_files.append((file, header, missing))
            else:
                files_by_layout[len(header), tuple(column_indices.items())].append(file)

        empty_df = from_records(
            self.spark, [], build_string_schema(["row_seq", *LINE_COLUMNS]).toDDL()
        )
        raw_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (
                self._mapped_cells(files, *layout)
                for layout, files in files_by_layout.items()
            ),
            empty_df,
        )
        lines = coerce_types(raw_df, source.timestamp_format)
        self.append(
            "lines",
            lines.withColumn("row_seq", lines.row_seq.try_cast("long")),
            batch_id,
        )
        self.append(
            "refused_files",
            from_records(self.spark, rejected_files, _REJECTED_FILES_SCHEMA),
            batch_id,
        )

    def _mapped_cells(
        self,
        files: list[str],
        num_columns: int,
        column_indices: tuple[tuple[str, int], ...],
    ) -> DataFrame:
        escaped_paths = [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", file) for file in files]
        raw_columns = [f"cell_{index}" for index in range(num_columns)]
        raw_df = CsvReader(
            self.spark, escaped_paths, self.settings.source.multiline
        ).cells(raw_columns)
        return raw_df.select(
            *(col(raw_columns[index]).alias(name) for name, index in column_indices)
        )

    def result(self) -> DataFrame:
        return self.appended("lines")

    def refused_files(self) -> DataFrame:
        return self.appended("refused_files")


class CleanLines(StreamJob):
    """Routes deduplicated lines to the sales or returns table and maintains the cleaning audit."""

    @property
    def _counts(self) -> KeyedTable:
        steps = range(1, len(self.policy.steps) + 1)
        aggregators = {"after_0": F.max, **{f"after_{step}": F.sum for step in steps}}
        return self.keyed_table("rule_counts", [], aggregators)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = deduplicate_lines(stream_df, self.policy).withColumn("copies", lit(1))
        running_count = stream_df.agg(count("*").alias("rows_read"))
        return lines.unionByName(running_count, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rows_read = batch_df.agg(total("rows_read")).first()[0]
            lines = cleaning.with_line_kind(
                batch_df.filter(isnull("rows_read")), self.policy
            )
            counts = cleaning.count_rows_after_steps(lines, self.policy).withColumn(
                "after_0", lit(rows_read).cast("long")
            )

            def append_kind(kind: str) -> None:
                kind_df = lines.filter(col("kind") == kind)
                output_df = kind_df.select("kind", *LINE_COLUMNS, "line_revenue")
                self.append(TABLE_BY_KIND[kind], output_df, batch_id)

            run_concurrently(
                self.spark,
                lambda: append_kind(cleaning.SALE),
                lambda: append_kind(cleaning.RETURN),
                lambda: self._counts.upsert(counts, batch_id),
            )

    def result(self) -> DataFrame:
        sales, returns = map(self.appended, TABLE_BY_KIND.values())
        return sales.unionByName(returns)

    def audit(self) -> DataFrame:
        """Return the number of rows each cleaning rule has dropped since the stream began."""
        return cleaning.build_cleaning_audit(self._counts.read(), self.policy)
