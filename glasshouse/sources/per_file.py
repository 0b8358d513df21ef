"""Apply a file parser to a column of file contents in Arrow batches."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glasshouse.sources.tables import MEGABYTE, on_all_cores

_ROWS_PER_BATCH = 2_000


def parse_files(
    files: DataFrame,
    content_col: str,
    parser: Callable[..., list[tuple]],
    schema: str,
    **options: object,
) -> DataFrame:
    """Replace `content_col` with the rows returned by `parser(value, **options)`, which must match `schema`.

    All other columns are passed through and repeated on each of the file's output rows.
    """
    passthrough_schema = files.drop(content_col).schema
    parsed_schema = StructType.fromDDL(schema)
    passthrough_cols = passthrough_schema.names
    parsed_fields = list(to_arrow_schema(parsed_schema))
    # Pickle the parser's module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(inspect.getmodule(parser))

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        result = batch.select(passthrough_cols).take(source_indices)
        for field, values in zip(parsed_fields, zip(*rows)):
            result = result.append_column(field, pa.array(values, field.type))
        return result

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows = [], []
            for index, content in enumerate(batch.column(content_col)):
                file_rows = parser(content.as_py(), **options)
                source_indices += [index] * len(file_rows)
                rows += file_rows
                if len(rows) >= _ROWS_PER_BATCH:
                    yield build_output_batch(batch, source_indices, rows)
                    source_indices, rows = [], []
            if rows:
                yield build_output_batch(batch, source_indices, rows)

    return on_all_cores(files, 8 * MEGABYTE).mapInArrow(
        parse_batches, StructType([*passthrough_schema, *parsed_schema])
    )
