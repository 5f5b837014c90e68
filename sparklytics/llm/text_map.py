"""Arrow-batched functions over a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 256


def map_texts(docs: DataFrame, text_col: str, keep: list[str],
              make: Callable[[], Callable[[str], tuple]], fields: str) -> DataFrame:
    """Apply a function of one text to every row.

    ``make`` is called once per task and returns the function; its tuple has
    one value for each of ``fields`` (a DDL list). Columns in ``keep`` come
    first in the result. A null text counts as empty.
    """
    def make_for_lists():
        describe = make()
        return lambda texts: [describe(text) for text in texts]

    return map_text_lists(docs, text_col, keep, make_for_lists, fields)


def map_text_lists(docs: DataFrame, text_col: str, keep: list[str],
                   make: Callable[[], Callable[[list[str]], list[tuple]]], fields: str
                   ) -> DataFrame:
    """Like ``map_texts`` with a function of a list of texts, for work on arrays.

    Only a few hundred texts are Python objects at any time, however large the
    Arrow batch is.
    """
    source = docs.select(*[F.col(c) for c in keep],
                         F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    added = T.StructType.fromDDL(fields)
    kept = T.StructType([f for f in source.schema.fields if f.name != "__text"])
    out_schema = T.StructType(kept.fields + added.fields)
    arrow_schema = to_arrow_schema(out_schema)
    width = len(kept.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = describe(part.column(width).to_pylist())
                values = [pa.array([r[i] for r in rows], arrow_schema.field(width + i).type)
                          for i in range(len(added.fields))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).cast(arrow_schema.field(i).type) for i in range(width)]
                    + values, schema=arrow_schema)

    return source.mapInArrow(run, out_schema)
