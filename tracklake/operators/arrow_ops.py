"""Building blocks for operators whose per-row work runs on Arrow batches.

``map_batches`` wraps ``DataFrame.mapInArrow``: the caller names the input
columns the batch function consumes and the schema of the columns it adds;
every other input column is carried through to each output row (the batch
function reports, per output row, which input row it came from).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tracklake.functions.binary import emit

# (source_row_index ndarray, list of new arrays in schema order)
Rows = tuple[np.ndarray, list[pa.Array]]
# fn(batch) -> its rows, at once or in parts
BatchFn = Callable[[pa.RecordBatch], Rows | Iterator[Rows]]


def ddl_fields(ddl: str) -> list[T.StructField]:
    """Fields of a ``'name type, ...'`` DDL string (parsed by Spark)."""
    return list(T.StructType.fromDDL(ddl).fields)


def column_names(ddl: str) -> list[str]:
    """Column names of a ``'name type, ...'`` DDL string, also inside tasks, where Spark's parser is out of reach."""
    while "<" in ddl:
        ddl = re.sub(r"<[^<>]*>", "", ddl)
    return [column.split()[0] for column in ddl.split(",")]


def map_batches(
    df: DataFrame,
    fn: BatchFn,
    added_ddl: str,
    consumed: tuple[str, ...],
    keep: list[str] | None = None,
) -> DataFrame:
    """Run ``fn`` over Arrow batches of ``df``.

    ``consumed`` columns are read by ``fn`` and dropped from the output; the
    ``keep`` columns (default: all others) are repeated on every output row,
    followed by the columns ``fn`` adds (``added_ddl``). A function that makes many
    rows of a batch yields them in parts, each of which is passed on before the next is made.
    """
    added = ddl_fields(added_ddl)
    added_names = {f.name for f in added}
    if keep is None:
        keep = [f.name for f in df.schema.fields if f.name not in consumed and f.name not in added_names]
    kept_fields = [df.schema[name] for name in keep]
    schema = T.StructType(kept_fields + added)
    arrow_schema = to_arrow_schema(schema)
    kept_types = [arrow_schema.field(i).type for i in range(len(kept_fields))]
    inputs = list(dict.fromkeys(keep + list(consumed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = fn(batch)
            for index, arrays in [made] if isinstance(made, tuple) else made:
                idx = pa.array(np.asarray(index, dtype=np.int64), type=pa.int64())
                carried = [batch.column(name).take(idx).cast(t) for name, t in zip(keep, kept_types)]
                new = [a.cast(arrow_schema.field(len(keep) + i).type) for i, a in enumerate(arrays)]
                yield from emit(carried + new, arrow_schema)

    return df.select(*inputs).mapInArrow(run, schema)
