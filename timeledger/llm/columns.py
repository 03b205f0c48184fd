"""Shared steps of the text operators: Arrow columns made in tasks, and tables written between stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.session import work_path

#: Bytes of text that one step of an array computation takes, whatever the size of an Arrow batch.
STEP_BYTES = 1 << 20


def with_arrow_columns(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], Sequence[pa.Array]]],
    fields: Sequence[T.StructField],
    drop: Sequence[str] = (),
) -> DataFrame:
    """``df`` with ``fields`` added, computed batch by batch in Python.

    ``make`` runs once per task and returns the function that maps a batch to
    the new columns. Columns named in ``drop``, and existing columns that have
    the name of a new one, are left out of the result.
    """
    new = {f.name for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name not in new and f.name not in drop]
    schema = T.StructType([df.schema.fields[i] for i in kept] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *step(batch)], names=names)

    return df.mapInArrow(run, schema)


def column_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def steps_of(texts: pa.Array, limit: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Runs of whole rows with about ``limit`` bytes of text each; a longer row makes its own run."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    This cuts the lineage, outlives lost executors, and gives the planner the
    true size of the table.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_case(text: Column) -> Column:
    """A-Z in lower case, every other letter as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def bounded_sample(df: DataFrame, by: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most of each value of ``by``, a label that a model is fitted for.

    A row is in the sample or not by the hash of its ``key`` alone, so the
    sample is the same in every run. Rows with a null ``by`` are never in it.
    """
    counts = df.filter(F.col(by).isNotNull()).groupBy(by).count().collect()
    if not counts:
        return df.limit(0)
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row[0], min(1.0, limit / row[1]))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003)) / 1_000_003
    return df.filter(drawn < F.coalesce(shares[F.col(by)], F.lit(0.0)))
