"""Running Arrow-batched Python over a text column, and landing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedlake.session import fresh_dir

SLICE_BYTES = 8 << 20
ROWS_PER_BATCH = "1000"


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def land(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> None:
    """Texts may be long, so batches sent to Python hold few rows."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def text_slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of at most ``SLICE_BYTES`` of text (or one row), with the texts as UTF-8; null is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = [t or b"" for t in batch.column(batch.schema.names.index(text)).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if i > start and size + len(t) > SLICE_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        yield batch.slice(start), texts[start:]


def with_text_columns(df: DataFrame, make: Callable[[], Callable], fields: list[T.StructField],
                      text: str = "text") -> DataFrame:
    """``df`` plus columns computed from its whole texts.

    ``make`` is called once per task and returns a function from (texts, batch)
    to a list of value lists, one per field.  A field replaces an input column
    of the same name, whatever its case.
    """
    new = {f.name.lower() for f in fields}
    kept = [(i, f) for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    schema = T.StructType([f for _, f in kept] + fields)
    types = [to_arrow_type(f.dataType) for f in fields]
    small_batches(df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch, texts in text_slices(batches, text):
            values = compute(texts, batch)
            arrays = [batch.column(i) for i, _ in kept]
            arrays += [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def field(name: str, kind: str) -> T.StructField:
    """A nullable field from a short type such as ``long`` or ``array<string>``."""
    return T.StructField(name, T._parse_datatype_string(kind) if "<" in kind else SIMPLE[kind], True)


SIMPLE = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
          "boolean": T.BooleanType(), "binary": T.BinaryType()}
