"""What the corpus operators share: running Python on slices of rows, word caches, stored steps."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivulet.session import new_work_folder

#: Rows handled at once inside a task; bounds the Python objects alive at any time.
SLICE_ROWS = 256


#: The step this Python worker served last, and what it had set up for it.
_prepared: dict[str, Callable] = {}


def _once(step: str, begin: Callable[[], Callable]) -> Callable:
    if step not in _prepared:
        _prepared.clear()
        gc.collect()  # models whose parts refer to each other would stay beside the new ones
        _prepared[step] = begin()
    return _prepared[step]


def map_slices(df: DataFrame, begin: Callable[[], Callable[[pa.RecordBatch], dict]],
               schema: str) -> DataFrame:
    """Turn slices of rows into columns of ``schema``.

    ``begin`` returns the function applied to every slice.  Models and caches it sets up
    serve all tasks of this step that one Python worker runs.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    step = uuid.uuid4().hex

    def run(batches):
        work = _once(step, begin)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield pa.RecordBatch.from_pydict(work(batch.slice(start, SLICE_ROWS)), schema=arrow)

    return df.mapInArrow(run, schema)


def filter_slices(df: DataFrame, column: str,
                  begin: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """Keep the rows whose ``column`` value the function made by ``begin`` accepts.

    All columns pass through unchanged and no row moves between tasks.
    """
    step = uuid.uuid4().hex

    def run(batches):
        accept = _once(step, begin)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                kept = accept(part.column(part.schema.get_field_index(column)).to_pylist())
                yield part.filter(pa.array(kept, pa.bool_()))

    return df.mapInArrow(run, df.schema)


def replace_slices(df: DataFrame, column: str, target: str,
                   begin: Callable[[], Callable[[list], list[str | None]]]) -> DataFrame:
    """Set the text column ``target`` to what the function made by ``begin`` says about ``column``.

    Rows for which it says None go; all other columns pass through unchanged.
    """
    step = uuid.uuid4().hex
    place, source = df.columns.index(target), df.columns.index(column)

    def run(batches):
        said = _once(step, begin)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                values = pa.array(said(part.column(source).to_pylist()), part.schema.field(place).type)
                columns = [values if i == place else part.column(i) for i in range(part.num_columns)]
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(values.is_valid())

    return df.mapInArrow(run, df.schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


class WordCache(dict):
    """Remembers ``compute(word)``; ``trim`` empties it once it holds too many characters."""

    def __init__(self, compute: Callable, max_chars: int = 4_000_000):
        super().__init__()
        self.compute = compute
        self.max_chars = max_chars
        self.chars = 0

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        self.chars += len(word) + 16
        return value

    def trim(self) -> None:
        if self.chars > self.max_chars:
            self.clear()
            self.chars = 0


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows once to the shared work folder and continue from the written table.

    Later steps then neither recompute it nor depend on an executor that may be lost.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
