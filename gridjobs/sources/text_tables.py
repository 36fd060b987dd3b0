"""Headed text files whose columns are found by name, in any order.

Users edit such files by hand, so each file's own header says where its columns
are, further columns are ignored, and a file or cell that does not fit its
declaration stops the job with a message that names it. Files hold
comma-separated cells; a cell with commas, quotes or line breaks stands in double
quotes. An empty cell is null, "" is empty text, and the items of a list are
joined with '|'.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The path, without scheme and host, of the file that a row comes from.
FILE = "_file"

# So many columns beyond the declared ones may stand in a file.
FURTHER_COLUMNS = 12

TEXT_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_GLOB = re.compile(r"([{}\[\]*?\\])")


def plain_path(path: str) -> str:
    """A path without scheme, host and trailing slash."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


def read_text_table(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """The declared columns of headed text files or folders of them, and their FILE.

    A file without one of the columns, a row longer than its header and a cell that
    does not fit its column's type are errors once they are read."""
    if not paths:
        return spark.createDataFrame([], StructType([*schema.fields, StructField(FILE, StringType())]))
    cells = StructType([StructField(f"c{i}", StringType()) for i in range(len(schema) + FURTHER_COLUMNS + 1)])
    # A file is read whole by one task (multiLine), its header first.
    # Only a mark for nulls that is not empty text keeps the two apart.
    rows = (spark.read.schema(cells).options(**TEXT_FORMAT, header=False, multiLine=True, nullValue="\0")
            .csv([_GLOB.sub(r"\\\1", path) for path in paths]).select(F.col("_metadata.file_path"), *cells.fieldNames()))
    names = schema.fieldNames()
    found = rows.mapInArrow(_by_header(names), StructType([StructField(c, StringType()) for c in (FILE, *names)]))
    return found.select(*(_typed(field).alias(field.name) for field in schema.fields), FILE)


def _by_header(names: list[str]):
    """Picks the named columns of every file by the file's first row."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file, places, width = None, "", [], 0
        for batch in batches:
            paths = batch.column(0)
            starts = [0, *(i + 1 for i in pc.indices_nonzero(pc.not_equal(paths[1:], paths[:-1])).to_pylist())]
            for start, end in zip(starts, [*starts[1:], len(paths)]):
                part = batch.slice(start, end - start)
                if paths[start].as_py() != current:
                    current = paths[start].as_py()
                    file = plain_path(unquote(current))
                    header = [part.column(i)[0].as_py() for i in range(1, part.num_columns)]
                    width = max((i for i, name in enumerate(header) if name is not None), default=-1) + 1
                    places = _places(file, header, names)
                    part = part.slice(1)
                if width == part.num_columns - 1:
                    raise ValueError(f"{file}: more than {FURTHER_COLUMNS} columns beyond {', '.join(names)}")
                if any(part.column(i).null_count < len(part) for i in range(width + 1, part.num_columns)):
                    raise ValueError(f"{file}: a row has more cells than the header")
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(part), pa.string()), *(part.column(1 + i) for i in places)], [FILE, *names])

    return pick


def _places(file: str, header: list[str | None], names: list[str]) -> list[int]:
    known = [(name or "").removeprefix("﻿").strip() for name in header]
    missing = [name for name in names if name not in known]
    if missing:
        raise ValueError(f"{file}: no column {', '.join(missing)}")
    return [known.index(name) for name in names]


def _typed(field: StructField) -> Column:
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, ArrayType):
        return F.when(text == "", F.array().cast(field.dataType)).otherwise(F.split(text, r"\|").cast(field.dataType))
    value = text.try_cast(field.dataType)
    wrong = F.concat(F.col(FILE), F.lit(f": column {field.name} takes {field.dataType.simpleString()}, not '"), text, F.lit("'"))
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(wrong)).otherwise(value)


def text_cells(table: DataFrame) -> DataFrame:
    """A table with every column as the text of its cells, to be written with TEXT_FORMAT."""
    def cell(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType):
            return F.array_join(field.name, "|")
        if field.dataType.typeName() == "timestamp":
            return F.date_format(field.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        return F.col(field.name).cast("string")

    return table.select(*(cell(field).alias(field.name) for field in table.schema.fields))


def write_text_table(table: DataFrame, path: str) -> None:
    """A folder of headed text files that read_text_table reads back unchanged."""
    text_cells(table).write.options(**TEXT_FORMAT, header=True).csv(path)
