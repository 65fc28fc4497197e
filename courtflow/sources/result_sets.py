"""Tabular feed responses: named headers plus positional row cells.

A tabular response carries ``resultSets[0]`` with ``headers`` (column names
in a response-specific order) and ``rowSet`` (one array of cells per row, in
that order).  Decoding names each cell by its own response's headers, keeps
the row position, and casts to a declared schema.  Numbers may arrive as
text such as ``1.610612737E9``, so integers are read through double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SET = T.StructType(
    [
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("rowSet", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
PAYLOAD_SCHEMA = T.StructType([T.StructField("resultSets", T.ArrayType(RESULT_SET))])

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _cell(value: F.Column, field: T.StructField) -> F.Column:
    if isinstance(field.dataType, _INTEGRAL):
        return value.try_cast("double").try_cast(field.dataType).alias(field.name)
    if isinstance(field.dataType, T.StringType):
        return value.alias(field.name)
    return value.try_cast(field.dataType).alias(field.name)


def decode_result_sets(
    payloads: DataFrame, schema: T.StructType, keep: list[str] | None = None, positions: str | None = None
) -> DataFrame:
    """One typed row per response row, with ``row_pos``.

    ``payloads`` has a ``resultSets`` column; the first result set is used.
    Header names match schema fields case-insensitively.  A response with
    repeated header names, or a row whose cell count differs from the header
    count, is rejected whole and yields no rows; an empty row set yields none.
    ``keep`` lists payload columns (such as a response id) to carry along.
    ``row_pos`` is the row's place in its response, or what the payload's array
    column ``positions`` gives for that place.

    Where a response has each column is found once for all of its rows.
    """
    keep = list(keep or [])
    rs = F.get(F.col("resultSets"), 0)
    headers = F.transform(rs["headers"], lambda h: F.lower(h))
    rows = rs["rowSet"]
    width = F.size(rs["headers"])
    well_formed = (F.size(F.array_distinct(headers)) == width) & F.forall(rows, lambda r: F.size(r) == width)
    given = [F.col(positions).alias("_positions")] if positions else []
    valid = payloads.select(*keep, headers.alias("_headers"), rows.alias("_rows"), *given).where(
        F.coalesce(well_formed, F.lit(False))
    )
    places = F.inline(F.arrays_zip("_positions", "_rows")) if positions else F.posexplode("_rows")
    column = F.map_from_arrays("_headers", F.transform("_headers", lambda _, i: i))
    found = valid.withColumn("_at", F.struct(*[column[f.name].alias(f.name) for f in schema.fields]))
    exploded = found.select(*keep, "_at", places.alias("row_pos", "_cells"))
    cells = [_cell(F.get("_cells", F.col("_at")[f.name]), f) for f in schema.fields]
    return exploded.select(*keep, F.col("row_pos").cast("int"), *cells)
