"""Constraint checks on built batches before they are loaded.

The stored tables declare primary keys, NOT NULL columns, foreign keys and
text widths.  Parquet enforces none of them, so a batch is checked here and
every breaking row is reported as ``(table_name, key_value, rule,
column_name)`` instead of failing half-way through a load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.schemas import TABLES

RESULT_COLUMNS = ("table_name", "key_value", "rule", "column_name")


def _rules(batch: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> tuple[DataFrame, list]:
    """``batch`` with a found flag per foreign key, and the row rules to test.

    Each foreign key becomes a left join against the parent's distinct keys
    with a found flag; parents are dimension tables, so Spark broadcasts
    them when they are under the size threshold and the batch is not
    shuffled for them.  Rules are ``(condition, rule, column)``, each pair
    of rule and column listed once.
    """
    spec = TABLES[table]
    flagged = batch
    checks: list[tuple[F.Column, str, str]] = []
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent not in parents or fk.column not in batch.columns:
            continue
        found = f"_fk{i}"
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(f"_pk{i}")).distinct()
        keys = keys.withColumn(found, F.lit(True))
        flagged = flagged.join(keys, F.col(fk.column) == F.col(f"_pk{i}"), "left")
        checks.append((F.col(fk.column).isNotNull() & F.col(found).isNull(), "foreign_key", fk.column))
    for col in spec.columns:
        if col.name not in batch.columns:
            continue
        if col.not_null:
            checks.append((F.col(col.name).isNull(), "not_null", col.name))
        if col.width is not None:
            checks.append((F.coalesce(F.length(col.name) > col.width, F.lit(False)), "width", col.name))
    seen: set[tuple[str, str]] = set()
    unique = []
    for cond, rule, column in checks:
        if (rule, column) not in seen:
            seen.add((rule, column))
            unique.append((cond, rule, column))
    return flagged, unique


def table_findings(batch: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule break of one batch, in one pass over it.

    Each row gets a bit mask of the row rules it breaks; one aggregation per
    key then yields the number of copies of the key (``duplicate_key`` when
    above one) and the OR of the masks.  The aggregate is two numbers per
    key, so map-side combining bounds it even when one key is repeated in a
    large share of the rows, and an expensive batch (parsed plays) is
    computed once rather than once per kind of rule.
    """
    key = TABLES[table].key
    flagged, checks = _rules(batch, table, parents)
    if len(checks) > 62:
        raise ValueError(f"{table}: too many rules for one bit mask")
    mask = F.lit(0).cast("long")
    for bit, (cond, _, _) in enumerate(checks):
        mask = mask + F.when(cond, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
    per_key = (
        flagged.select(F.col(key).cast("string").alias("key_value"), mask.alias("_mask"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("_copies"), F.bit_or("_mask").alias("_mask"))
    )

    def finding(rule: str, column: str) -> F.Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))

    candidates = [F.when(F.col("_copies") > 1, finding("duplicate_key", key))]
    candidates += [
        F.when(F.col("_mask").bitwiseAND(F.lit(1 << bit)) != 0, finding(rule, column))
        for bit, (_, rule, column) in enumerate(checks)
    ]
    hits = per_key.where((F.col("_copies") > 1) | (F.col("_mask") != 0)).select(
        "key_value", F.explode(F.filter(F.array(*candidates), lambda x: x.isNotNull())).alias("f")
    )
    return hits.select(F.lit(table).alias("table_name"), "key_value", "f.rule", "f.column_name")


def check_constraints(batches: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of ``batches`` that break a declared rule, one row per (table, key, rule, column).

    ``batches`` maps table names to built batches; ``parents`` maps table
    names to the tables that foreign keys point at.  Rules: ``duplicate_key``
    (a key occurs more than once), ``not_null``, ``foreign_key`` (a non-null
    reference with no parent row) and ``width`` (text longer than declared).
    """
    findings = [table_findings(batch, table, parents) for table, batch in batches.items()]
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out
