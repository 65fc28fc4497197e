"""The warehouse: typed Parquet tables with append, upsert and staged rewrites.

Parquet tables have no UPDATE, DELETE or MERGE, and Spark refuses to
overwrite a path it is reading.  Every change therefore takes one of three
shapes:

- **append** (default load): anti-join the batch against the stored keys
  (only the key column is read) and append what is new;
- **upsert** (replace load): the affected part of the table, minus the
  batch's keys, plus the batch.  Tables stored by game season are staged as
  tables in the cluster's shared checkpoint folder and rewritten one
  season partition at a time (dynamic partition overwrite), so a daily load
  rewrites the current season only;
- **replace**: a repair computed from the whole stored table.

Whole tables are rewritten into a new version folder, which becomes current
when it is complete, so a write that fails loses nothing.

Every written row gets ``utc_written_at``, the write time.  One writer per
table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.schemas import GAME_SEASON, TABLES, WRITE_TIME, TableSpec
from courtflow.session import stored


class DuplicateKeyError(ValueError):
    """A batch holds the same primary key more than once."""


def game_season(game_id) -> F.Column:
    """Storage partition of a game: ``y`` + the season digits in its id.

    ``0022000001`` is stored under ``game_season=y20``; the letter keeps the
    value a string when partition folders are discovered.
    """
    return F.concat(F.lit("y"), F.coalesce(F.substring(game_id, 4, 2), F.lit("__")))


class Warehouse:
    """Typed tables stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout ---------------------------------------------------------
    def _versions(self, table: str) -> dict[int, bool]:
        """Numbers of the table's version folders, and whether each was written to its end."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return {}
        found = [s.getPath() for s in files.listStatus(folder) if re.fullmatch(r"v\d+", s.getPath().getName())]
        done = self.spark._jvm.org.apache.hadoop.fs.Path
        return {int(p.getName()[1:]): files.exists(done(p, "_SUCCESS")) for p in found}

    def path(self, table: str) -> str | None:
        """The folder of the table's current content: its last complete version.

        A rewrite goes to a new version, so the rows stored before stay current if
        it fails.  Older versions are left for the warehouse's owner to remove.
        """
        done = [n for n, complete in self._versions(table).items() if complete]
        return f"{self.root}/{table}/v{max(done):06d}" if done else None

    def _next_path(self, table: str) -> str:
        return f"{self.root}/{table}/v{max(self._versions(table), default=0) + 1:06d}"

    def spec(self, table: str) -> TableSpec:
        return TABLES[table]

    def storage_schema(self, spec: TableSpec) -> T.StructType:
        schema = spec.schema()
        if spec.partitioned_by_game:
            schema = schema.add(GAME_SEASON, T.StringType(), True)
        return schema

    def _scan(self, spec: TableSpec) -> DataFrame:
        # The declared schema is given, so an empty table (a folder with no
        # data files yet) reads as zero rows instead of failing inference.
        return self.spark.read.schema(self.storage_schema(spec)).parquet(self.path(spec.name))

    def exists(self, table: str) -> bool:
        return self.path(table) is not None

    def create(self, table: str) -> bool:
        """Create ``table`` empty if it is absent; returns True when created."""
        if self.exists(table):
            return False
        spec = self.spec(table)
        self._write(self.spark.createDataFrame([], spec.schema()), spec, mode="new")
        return True

    def create_all(self, tables=None) -> list[str]:
        return [t for t in (tables or TABLES) if self.create(t)]

    def read(self, table: str) -> DataFrame:
        """The stored rows, in declared column order with ``utc_written_at``."""
        spec = self.spec(table)
        return self._scan(spec).select(*spec.column_names, WRITE_TIME)

    def stored_games(self, table: str, games: DataFrame) -> DataFrame:
        """The game ids of ``games`` that ``table`` already holds rows for.

        For a table stored by game season only the seasons of ``games`` are
        read (partition pruning), and only the ``game_id`` column.  Its rows are
        merged per game before the join, so no task holds an id for every row.
        """
        spec = self.spec(table)
        self.create(table)
        stored = self._scan(spec)
        if spec.partitioned_by_game:
            seasons = [r[0] for r in games.select(game_season(F.col("game_id"))).distinct().collect()]
            stored = stored.where(F.col(GAME_SEASON).isin(seasons))
        return games.select("game_id").distinct().join(stored.select("game_id").distinct(), "game_id", "left_semi")

    def _stored_with_partition(self, spec: TableSpec) -> DataFrame:
        return self._scan(spec)

    def _write(
        self, df: DataFrame, spec: TableSpec, mode: str, dynamic: bool = False, clustered_by_game: bool = False
    ) -> None:
        cols = [*spec.column_names, WRITE_TIME]
        writer_df = df.select(*cols)
        if spec.partitioned_by_game:
            # Range partitioning gives each task a contiguous run of games of
            # one season (a large season is split over many tasks), so a task
            # writes about one file, and files do not overlap in game_id,
            # which keeps min/max pruning on game_id sharp.  A batch that
            # already arrives in contiguous game ranges is only sorted.
            writer_df = writer_df.withColumn(GAME_SEASON, game_season(F.col("game_id")))
            if not clustered_by_game:
                writer_df = writer_df.repartitionByRange(GAME_SEASON, "game_id")
            writer = writer_df.sortWithinPartitions(GAME_SEASON, "game_id").write.partitionBy(GAME_SEASON)
        else:
            writer = writer_df.write
        if mode == "new":
            writer.mode("error").parquet(self._next_path(spec.name))
            return
        writer = writer.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        writer.parquet(self.path(spec.name))

    # -- checks ---------------------------------------------------------
    @staticmethod
    def assert_unique(batch: DataFrame, key: str) -> None:
        """Raise before writing when a key occurs more than once in the batch."""
        dup = batch.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"batch holds key {dup[0][0]!r} more than once")

    def _stamp(self, batch: DataFrame, spec: TableSpec) -> DataFrame:
        schema = spec.schema(with_write_time=False)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        return batch.select(*cols, F.current_timestamp().alias(WRITE_TIME))

    def _stage(self, df: DataFrame) -> DataFrame:
        """``df`` as a table in the shared checkpoint folder, a fraction of a checkpoint's size."""
        return stored(df)

    # -- loads ------------------------------------------------------------
    def append_new(self, batch: DataFrame, table: str, check_unique: bool = True) -> None:
        """Insert the batch rows whose key is not stored yet; stored rows win."""
        spec = self.spec(table)
        self.create(table)
        if check_unique:
            self.assert_unique(batch, spec.key)
        stored_keys = self.read(table).select(F.col(spec.key).alias("_stored_key"))
        key_type = self.read(table).schema[spec.key].dataType
        new = batch.join(stored_keys, F.col(spec.key).cast(key_type) == F.col("_stored_key"), "left_anti")
        self._write(self._stamp(new, spec), spec, mode="append")

    def append_disjoint(self, batch: DataFrame, table: str, clustered_by_game: bool = False) -> None:
        """Append a batch that by construction shares no key with the stored rows.

        ``clustered_by_game`` says the batch's partitions already hold
        contiguous ranges of games, so the write needs no exchange.
        """
        spec = self.spec(table)
        self.create(table)
        self._write(self._stamp(batch, spec), spec, mode="append", clustered_by_game=clustered_by_game)

    def upsert(
        self,
        batch: DataFrame,
        table: str,
        replace_by: str | None = None,
        check_unique: bool = True,
        replaced: DataFrame | None = None,
        clustered_by_game: bool = False,
    ) -> None:
        """Replace stored rows that share a key with the batch; batch rows win.

        ``replace_by`` names the column whose values are replaced as a whole
        (plays are replaced by ``game_id``, so a game that got shorter keeps
        no stale plays).  It defaults to the primary key.  ``replaced`` gives the
        values whose stored rows go even if the batch has no row for them.
        ``clustered_by_game`` says the batch's partitions hold contiguous ranges of
        games, as the files of the table do, so the write needs no exchange.
        """
        spec = self.spec(table)
        self.create(table)
        if check_unique:
            self.assert_unique(batch, spec.key)
        by = replace_by or spec.key
        stamped = self._stage(self._stamp(batch, spec))
        rows = self.read(table)
        batch_keys = stamped.select(by)
        if replaced is not None:
            batch_keys = batch_keys.union(replaced.select(F.col(by).cast(rows.schema[by].dataType)))
        batch_keys = batch_keys.distinct()
        if replace_by:
            # Many rows share a value.  Staged, the values are found once and have a known
            # size, so Spark moves the stored rows to match them only if they are many.
            batch_keys = self._stage(batch_keys)
        if spec.partitioned_by_game:
            seasons = [r[0] for r in (stamped if by != "game_id" else batch_keys).select(game_season(F.col("game_id"))).distinct().collect()]
            rows = self._stored_with_partition(spec).where(F.col(GAME_SEASON).isin(seasons)).drop(GAME_SEASON)
            kept = rows.join(batch_keys, by, "left_anti").select(*spec.column_names, WRITE_TIME)
            # Only the stored rows are staged again: their folders are overwritten.
            staged = self._stage(kept).unionByName(stamped)
            left = staged.select(game_season(F.col("game_id"))).distinct().count()
            if left == len(seasons):
                self._write(staged, spec, mode="overwrite", dynamic=True, clustered_by_game=clustered_by_game)
            else:
                # A season that ends without rows has nothing to overwrite it with.
                others = self._stored_with_partition(spec).where(~F.col(GAME_SEASON).isin(seasons)).drop(GAME_SEASON)
                self._write(others.unionByName(staged), spec, mode="new", clustered_by_game=clustered_by_game)
        else:
            kept = rows.join(batch_keys, by, "left_anti")
            self._write(kept.unionByName(stamped), spec, mode="new")

    def load(self, batch: DataFrame, table: str, mode: str = "append", **kw) -> None:
        """Load a batch in ``append`` (skip stored keys) or ``upsert`` mode."""
        if mode == "append":
            kw.pop("replace_by", None)
            self.append_new(batch, table, **kw)
        elif mode == "upsert":
            self.upsert(batch, table, **kw)
        else:
            raise ValueError(f"unknown load mode {mode!r}")

    def replace(self, table: str, content: DataFrame) -> None:
        """Rewrite ``table`` with ``content`` (a repair of the stored rows).

        ``content`` keeps each row's ``utc_written_at``; rows without one are
        stamped now.
        """
        spec = self.spec(table)
        cols = spec.schema(with_write_time=False)
        if WRITE_TIME in content.columns:
            time = F.coalesce(F.col(WRITE_TIME), F.current_timestamp())
        else:
            time = F.current_timestamp()
        prepared = content.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in cols.fields], time.alias(WRITE_TIME)
        )
        self._write(prepared, spec, mode="new")

    # -- side tables --------------------------------------------------------
    def keep(self, name: str, content: DataFrame) -> None:
        """Store ``content`` under ``name`` beside the typed tables, in place of what was there."""
        content.write.mode("error").parquet(self._next_path(name))

    def kept(self, name: str) -> DataFrame | None:
        """What was last stored under ``name``; None if nothing was."""
        path = self.path(name)
        return self.spark.read.parquet(path) if path else None

    def describe(self, tables=None) -> list[tuple[str, int, str, str]]:
        """(table, ordinal, column, type) of each stored table, in declared order."""
        out = []
        for t in tables or TABLES:
            schema = self._scan(self.spec(t)).schema
            names = [*self.spec(t).column_names, WRITE_TIME]
            for i, name in enumerate(names, start=1):
                out.append((t, i, name, schema[name].dataType.simpleString()))
        return out
