"""Versioned tables on plain Parquet: appends, deletes, updates, merges and time travel.

A versioned table is a folder with three parts:

* ``changes/version=N/write=W/`` holds the change rows of write ``N``: the
  user's columns plus ``_row_version`` and ``_row_id`` (which together name
  one row image) and ``_op``: ``append`` for new rows, ``add`` for the new
  image of an updated row, ``remove`` for a deleted row or an old image.
  Removal rows carry the row keys (and, for a merge, the merge keys); their
  other columns are null.
* ``snapshots/version=N/write=W/`` holds the live rows as of ``N``, written
  by compaction, so a read starts from the newest snapshot instead of
  replaying every change since the table was created.
* ``_versions/B/N.json`` holds one JSON commit row per write (``B`` is the
  block of 1,000 versions ``N`` falls in): operation,
  time, user, row counts, parameters, schema and the folders it wrote.  It
  is written last, under a hidden name and then renamed, so a write that
  dies half way is never seen and two writers cannot both commit a
  version: readers and the next writer only look at committed versions.

Reading version ``n`` is the newest snapshot at or before ``n``, plus the
added rows of later versions up to ``n``, minus their removals (one
anti-join on the row keys).  Every read is a Spark plan over exactly the
folders of committed writes, so nothing but the small commit log reaches
the driver.  A second writer racing for the same version fails at its
commit (``ConcurrentWrite``) instead of overwriting the first.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


OP_APPEND = "append"
OP_ADD = "add"
OP_REMOVE = "remove"

ROW_KEYS = ["_row_version", "_row_id"]
ROW_KEY_FIELDS = [T.StructField("_row_version", T.LongType()), T.StructField("_row_id", T.LongType())]
OP_FIELD = T.StructField("_op", T.StringType())

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_deleted", T.LongType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("schema_json", T.StringType()),
        T.StructField("change_paths", T.ArrayType(T.StringType())),
        T.StructField("snapshot_path", T.StringType()),
        T.StructField("stream_query", T.StringType()),
        T.StructField("stream_batch", T.LongType()),
        T.StructField("source_files", T.ArrayType(T.StringType())),
    ]
)


class SchemaMismatch(ValueError):
    """An append whose columns differ from the table's under enforcement."""


class VersionNotFound(LookupError):
    """A read asked for a version that was never committed."""


class AmbiguousMerge(ValueError):
    """Two source rows match one target row in a merge."""


class ConcurrentWrite(RuntimeError):
    """Another writer committed the version this write wanted."""


# Commit files never change once written, so parsed commits are cached: full blocks by their
# summary's path, the others by their folder.
_COMMIT_CACHE: dict = {}

# Commit files are grouped in folders of this many versions.
LOG_BLOCK = 1000


@dataclass(frozen=True)
class Commit:
    """One committed write, as recorded in the commit log."""

    version: int
    operation: str
    rows_added: int
    rows_removed: int
    rows_inserted: int
    rows_updated: int
    rows_deleted: int
    params: dict
    schema: T.StructType
    change_paths: tuple
    snapshot_path: str | None
    stream_query: str | None
    stream_batch: int | None
    source_files: tuple


def _commit_from_json(r: dict) -> Commit:
    return Commit(
        version=r["version"],
        operation=r["operation"],
        rows_added=r.get("rows_added") or 0,
        rows_removed=r.get("rows_removed") or 0,
        rows_inserted=r.get("rows_inserted") or 0,
        rows_updated=r.get("rows_updated") or 0,
        rows_deleted=r.get("rows_deleted") or 0,
        params=dict(r.get("params") or {}),
        schema=T.StructType.fromJson(json.loads(r["schema_json"])),
        change_paths=tuple(r.get("change_paths") or ()),
        snapshot_path=r.get("snapshot_path"),
        stream_query=r.get("stream_query"),
        stream_batch=r.get("stream_batch"),
        source_files=tuple(r.get("source_files") or ()),
    )


def _schema_fields_match(a: T.StructType, b: T.StructType) -> bool:
    return {f.name: f.dataType for f in a.fields} == {f.name: f.dataType for f in b.fields}


def _describe(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


class VersionedTable:
    """A Parquet folder with numbered, readable versions (see module docs)."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or self.path.rsplit("/", 1)[-1]
        # Written folders never change, so each is listed once.
        self._lengths: dict[str, list[int]] = {}
        self._files: tuple | None = None

    # ------------------------------------------------------------------ log
    @property
    def log_dir(self) -> str:
        return f"{self.path}/_versions"

    def _fs(self):
        """The class of paths, the log's path and its file system, looked up once."""
        if self._files is None:
            as_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
            path = as_path(self.log_dir)
            self._files = as_path, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return self._files

    @property
    def log_glob(self) -> str:
        """Glob matching every commit file, for Spark readers of the log."""
        return f"{self.log_dir}/*/*.json"

    def _read_text(self, fs, path) -> str:
        stream = fs.open(path)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _block_commits(self, as_path, fs, block_dir) -> list[Commit]:
        """A block's commits, oldest first; those seen before are not listed again.

        Versions have no gaps and never change, so after the last commit seen
        it is enough to look for the next one.
        """
        key = block_dir.toString()
        file_of = lambda version: as_path(block_dir, f"{version:020d}.json")
        known = _COMMIT_CACHE.get(key, ())
        if not known or not fs.exists(file_of(known[-1].version)):
            names = [status.getPath().getName() for status in fs.listStatus(block_dir)]
            versions = sorted(int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith((".", "_")))
            known = tuple(self._read_commit(fs, file_of(v)) for v in versions)
        while known and fs.exists(file_of(known[-1].version + 1)):
            known += (self._read_commit(fs, file_of(known[-1].version + 1)),)
        _COMMIT_CACHE[key] = known
        return list(known)

    def _read_commit(self, fs, path) -> Commit:
        return _commit_from_json(json.loads(self._read_text(fs, path)))

    def commits(self) -> list[Commit]:
        """Committed writes, oldest first.

        Each commit is one small immutable JSON file, in blocks of
        ``LOG_BLOCK`` versions; a full block also has a one-file summary.  A
        read lists the block folders, takes each full block from its summary
        and lists only the newest block, so its cost does not grow with the
        table's age.  Files are read on the driver through the cluster's
        file system (no Spark job) and cached, since they never change.
        """
        as_path, path, fs = self._fs()
        if not fs.exists(path):
            return []
        blocks = sorted(
            st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory() and st.getPath().getName().isdigit()
        )
        out = []
        for i, block in enumerate(blocks):
            summary_key = f"{self.path}/_version_blocks/{block}.json"
            cached = _COMMIT_CACHE.get(summary_key)
            if cached is None and i < len(blocks) - 1:
                summary = as_path(summary_key)
                if fs.exists(summary):
                    cached = [_commit_from_json(json.loads(line)) for line in self._read_text(fs, summary).splitlines() if line]
                    _COMMIT_CACHE[summary_key] = cached
            if cached is not None:
                out.extend(cached)
            else:
                out.extend(self._block_commits(as_path, fs, as_path(path, block)))
        return sorted(out, key=lambda c: c.version)

    def exists(self) -> bool:
        return bool(self.commits())

    def latest_version(self) -> int:
        commits = self.commits()
        if not commits:
            raise VersionNotFound(f"table {self.name} has no versions")
        return commits[-1].version

    def schema(self, version: int | None = None) -> T.StructType:
        return self._commit_at(self.commits(), version).schema

    def _commit_at(self, commits: list[Commit], version: int | None) -> Commit:
        if not commits:
            raise VersionNotFound(f"table {self.name} has no versions")
        if version is None:
            return commits[-1]
        for c in commits:
            if c.version == version:
                return c
        raise VersionNotFound(f"table {self.name} has no version {version}; latest is {commits[-1].version}")

    def _write_commit(self, version: int, operation: str, schema: T.StructType, **fields) -> int:
        """Publish version ``version``: write its JSON to a hidden name, then rename.

        The rename makes the version appear whole, and it fails when another
        writer committed the same version first, so two writers can never
        both own a version.
        """
        row = {
            "version": version,
            "operation": operation,
            "committed_at": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            "user_name": self.spark.sparkContext.sparkUser(),
            "rows_added": fields.get("rows_added", 0),
            "rows_removed": fields.get("rows_removed", 0),
            "rows_inserted": fields.get("rows_inserted", 0),
            "rows_updated": fields.get("rows_updated", 0),
            "rows_deleted": fields.get("rows_deleted", 0),
            "params": {k: str(v) for k, v in (fields.get("params") or {}).items()},
            "schema_json": schema.json(),
            "change_paths": list(fields.get("change_paths") or []),
            "snapshot_path": fields.get("snapshot_path"),
            "stream_query": fields.get("stream_query"),
            "stream_batch": fields.get("stream_batch"),
            "source_files": list(fields.get("source_files") or []),
        }
        as_path, path, fs = self._fs()
        block = as_path(path, f"{version // LOG_BLOCK:08d}")
        fs.mkdirs(block)
        final = as_path(block, f"{version:020d}.json")
        text = json.dumps(row)
        if not self._publish(as_path, fs, final, text + "\n"):
            raise ConcurrentWrite(f"version {version} of {self.name} was committed by another writer")
        known = _COMMIT_CACHE.get(block.toString(), ())
        if known and known[-1].version == version - 1:
            # The next look at the log need not read this commit back.
            _COMMIT_CACHE[block.toString()] = known + (_commit_from_json(json.loads(text)),)
        if version % LOG_BLOCK == LOG_BLOCK - 1:
            # The block is full: summarise it in one file for later readers.
            done = sorted(self._block_commits(as_path, fs, block), key=lambda c: c.version)
            rows = [json.loads(self._read_text(fs, as_path(block, f"{c.version:020d}.json")))
                    for c in done]
            target = as_path(f"{self.path}/_version_blocks/{version // LOG_BLOCK:08d}.json")
            fs.mkdirs(target.getParent())
            self._publish(as_path, fs, target, "".join(json.dumps(r) + "\n" for r in rows))
        return version

    def _publish(self, as_path, fs, final, text: str) -> bool:
        """Write ``text`` under a hidden name and rename it to ``final``; False if ``final`` exists."""
        temp = as_path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(temp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(temp, final):
            fs.delete(temp, False)
            return False
        return True

    def _next_version(self, commits: list[Commit]) -> int:
        if not commits:
            raise VersionNotFound(f"table {self.name} does not exist; create it first")
        return commits[-1].version + 1

    # --------------------------------------------------------------- create
    def create(self, schema: T.StructType, if_missing: bool = True) -> int:
        """Version 0: the empty table with ``schema``."""
        commits = self.commits()
        if commits:
            if if_missing:
                return commits[-1].version
            raise ValueError(f"table {self.name} already exists")
        return self._write_commit(0, "CREATE", schema)

    # ---------------------------------------------------------------- reads
    def _full_schema(self, schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + ROW_KEY_FIELDS + [OP_FIELD])

    def _rows(self, version: int | None = None, commits: list[Commit] | None = None) -> DataFrame:
        """Live rows of a version with their row keys."""
        commits = self.commits() if commits is None else commits
        target = self._commit_at(commits, version)
        schema = target.schema
        in_range = [c for c in commits if c.version <= target.version]
        base = None
        for c in in_range:
            if c.snapshot_path:
                base = c
        start = base.version if base else -1
        tail = [c for c in in_range if c.version > start]
        user_cols = [f.name for f in schema.fields]
        frames = []
        if base is not None:
            snap_schema = T.StructType(list(schema.fields) + ROW_KEY_FIELDS)
            frames.append(self.spark.read.schema(snap_schema).parquet(base.snapshot_path))
        paths = [p for c in tail for p in c.change_paths]
        removed = sum(c.rows_removed for c in tail)
        if paths:
            changes = self.spark.read.schema(self._full_schema(schema)).parquet(*paths)
            frames.append(changes.where(F.col("_op") != OP_REMOVE).select(*user_cols, *ROW_KEYS))
        if not frames:
            return self.spark.createDataFrame([], T.StructType(list(schema.fields) + ROW_KEY_FIELDS))
        live = frames[0]
        for f in frames[1:]:
            live = live.unionByName(f)
        if paths and removed > 0:
            removals = changes.where(F.col("_op") == OP_REMOVE).select(*ROW_KEYS)
            live = live.join(removals, ROW_KEYS, "left_anti")
        return live

    def read(self, version: int | None = None) -> DataFrame:
        """The table's rows as of ``version`` (latest by default)."""
        commits = self.commits()
        schema = self._commit_at(commits, version).schema
        return self._rows(version, commits).select(*[f.name for f in schema.fields])

    def register_view(self, view: str | None = None, version: int | None = None) -> str:
        """Expose a version (latest by default) to SQL as a temporary view; return its name.

        ``SELECT ... FROM turbine_gold`` reads the latest version, and
        ``register_view("turbine_gold_v1", 1)`` stands in for ``VERSION AS OF 1``.
        """
        view = view or self.name
        self.read(version).createOrReplaceTempView(view)
        return view

    def history(self) -> DataFrame:
        """One row per committed write, newest first."""
        log = self.spark.read.schema(LOG_SCHEMA).json(self.log_glob)
        return log.select(
            "version", "operation", "rows_added", "rows_removed", "committed_at", "user_name"
        ).orderBy(F.desc("version"))

    def data_paths(self, version: int | None = None) -> list[str]:
        """The folders a read of ``version`` scans."""
        commits = self.commits()
        target = self._commit_at(commits, version)
        in_range = [c for c in commits if c.version <= target.version]
        base = None
        for c in in_range:
            if c.snapshot_path:
                base = c
        start = base.version if base else -1
        paths = [base.snapshot_path] if base else []
        return paths + [p for c in in_range if c.version > start for p in c.change_paths]

    def files(self, version: int | None = None) -> DataFrame:
        """Path and size of every data file a read of ``version`` scans."""
        paths = self.data_paths(version)
        if not paths:
            return self.spark.createDataFrame([], "path string, length long")
        listing = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(list(paths))
        return listing.select("path", "length")

    def file_lengths(self, version: int | None = None) -> list[int]:
        """Sizes in bytes of the data files that a read of ``version`` scans; only folders not seen before are listed."""
        paths = self.data_paths(version)
        as_path, _, fs = self._fs()
        self._lengths = {p: self._lengths.get(p) or [
            st.getLen() for st in fs.globStatus(as_path(p, "*.parquet"))] for p in paths}
        return [n for p in paths for n in self._lengths[p]]

    # --------------------------------------------------------------- writes
    def _write_changes(self, version: int, frames: list[DataFrame], appended: int | None = None) -> tuple[list[str], dict]:
        """Write change frames of one version; return their folders and counts by op.

        ``appended`` is the number of rows if they are known to be all new; otherwise they are counted.
        """
        paths, counts = [], {OP_APPEND: 0, OP_ADD: 0, OP_REMOVE: 0}
        write_id = uuid.uuid4().hex[:12]
        for i, frame in enumerate(frames):
            path = f"{self.path}/changes/version={version}/write={write_id}-{i}"
            # The commit row tells that a write is whole, so its folder needs no marker file.
            frame.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
            got = self._count_ops(path) if appended is None else {OP_APPEND: appended}
            for op, n in got.items():
                counts[op] += n
            if sum(got.values()):
                paths.append(path)
        return paths, counts

    def _count_ops(self, path: str) -> dict:
        """Rows per change kind in one written folder (one small global aggregate)."""
        r = self.spark.read.schema(T.StructType([OP_FIELD])).parquet(path).agg(
            *[F.count(F.when(F.col("_op") == F.lit(op), 1)).alias(op) for op in (OP_APPEND, OP_ADD, OP_REMOVE)]
        ).first()
        return {op: r[op] for op in (OP_APPEND, OP_ADD, OP_REMOVE)}

    def _with_new_keys(self, df: DataFrame, version: int, write_index: int, op: str | Column) -> DataFrame:
        op_col = op if isinstance(op, Column) else F.lit(op)
        return df.withColumns(
            {
                "_row_version": F.lit(version).cast("long"),
                "_row_id": F.monotonically_increasing_id() + F.lit(write_index << 62),
                "_op": op_col,
            }
        )

    def _conform(self, df: DataFrame, schema: T.StructType, mode: str, source: str | None) -> T.StructType:
        """Check ``df`` against the table schema; return the schema to commit."""
        incoming = T.StructType([f for f in df.schema.fields])
        if mode == "enforce":
            if not _schema_fields_match(incoming, schema):
                raise SchemaMismatch(
                    f"append to {self.name} rejected"
                    + (f" for {source}" if source else "")
                    + f": columns ({_describe(incoming)}) differ from the table's ({_describe(schema)})"
                )
            return schema
        if mode == "evolve":
            current = {f.name: f.dataType for f in schema.fields}
            added = []
            for f in incoming.fields:
                if f.name in current:
                    if current[f.name] != f.dataType:
                        raise SchemaMismatch(
                            f"append to {self.name} rejected"
                            + (f" for {source}" if source else "")
                            + f": column {f.name} is {f.dataType.simpleString()},"
                            f" the table has {current[f.name].simpleString()}"
                        )
                else:
                    added.append(T.StructField(f.name, f.dataType, True))
            return T.StructType(list(schema.fields) + added)
        raise ValueError(f"unknown schema mode {mode!r}")

    def append(
        self,
        df: DataFrame,
        *,
        schema_mode: str = "enforce",
        operation: str = "APPEND",
        stream_query: str | None = None,
        stream_batch: int | None = None,
        source_files: list[str] | None = None,
        source: str | None = None,
        params: dict | None = None,
        optimize_write: bool = False,
        commits: list[Commit] | None = None,
        row_count: int | None = None,
    ) -> int:
        """Append rows as a new version; return its number.

        ``schema_mode='enforce'`` rejects a frame whose columns differ from
        the table's; ``'evolve'`` widens the table with new columns, which
        older rows read as null.  A streaming batch passes ``stream_query``
        and ``stream_batch``: a batch that was already committed (a replay
        after a failure) is skipped and its earlier version returned.  A
        caller that has just read the commit log may pass it as ``commits``, and
        one that has counted the rows their number as ``row_count``.
        """
        commits = self.commits() if commits is None else commits
        if stream_query is not None:
            for c in commits:
                if c.stream_query == stream_query and c.stream_batch == stream_batch:
                    return c.version
        version = self._next_version(commits)
        schema = self._conform(df, commits[-1].schema, schema_mode, source)
        # As text, all columns reach Spark in one call, which matters when a stream appends many small batches.
        own = set(df.schema.names)
        quoted = {f.name: "`" + f.name.replace("`", "``") + "`" for f in schema.fields}
        columns = [quoted[f.name] if f.name in own else f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted[f.name]}" for f in schema.fields]
        keys = f"{version}L AS _row_version", "monotonically_increasing_id() AS _row_id", f"'{OP_APPEND}' AS _op"
        changes = (df.hint("rebalance") if optimize_write else df).selectExpr(*columns, *keys)
        paths, counts = self._write_changes(version, [changes], row_count)
        return self._write_commit(
            version,
            operation,
            schema,
            rows_added=counts[OP_APPEND],
            rows_inserted=counts[OP_APPEND],
            change_paths=paths,
            stream_query=stream_query,
            stream_batch=stream_batch,
            source_files=source_files,
            params=params,
        )

    def delete(self, condition: Column | None = None) -> int:
        """Delete the rows where ``condition`` is true (all rows when None).

        Rows where the condition is null stay.  Earlier versions keep the
        deleted rows readable.
        """
        commits = self.commits()
        version = self._next_version(commits)
        live = self._rows(None, commits)
        hit = live if condition is None else live.where(condition)
        removals = hit.select(*ROW_KEYS).withColumn("_op", F.lit(OP_REMOVE))
        paths, counts = self._write_changes(version, [removals])
        return self._write_commit(
            version,
            "DELETE",
            commits[-1].schema,
            rows_removed=counts[OP_REMOVE],
            rows_deleted=counts[OP_REMOVE],
            change_paths=paths,
            params={"predicate": str(condition) if condition is not None else "true"},
        )

    def update(self, assignments: dict, condition: Column | None = None) -> int:
        """Set columns on the rows where ``condition`` is true (all rows when None).

        Every assignment is evaluated against the old row.  Each updated row
        is written once as a removal of its old image and once as its new
        image, from a single scan of the matching rows.
        """
        commits = self.commits()
        version = self._next_version(commits)
        schema = commits[-1].schema
        live = self._rows(None, commits)
        hit = live if condition is None else live.where(condition)
        user_cols = [f.name for f in schema.fields]
        new_image = {c: (assignments[c] if c in assignments else F.col(c)) for c in user_cols}
        null_row = {c: F.lit(None).cast(schema[c].dataType) for c in user_cols}
        both = hit.withColumn("_new_id", F.monotonically_increasing_id()).select(
            F.inline(
                F.array(
                    F.struct(
                        *[null_row[c].alias(c) for c in user_cols],
                        F.col("_row_version").alias("_row_version"),
                        F.col("_row_id").alias("_row_id"),
                        F.lit(OP_REMOVE).alias("_op"),
                    ),
                    F.struct(
                        *[new_image[c].cast(schema[c].dataType).alias(c) for c in user_cols],
                        F.lit(version).cast("long").alias("_row_version"),
                        F.col("_new_id").alias("_row_id"),
                        F.lit(OP_ADD).alias("_op"),
                    ),
                )
            )
        )
        paths, counts = self._write_changes(version, [both])
        return self._write_commit(
            version,
            "UPDATE",
            schema,
            rows_added=counts[OP_ADD],
            rows_removed=counts[OP_REMOVE],
            rows_updated=counts[OP_ADD],
            change_paths=paths,
            params={
                "predicate": str(condition) if condition is not None else "true",
                "set": ", ".join(sorted(assignments)),
            },
        )

    def merge_insert(self, source: DataFrame, keys: list[str], null_safe: bool = False) -> int:
        """Insert-only merge: add the source rows that match no target row on ``keys``.

        With plain equality a source row with a null key never matches and is
        always inserted; ``null_safe=True`` lets nulls match nulls.  Repeated
        unmatched source rows are all inserted.
        """
        commits = self.commits()
        version = self._next_version(commits)
        schema = commits[-1].schema
        live = self._rows(None, commits)
        user_cols = [f.name for f in schema.fields]
        # Copies of a key on the target side never change an anti-join, so
        # they are combined map-side before the shuffle.
        target_keys = live.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
        if null_safe:
            cond = [source[k].eqNullSafe(target_keys[f"_t_{k}"]) for k in keys]
            inserts = source.join(target_keys, cond, "left_anti").select(*user_cols)
        else:
            # A source row with a null key can never match; it is inserted
            # without taking part in the shuffle, where all such rows would
            # otherwise hash to one task.
            any_null = F.lit(False)
            for k in keys:
                any_null = any_null | F.col(k).isNull()
            keyed = source.where(~any_null)
            cond = [keyed[k] == target_keys[f"_t_{k}"] for k in keys]
            matched_out = keyed.join(target_keys, cond, "left_anti").select(*user_cols)
            inserts = matched_out.unionByName(source.where(any_null).select(*user_cols))
        changes = self._with_new_keys(inserts, version, 0, OP_APPEND)
        paths, counts = self._write_changes(version, [changes])
        return self._write_commit(
            version,
            "MERGE",
            schema,
            rows_added=counts[OP_APPEND],
            rows_inserted=counts[OP_APPEND],
            change_paths=paths,
            params={"keys": ", ".join(keys), "null_safe": null_safe, "matched": "none", "not_matched": "insert"},
        )

    def merge(
        self,
        source: DataFrame,
        keys: list[str],
        action_col: str,
        update_cols: list[str],
        delete_value: str = "delete",
        upsert_value: str = "upsert",
        check_ambiguous: bool = True,
    ) -> int:
        """General merge: matched rows are updated or deleted, unmatched upserts inserted.

        ``source`` has at most one row per key (a row whose action is
        ``delete_value`` removes every matching target row; one whose action
        is ``upsert_value`` sets ``update_cols`` on them, or is inserted when
        nothing matches).  Null keys never match.  With ``check_ambiguous``
        the merge fails when two source rows share a key, since one target
        row would then match both.

        The source side of the join is broadcast when its size is checked
        small, so the target is scanned once without a shuffle; the inserts
        are found by an anti-join against the (small) matched keys.
        """
        commits = self.commits()
        version = self._next_version(commits)
        schema = commits[-1].schema
        user_cols = [f.name for f in schema.fields]
        if check_ambiguous:
            dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
            if dup:
                raise AmbiguousMerge(f"merge into {self.name}: several source rows share key {dup[0][:len(keys)]}")
        live = self._rows(None, commits)
        src = source.select(
            *[F.col(k).alias(f"_s_{k}") for k in keys],
            F.col(action_col).alias("_s_action"),
            *[F.col(c).alias(f"_s_{c}") for c in update_cols],
        )
        cond = [live[k] == src[f"_s_{k}"] for k in keys]
        matched = live.join(src, cond, "inner")
        new_image = {
            c: (F.col(f"_s_{c}").cast(schema[c].dataType) if c in update_cols else F.col(c)) for c in user_cols
        }
        null_row = {c: F.lit(None).cast(schema[c].dataType) for c in user_cols}
        is_upsert = F.col("_s_action") == F.lit(upsert_value)
        is_delete = F.col("_s_action") == F.lit(delete_value)
        touched = matched.where(is_upsert | is_delete).withColumn("_new_id", F.monotonically_increasing_id())
        # Removal rows keep the key columns, so the matched keys can be read
        # back from the written changes instead of scanning the target again.
        removal = F.struct(
            *[(F.col(c) if c in keys else null_row[c]).alias(c) for c in user_cols],
            F.col("_row_version").alias("_row_version"),
            F.col("_row_id").alias("_row_id"),
            F.lit(OP_REMOVE).alias("_op"),
        )
        image = F.struct(
            *[new_image[c].alias(c) for c in user_cols],
            F.lit(version).cast("long").alias("_row_version"),
            F.col("_new_id").alias("_row_id"),
            F.lit(OP_ADD).alias("_op"),
        )
        matched_changes = touched.select(
            F.inline(F.when(is_upsert, F.array(removal, image)).otherwise(F.array(removal)))
        )
        write_id = uuid.uuid4().hex[:12]
        first = f"{self.path}/changes/version={version}/write={write_id}-0"
        matched_changes.write.mode("overwrite").parquet(first)
        all_hit = (
            self.spark.read.parquet(first)
            .where(F.col("_op") == OP_REMOVE)
            .select(*[F.col(k).alias(f"_h_{k}") for k in keys])
            .distinct()
        )
        ins_src = source.where(F.col(action_col) == F.lit(upsert_value))
        for k in keys:
            ins_src = ins_src.where(F.col(k).isNotNull())
        ins_cond = [ins_src[k] == all_hit[f"_h_{k}"] for k in keys]
        inserts = ins_src.join(all_hit, ins_cond, "left_anti").select(
            *[(F.col(c) if c in keys or c in update_cols else F.lit(None)).cast(schema[c].dataType).alias(c)
              for c in user_cols]
        )
        second = f"{self.path}/changes/version={version}/write={write_id}-1"
        self._with_new_keys(inserts, version, 1, OP_APPEND).write.mode("overwrite").parquet(second)
        counts = {OP_APPEND: 0, OP_ADD: 0, OP_REMOVE: 0}
        paths = []
        for p in (first, second):
            got = self._count_ops(p)
            for op, n in got.items():
                counts[op] += n
            if sum(got.values()):
                paths.append(p)
        updated = counts[OP_ADD]
        return self._write_commit(
            version,
            "MERGE",
            schema,
            rows_added=counts[OP_ADD] + counts[OP_APPEND],
            rows_removed=counts[OP_REMOVE],
            rows_inserted=counts[OP_APPEND],
            rows_updated=updated,
            rows_deleted=counts[OP_REMOVE] - updated,
            change_paths=paths,
            params={"keys": ", ".join(keys), "matched": "update or delete", "not_matched": "insert"},
        )

    # ---------------------------------------------------------- maintenance
    def compact(self, target_file_bytes: int = 128 * 1024 * 1024) -> int:
        """Rewrite the live rows into files of about ``target_file_bytes``.

        The rows keep their keys, so earlier versions and later changes
        still resolve; the new version reads the snapshot instead of the
        many small change files.  Streams of appended rows never see the
        rewritten rows, because a snapshot holds no append rows.
        """
        commits = self.commits()
        version = self._next_version(commits)
        schema = commits[-1].schema
        sizes = self.file_lengths(commits[-1].version)
        # Fewer files than would fit, so that each reaches the target; dealt out row by row, so that they are alike.
        n_files = max(1, int(sum(sizes) / (1.25 * target_file_bytes)))
        live = self._rows(None, commits).repartition(n_files)
        path = f"{self.path}/snapshots/version={version}/write={uuid.uuid4().hex[:12]}"
        live.write.mode("overwrite").parquet(path)
        return self._write_commit(
            version,
            "OPTIMIZE",
            schema,
            snapshot_path=path,
            params={"files_before": len(sizes), "target_file_bytes": target_file_bytes},
        )

    def snapshot(self) -> str:
        """A folder with exactly the latest version's rows, compacting the table first if need be."""
        last = self.commits()[-1]
        if last.snapshot_path is None:
            self.compact()
            last = self.commits()[-1]
        return last.snapshot_path

    def small_files(self, target_file_bytes: int) -> int:
        """How many files of the latest version are below ``target_file_bytes``."""
        return sum(n < target_file_bytes for n in self.file_lengths())

    def compact_if_needed(self, target_file_bytes: int, max_small_files: int) -> int | None:
        """Compact when more than ``max_small_files`` small files pile up."""
        if self.small_files(target_file_bytes) > max_small_files:
            return self.compact(target_file_bytes)
        return None

    # ---------------------------------------------------------------- feeds
    def appended_rows(self, versions: list[int], commits: list[Commit] | None = None) -> DataFrame:
        """Rows appended (by appends and merge inserts) in the given versions."""
        commits = self.commits() if commits is None else commits
        schema = commits[-1].schema
        paths = [p for c in commits if c.version in set(versions) for p in c.change_paths]
        if not paths:
            return self.spark.createDataFrame([], schema)
        changes = self.spark.read.schema(self._full_schema(schema)).parquet(*paths)
        return changes.where(F.col("_op") == OP_APPEND).select(*[f.name for f in schema.fields])
