"""File drops: listing, idempotent loads and schema inference with a saved copy.

A drop is a folder that other systems keep adding Parquet files to.  The
listing reads only file metadata (``binaryFile`` without its content
column), so it costs one small job however large the files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.operators.changes import VersionedTable
from gearwatch.session import read_saved_schema, save_schema

RESCUED = "_rescued"


def list_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """``path``, ``modified`` and ``length`` of every file below ``folder``, oldest first."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return listing.select("path", F.col("modificationTime").alias("modified"), "length").orderBy("modified", "path")


class FooterSchemas:
    """Schemas and row counts of Parquet files from their footers, without a job for each file.

    Spark infers the schema of the first file of each kind; files whose footers
    describe the same columns share it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.known: dict[tuple, T.StructType] = {}
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._input = jvm.org.apache.parquet.hadoop.util.HadoopInputFile
        self._reader = jvm.org.apache.parquet.hadoop.ParquetFileReader
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def read(self, path: str) -> tuple[T.StructType, int]:
        """The schema that Spark reads the file at ``path`` with, and its number of rows."""
        reader = self._reader.open(self._input.fromPath(self._path(path), self._conf))
        try:
            meta = reader.getFileMetaData()
            key = (meta.getSchema().toString(), meta.getKeyValueMetaData().get("org.apache.spark.sql.parquet.row.metadata"))
            rows = reader.getRecordCount()
        finally:
            reader.close()
        if key not in self.known:
            self.known[key] = self.spark.read.parquet(path).schema
        return self.known[key], rows


def load_files_once(
    spark: SparkSession,
    folder: str,
    table: VersionedTable,
    target_schema: T.StructType,
    pattern: str = "*.parquet",
) -> int | None:
    """Append every file of ``folder`` not loaded before; return the new version.

    The paths a table has loaded are kept in its commit log, so a retry, or
    a rerun after new files arrive, loads only files it has not seen.  A
    file under a new path counts as new even if its content repeats an old
    one.  Values are cast to ``target_schema`` and never trimmed or
    deduplicated.  Returns None when there is nothing new.
    """
    table.create(target_schema)
    loaded = {p for c in table.commits() for p in c.source_files}
    # The listing is one row per file, never per data row.
    new = [r["path"] for r in list_files(spark, folder, pattern).collect() if r["path"] not in loaded]
    if not new:
        return None
    rows = spark.read.parquet(*new)
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema.fields])
    return table.append(typed, operation="COPY INTO", source_files=new, params={"files": len(new)})


def infer_drop_schema(
    spark: SparkSession,
    folder: str,
    schema_file: str,
    sample_files: int = 10,
    pattern: str = "*.parquet",
) -> T.StructType:
    """The drop's schema, inferred once from its oldest files and saved for restarts.

    The first call unions the columns of up to ``sample_files`` oldest
    files (by modification time, then path; the oldest file's type wins
    when files disagree), adds a ``_rescued`` string
    column for fields that will not fit, and saves the result to
    ``schema_file``.  Later calls read the saved schema, even if newer files
    differ, so a restarted stream keeps its columns.
    """
    saved = read_saved_schema(spark, schema_file)
    if saved is not None:
        return saved
    sample = [r["path"] for r in list_files(spark, folder, pattern).limit(sample_files).collect()]
    if not sample:
        raise FileNotFoundError(f"no files to infer a schema from in {folder}")
    # Footers are read one file at a time, because Parquet refuses to merge
    # conflicting types; the oldest file's type wins and later misfits are
    # rescued when the rows are read.
    merged: dict = {}
    for p in sample:
        for f in spark.read.parquet(p).schema.fields:
            merged.setdefault(f.name, T.StructField(f.name, f.dataType, True))
    fields = [f for n, f in merged.items() if n != RESCUED] + [T.StructField(RESCUED, T.StringType())]
    schema = T.StructType(fields)
    save_schema(spark, schema_file, schema)
    return schema


def schema_rows(schema: T.StructType) -> list[tuple[str, str, int]]:
    """``(column_name, data_type, position)`` of every column of a schema."""
    return [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]


def rescue_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit a frame read with its own schema to ``schema``, rescuing misfits.

    Columns of ``schema`` are cast with ``try_cast``; a missing one is null.
    Columns the schema lacks, and values whose cast fails, go into
    ``_rescued`` as a JSON object (null when nothing was rescued).
    """
    own = {f.name: f.dataType for f in df.schema.fields}
    target = [f for f in schema.fields if f.name != RESCUED]
    names = {f.name for f in target}
    cols, misfit_entries = [], []
    for f in target:
        if f.name not in own:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif own[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cast = F.col(f.name).try_cast(f.dataType)
            cols.append(cast.alias(f.name))
            misfit_entries.append((f.name, F.when(F.col(f.name).isNotNull() & cast.isNull(), F.col(f.name))))
    extras = [(n, F.col(n)) for n in df.columns if n not in names and n != RESCUED]
    entries = extras + misfit_entries
    if entries:
        # to_json leaves out null fields, so only rescued values appear.
        packed = F.to_json(F.struct(*[v.alias(n) for n, v in entries]))
        rescued = F.when(packed != F.lit("{}"), packed)
    else:
        rescued = F.lit(None).cast("string")
    return df.select(*cols, rescued.alias(RESCUED))
