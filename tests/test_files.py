import json
import os
import tempfile
import time

from gearwatch.operators.changes import VersionedTable
from gearwatch.schemas import STATUS_SCHEMA
from gearwatch.sources.files import FooterSchemas, infer_drop_schema, list_files, load_files_once


def _write(spark, folder, rows, schema, mtime):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (mtime, mtime))


ML = "ID double, AN3 double, AN4 double, AN5 double, AN6 double, AN7 double, AN8 double, AN9 double, AN10 double, SPEED double, TIMESTAMP timestamp, STATUS string"


def _ml_row(i, status="healthy", torque=None):
    base = (float(i), 1.0 * i, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, None, status)
    return base if torque is None else base + (torque,)


def test_status_files_load_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="drop-")
    now = time.time()
    _write(spark, f"{root}/a", [(1, "damaged"), (None, "healthy"), (1, "damaged")], "ID int, STATUS string", now - 30)
    table = VersionedTable(spark, f"{root}/_status", "status")
    assert load_files_once(spark, root, table, STATUS_SCHEMA) == 1
    assert load_files_once(spark, root, table, STATUS_SCHEMA) is None
    # A re-sent file under a new path counts as new.
    _write(spark, f"{root}/b", [(1, "damaged")], "ID int, STATUS string", now - 10)
    assert load_files_once(spark, root, table, STATUS_SCHEMA) == 2
    got = sorted((r["ID"] or -1, r["STATUS"]) for r in table.read().collect())
    assert got == [(-1, "healthy"), (1, "damaged"), (1, "damaged"), (1, "damaged")]


def test_schema_is_inferred_once_and_saved(spark):
    root = tempfile.mkdtemp(prefix="drop-")
    now = time.time()
    _write(spark, f"{root}/f1", [_ml_row(1)], ML, now - 50)
    schema_file = f"{root}_schemas/ml"
    first = infer_drop_schema(spark, root, schema_file, sample_files=10)
    assert "TORQUE" not in first.names and first.names[-1] == "_rescued"
    _write(spark, f"{root}/f2", [_ml_row(2, torque=5.0)], ML + ", TORQUE double", now - 40)
    again = infer_drop_schema(spark, root, schema_file, sample_files=10)
    assert again == first
    assert [r["path"].endswith(".parquet") for r in list_files(spark, root).collect()] == [True, True]


def _jobs(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_only_the_first_file_of_a_kind_takes_a_job_to_learn_its_schema(spark, tmp_path):
    for name, columns in (("a", ["id"]), ("b", ["id"]), ("c", ["id", "extra"])):
        spark.range(3).selectExpr("id", "cast(id as string) as extra").select(*columns).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    files = [next(tmp_path.glob(f"{name}/*.parquet")) for name in "abc"]
    footers = FooterSchemas(spark)
    read = [_jobs(spark, f"footer-{i}", lambda f=f: footers.read(str(f))) for i, f in enumerate(files)]
    assert [jobs > 0 for _, jobs in read] == [True, False, True]
    assert [found for found, _ in read] == [(spark.read.parquet(str(f)).schema, 3) for f in files]


def test_small_files_are_counted_without_a_job(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    table.create(spark.range(1).schema)
    for _ in range(3):
        table.append(spark.range(5).coalesce(1))
    assert _jobs(spark, "small-files", lambda: table.small_files(1 << 20)) == (3, 0)
    table.compact()
    assert table.small_files(1 << 20) == table.files().count() == 1
