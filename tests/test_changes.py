import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gearwatch.operators.changes import AmbiguousMerge, SchemaMismatch, VersionedTable, VersionNotFound

SCHEMA = "k long, v string"


def _table(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t")
    t.create(spark.createDataFrame([], SCHEMA).schema)
    return t


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_delete_keeps_rows_where_predicate_is_null(spark):
    t = _table(spark)
    t.append(spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (1, "a")], SCHEMA))
    v = t.delete(F.col("k") == 1)
    assert v == 2
    assert _rows(t.read()) == Counter({(None, "b"): 1, (2, "c"): 1})
    assert _rows(t.read(1)) == Counter({(1, "a"): 2, (None, "b"): 1, (2, "c"): 1})
    t.delete()
    assert t.read().count() == 0


def test_update_evaluates_against_old_row_and_keeps_history(spark):
    t = _table(spark)
    t.append(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA))
    t.update({"v": F.concat(F.col("v"), F.lit("!")), "k": F.col("k") + 10}, F.col("k") == 1)
    assert _rows(t.read()) == Counter({(11, "a!"): 1, (2, "b"): 1, (None, "c"): 1})
    t.update({"v": F.lit("z")})
    assert _rows(t.read()) == Counter({(11, "z"): 1, (2, "z"): 1, (None, "z"): 1})
    assert _rows(t.read(2)) == Counter({(11, "a!"): 1, (2, "b"): 1, (None, "c"): 1})


def test_merge_insert_null_keys(spark):
    t = _table(spark)
    t.append(spark.createDataFrame([(1, "a"), (None, "n")], SCHEMA))
    src = spark.createDataFrame([(1, "x"), (None, "n"), (3, "c"), (3, "c")], SCHEMA)
    t.merge_insert(src, ["k"])
    assert _rows(t.read()) == Counter({(1, "a"): 1, (None, "n"): 2, (3, "c"): 2})
    t2 = _table(spark)
    t2.append(spark.createDataFrame([(1, "a"), (None, "n")], SCHEMA))
    t2.merge_insert(src, ["k"], null_safe=True)
    assert _rows(t2.read()) == Counter({(1, "a"): 1, (None, "n"): 1, (3, "c"): 2})


def test_general_merge_and_ambiguity(spark):
    t = _table(spark)
    t.append(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], SCHEMA))
    src = spark.createDataFrame(
        [(1, "upsert", "A"), (2, "delete", None), (4, "upsert", "D"), (5, "delete", None)], "k long, action string, v string"
    )
    t.merge(src, ["k"], action_col="action", update_cols=["v"])
    assert _rows(t.read()) == Counter({(1, "A"): 2, (3, "c"): 1, (4, "D"): 1})
    log = t.commits()[-1]
    assert (log.rows_updated, log.rows_deleted, log.rows_inserted) == (2, 1, 1)
    dup = spark.createDataFrame([(3, "upsert", "x"), (3, "delete", None)], "k long, action string, v string")
    with pytest.raises(AmbiguousMerge):
        t.merge(dup, ["k"], action_col="action", update_cols=["v"])


def test_missing_version_is_an_error(spark):
    t = _table(spark)
    with pytest.raises(VersionNotFound):
        t.read(7)
    assert t.read(0).count() == 0


def test_schema_enforce_and_evolve(spark):
    t = _table(spark)
    with pytest.raises(SchemaMismatch, match="extra"):
        t.append(spark.createDataFrame([(1, "a", 2.0)], "k long, v string, w double"), source="extra file")
    with pytest.raises(SchemaMismatch):
        t.append(spark.createDataFrame([("1", "a")], "k string, v string"))
    assert t.latest_version() == 0
    t.append(spark.createDataFrame([(1, "a")], SCHEMA))
    t.append(spark.createDataFrame([(2, "b", 2.5)], "k long, v string, w double"), schema_mode="evolve")
    got = sorted(tuple(r) for r in t.read().collect())
    assert got == [(1, "a", None), (2, "b", 2.5)]
    assert t.read(1).columns == ["k", "v"]


def test_replayed_stream_batch_is_skipped(spark):
    t = _table(spark)
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    assert t.append(df, stream_query="q", stream_batch=0) == 1
    assert t.append(df, stream_query="q", stream_batch=0) == 1
    assert t.read().count() == 1


def test_compaction_keeps_rows_and_versions(spark):
    t = _table(spark)
    for i in range(4):
        t.append(spark.createDataFrame([(i, "x"), (i, "y")], SCHEMA))
    t.delete(F.col("k") == 0)
    before = _rows(t.read())
    files_before = t.files().count()
    v = t.compact(target_file_bytes=1 << 30)
    assert _rows(t.read()) == before
    assert t.files().count() <= files_before
    assert _rows(t.read(v - 1)) == before
    assert t.read(2).count() == 4
    t.update({"v": F.lit("z")}, F.col("k") == 1)
    assert _rows(t.read()) == Counter({(1, "z"): 2, (2, "x"): 1, (2, "y"): 1, (3, "x"): 1, (3, "y"): 1})


ops = st.lists(
    st.one_of(
        st.tuples(st.just("append"), st.lists(st.sampled_from([0, 1, 2, None]), min_size=0, max_size=4)),
        st.tuples(st.just("delete"), st.sampled_from([0, 1, 2])),
        st.tuples(st.just("update"), st.sampled_from([0, 1, 2])),
        st.tuples(st.just("merge"), st.lists(st.sampled_from([0, 1, 3, None]), min_size=0, max_size=3)),
        st.tuples(st.just("compact"), st.just(0)),
    ),
    min_size=1,
    max_size=5,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(ops)
def test_random_changes_match_a_list_model(spark, seq):
    t = _table(spark)
    model, snapshots = [], {0: []}
    for op, arg in seq:
        if op == "append":
            rows = [(k, "a") for k in arg]
            t.append(spark.createDataFrame(rows, SCHEMA))
            model = model + rows
        elif op == "delete":
            t.delete(F.col("k") == arg)
            model = [r for r in model if r[0] != arg]
        elif op == "update":
            t.update({"v": F.lit("u")}, F.col("k") == arg)
            model = [(r[0], "u") if r[0] == arg else r for r in model]
        elif op == "merge":
            rows = [(k, "m") for k in arg]
            t.merge_insert(spark.createDataFrame(rows, SCHEMA), ["k"])
            keys = {r[0] for r in model if r[0] is not None}
            model = model + [r for r in rows if r[0] is None or r[0] not in keys]
        else:
            t.compact()
        snapshots[t.latest_version()] = list(model)
    for v, rows in snapshots.items():
        assert _rows(t.read(v)) == Counter(rows)


def test_a_racing_writer_cannot_take_a_committed_version(spark):
    from gearwatch.operators.changes import ConcurrentWrite

    t = _table(spark)
    other = VersionedTable(spark, t.path)
    stale = other.commits()
    t.append(spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(ConcurrentWrite):
        other.append(spark.createDataFrame([(2, "b")], SCHEMA), commits=stale)
    assert _rows(t.read()) == Counter({(1, "a"): 1})


def test_commit_log_blocks_and_summaries(spark, monkeypatch):
    from gearwatch.operators import changes

    monkeypatch.setattr(changes, "LOG_BLOCK", 3)
    t = _table(spark)
    for i in range(7):
        t.append(spark.createDataFrame([(i, "x")], SCHEMA))
    t.delete(F.col("k") == 0)
    monkeypatch.setattr(changes, "_COMMIT_CACHE", {})
    fresh = VersionedTable(spark, t.path)
    assert [c.version for c in fresh.commits()] == list(range(9))
    assert fresh.read(7).count() == 7 and fresh.read().count() == 6
    assert fresh.history().count() == 9
    import os

    names = sorted(n for n in os.listdir(f"{t.path}/_version_blocks") if not n.startswith("."))
    assert names == ["00000000.json", "00000001.json", "00000002.json"]


def test_append_of_counted_rows_does_not_count_them_again(spark, monkeypatch):
    t = _table(spark)
    monkeypatch.setattr(t, "_count_ops", lambda path: pytest.fail("the rows were counted again"))
    t.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), row_count=2)
    assert t.commits()[-1].rows_added == 2 and t.read().count() == 2


def test_append_asks_spark_little_for_each_column(spark, tmp_path, monkeypatch):
    client, asked = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command

    def calls(width):
        rows = spark.range(3).selectExpr(*[f"id + {i} AS c{i}" for i in range(width)])
        table = VersionedTable(spark, str(tmp_path / f"wide{width}"))
        table.create(rows.schema)
        monkeypatch.setattr(client, "send_command", lambda text, *a, **k: asked.append(text) or send(text, *a, **k))
        table.append(rows, row_count=3)
        monkeypatch.setattr(client, "send_command", send)
        assert table.read().where("c3 = c0 + 3").count() == 3
        # Messages that start with "m" only tell that objects of earlier work are no longer needed.
        n = sum(not text.startswith("m") for text in asked)
        asked.clear()
        return n

    assert calls(44) - calls(4) <= 40 * 4
