"""Bronze, silver and gold: the refinement steps of the record stream.

Each step is a plain ``DataFrame -> DataFrame`` function, so the streaming
queries and the batch backfills share one definition of every layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.functions.payload import (
    any_case_fields,
    fields_to_json,
    key_to_double,
    only_object,
    parse_payload,
    payload_text,
    rescued_fields,
    strict_numbers,
)
from gearwatch.schemas import CHANNELS, GOLD_COLUMNS, PAYLOAD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA


def to_bronze(records: DataFrame, key_col: str = "partitionKey", data_col: str = "data", carry=()) -> DataFrame:
    """One bronze row per delivered record: numeric ``key`` and payload ``value``.

    Nothing is parsed, filtered or deduplicated; a record delivered twice
    gives two rows.  ``carry`` names envelope columns to pass through.
    """
    return records.select(
        key_to_double(F.col(key_col)).alias("key"),
        payload_text(F.col(data_col)).alias("value"),
        *carry,
    )


def parse_once(bronze: DataFrame, schema=None, keep=("value",)) -> DataFrame:
    """Bronze with the parsed payload as ``_payload``, parsed exactly once per row.

    A filter on a parsed field would otherwise be pushed below the
    projection and parse every payload a second time; a one-element
    ``inline`` is a boundary the optimizer keeps, so each payload is parsed
    once and the filter runs on the result.
    """
    schema = PAYLOAD_SCHEMA if schema is None else schema
    extra = [c for c in keep if c != "value"]
    raw = bronze.select(parse_payload(F.col("value"), schema).alias("_raw"), "value", *extra)
    parsed = strict_numbers(F.col("value"), F.col("_raw"), schema)
    return raw.select(F.inline(F.array(F.struct(parsed.alias("_payload"), *keep))))


def to_silver(bronze: DataFrame, carry=(), schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Parse payloads against the sensor schema; keep rows with a numeric ID.

    Payload fields outside ``schema`` (by default TORQUE) are dropped, and so
    is every record whose payload is not a JSON object carrying a JSON-number
    ``ID``.  ``carry`` names bronze columns to pass through.
    """
    parsed = parse_once(bronze, schema, keep=tuple(carry))
    out = parsed.select(*[F.col(f"_payload.{c}").alias(c) for c in schema.names], *carry)
    return out.where(F.col("ID").isNotNull())


def payload_rejects(bronze: DataFrame) -> DataFrame:
    """The bronze rows that silver drops, unchanged, to find bad senders."""
    parsed = parse_once(bronze, SILVER_SCHEMA, keep=("key", "value"))
    return parsed.where(F.col("_payload.ID").isNull()).select("key", "value")


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Rejected bronze rows with silver's columns as far as they can be read, ``id_source`` and ``repaired``.

    The payload may be an array of one object, and its keys and text may be
    in any letter case.  The turbine is the payload's ID, as a number or as
    text, else the record's own key (``id_source`` 'payload' or 'key').  A
    row is repaired if it has a turbine and at least one channel value.
    """
    once = lambda df, name, value: df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
    fields = once(rejects, "_fields", any_case_fields(only_object(F.col("value")), SILVER_COLUMNS))
    texts = once(fields, "_json", fields_to_json(F.col("_fields")))
    read = once(texts, "_read", strict_numbers(F.col("_json"), parse_payload(F.col("_json"), SILVER_SCHEMA), SILVER_SCHEMA))
    ids = F.filter("_fields", lambda f: f["name"] == "ID")
    sent = F.get(ids, F.size(ids) - 1)["json"]
    own = F.when(sent.startswith('"'), key_to_double(F.from_json(F.concat(F.lit("["), sent, F.lit("]")), "array<string>")[0])).otherwise(F.col("_read.ID"))
    columns = {c: F.col(f"_read.{c}") for c in SILVER_COLUMNS} | {"ID": F.coalesce(own, "key")}
    measured = F.greatest(*[F.coalesce(~F.isnan(f"_read.{c}") & F.col(f"_read.{c}").isNotNull(), F.lit(False)) for c in CHANNELS])
    return read.select(
        "key", "value", *[v.alias(c) for c, v in columns.items()],
        F.when(own.isNotNull(), "payload").otherwise("key").alias("id_source"),
        (F.col("_read").isNotNull() & columns["ID"].isNotNull() & measured).alias("repaired"))


def to_silver_with_rescue(bronze: DataFrame) -> DataFrame:
    """Silver rows plus ``_rescued``: JSON of every payload field that did not fit."""
    parsed = parse_once(bronze)
    return parsed.select(
        *[F.col(f"_payload.{c}").alias(c) for c in SILVER_COLUMNS],
        rescued_fields(F.col("value"), F.col("_payload")).alias("_rescued"),
    ).where(F.col("ID").isNotNull())


def status_rows(status_drop: DataFrame) -> DataFrame:
    """The typed status rows (``ID int, STATUS string``) of a status drop."""
    return status_drop.select(F.col("ID").cast("int").alias("ID"), F.col("STATUS").cast("string").alias("STATUS"))


def latest_status(status_drop: DataFrame) -> DataFrame:
    """One status per turbine (``ID double, STATUS string``): the one its latest file gives.

    If that file names several, the alphabetically first counts.
    """
    known = status_drop.where(F.col("STATUS").isNotNull() & F.col("ID").isNotNull())
    by_file = known.groupBy(F.col("ID").cast("double").alias("ID"), "file_modified").agg(F.min("STATUS").alias("STATUS"))
    return by_file.groupBy("ID").agg(F.max(F.struct("file_modified", "STATUS"))["STATUS"].alias("STATUS"))


def label_readings(silver: DataFrame, status: DataFrame) -> DataFrame:
    """Left-join readings to turbine status on ``ID``; gold keeps all of silver's columns and its ID.

    The integer status ID compares as a number with the double reading ID.
    Unknown turbines get a null STATUS, and two status rows for one turbine
    give two gold rows per reading.  Adaptive execution picks the join by the
    status rows' bytes and splits a turbine that sends most readings.
    """
    dim = status.select(F.col("ID").alias("_status_id"), "STATUS").where(F.col("_status_id").isNotNull())
    joined = silver.join(dim, silver["ID"] == dim["_status_id"], "left")
    return joined.select(*[silver[c] for c in silver.columns], dim["STATUS"])


def label_readings_as_of(silver: DataFrame, status: DataFrame, arrived: str, loaded: str) -> DataFrame:
    """Label each reading with the status rows loaded by the time its record arrived.

    This is what a gold stream that re-reads the status table in every
    micro-batch produces, computed in one batch: a reading joins only the
    status rows whose ``loaded`` time is at or before its record's
    ``arrived`` time, and gets a null STATUS when there are none.
    """
    dim = status.select(F.col("ID").alias("_status_id"), "STATUS", F.col(loaded).alias("_loaded")).where(
        F.col("_status_id").isNotNull()
    )
    cond = (silver["ID"] == dim["_status_id"]) & (dim["_loaded"] <= silver[arrived])
    joined = silver.join(dim, cond, "left")
    return joined.select(*[joined[c] for c in SILVER_COLUMNS], dim["STATUS"])


def gold_from_records(records: DataFrame, status: DataFrame) -> DataFrame:
    """Gold as one batch plan: records -> bronze -> silver -> labelled readings."""
    return label_readings(to_silver(to_bronze(records)), status)


def gold_check_columns(gold: DataFrame) -> DataFrame:
    """The gold layer's check query: turbine, time, first channel, speed, status."""
    return gold.select("ID", "TIMESTAMP", "AN3", "SPEED", "STATUS")


def select_gold(df: DataFrame) -> DataFrame:
    """Project any frame with gold's columns onto gold's column order."""
    return df.select(*GOLD_COLUMNS)
