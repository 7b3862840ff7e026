"""Column names and schemas of the turbine telemetry tables."""

from pyspark.sql import types as T

# The eight gearbox vibration channels, in their canonical order.
CHANNELS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]

# Every numeric payload key that is parsed as a double.
NUMERIC_PAYLOAD_KEYS = CHANNELS + ["SPEED", "TORQUE", "ID"]

# The fixed schema a JSON payload is parsed against.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in NUMERIC_PAYLOAD_KEYS]
    + [T.StructField("TIMESTAMP", T.TimestampType())]
)

# Silver keeps the payload without TORQUE.
SILVER_COLUMNS = CHANNELS + ["SPEED", "ID", "TIMESTAMP"]
SILVER_SCHEMA = T.StructType([PAYLOAD_SCHEMA[c] for c in SILVER_COLUMNS])

# Gold is silver plus the turbine's recorded status.
GOLD_COLUMNS = SILVER_COLUMNS + ["STATUS"]
GOLD_SCHEMA = T.StructType(list(SILVER_SCHEMA.fields) + [T.StructField("STATUS", T.StringType())])

# The typed status table.
STATUS_SCHEMA = T.StructType([T.StructField("ID", T.IntegerType()), T.StructField("STATUS", T.StringType())])

# The columns the training table keeps from the labelled file drop.
ML_COLUMNS = ["ID"] + CHANNELS + ["SPEED", "TIMESTAMP", "STATUS"]
ML_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in ["ID"] + CHANNELS + ["SPEED"]]
    + [T.StructField("TIMESTAMP", T.TimestampType()), T.StructField("STATUS", T.StringType())]
)

# Bronze holds the numeric partition key and the payload text.
BRONZE_SCHEMA = T.StructType([T.StructField("key", T.DoubleType()), T.StructField("value", T.StringType())])

# Status values the classifier learns.
DAMAGED = "damaged"
HEALTHY = "healthy"
