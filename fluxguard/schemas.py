"""Schemas of the topic records, readings, alerts and registry tables."""

from pyspark.sql import types as T

READING_FIELDS = ["device_id", "metric_name", "metric_value", "src_timestamp"]
SIGNED_FIELDS = READING_FIELDS + ["signature"]
SERIES_KEY = ["device_id", "metric_name", "src_timestamp"]
RECORD_KEY = ["kafka_partition", "kafka_offset"]

# A topic record as Kafka delivers it, with the value already cast to text.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

READING = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("src_timestamp", T.TimestampType()),
])

SIGNED_READING = T.StructType(READING.fields + [T.StructField("signature", T.StringType())])

THRESHOLDS = T.StructType([
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

ALERT = T.StructType(READING.fields + [
    T.StructField("thresholds", THRESHOLDS),
    T.StructField("alert_type", T.StringType()),
])

COEFFICIENTS = T.StructType([T.StructField(n, T.DoubleType()) for n in ("a0", "a1", "a2", "a3")])

DEVICE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("environment_temp", T.DoubleType()),
    T.StructField("usage_hours", T.DoubleType()),
    T.StructField("install_date", T.TimestampType()),
    T.StructField("secret", T.BinaryType()),
])
DEVICE_ATTRIBUTES = ["device_id", "model_id", "environment_temp", "usage_hours", "install_date"]
DEVICE_COLUMNS = DEVICE_ATTRIBUTES + ["secret"]

MODEL_PARAMS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("threshold_type", T.StringType()),
    T.StructField("a0", T.DoubleType()),
    T.StructField("a1", T.DoubleType()),
    T.StructField("a2", T.DoubleType()),
    T.StructField("a3", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])
PARAM_COLUMNS = [f.name for f in MODEL_PARAMS.fields]
PARAM_KEY = ["model_id", "metric_name", "threshold_type"]

SUBSCRIBER = T.StructType([
    T.StructField("chat_id", T.LongType()),
    T.StructField("username", T.StringType()),
])

# The two alert types the notifier understands.
ALERT_UPPER = "BROKEN_UPPER_THRESHOLD"
ALERT_LOWER = "BROKEN_LOWER_THRESHOLD"
ALERT_TYPES = (ALERT_UPPER, ALERT_LOWER)

# Verification outcomes, first matching condition wins.
STATUS_INCOMPLETE = "incomplete"
STATUS_UNREGISTERED = "unregistered"
STATUS_BAD_SIGNATURE = "bad_signature"
STATUS_VERIFIED = "verified"
# Only where the history of keys is known: signed with a secret the device no longer had.
STATUS_OUTDATED = "outdated_secret"

THRESHOLD_TYPES = ("lower", "upper")
