"""fluxguard: device telemetry on Spark.

Decodes signed sensor readings from a topic, verifies their HMAC signatures
against a device registry, computes per-device limits from temperature, usage
and age, raises alerts and subscriber notifications, maintains the registry
tables and stores readings in a keyed, hour-chunked time-series layout.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on batch tables and inside
Structured Streaming micro-batches.
"""

__all__ = ["schemas"]
