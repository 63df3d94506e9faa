"""Registry maintenance: devices, secrets, model parameters and subscribers.

Each operator takes the current snapshot and a batch of requests and returns
the next snapshot plus the requests it refused, with a reason. Ordering rules
("latest wins", "first wins") are expressed as keyed aggregates
(``min_by``/``max_by`` over a (time, id) ordering struct), which combine
map-side, so a device or chat with many requests never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S

REGISTRATION_FIELDS = S.DEVICE_COLUMNS


def _order(time_col: str, id_col: str) -> Column:
    return F.struct(F.col(time_col), F.col(id_col))


def _all_present(names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def _rejected(df: DataFrame, id_col: str, reason: Column) -> DataFrame:
    return df.select(F.col(id_col), reason.alias("reason"))


# ---------------------------------------------------------------- devices

def register_devices(devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add registrations; refuse incomplete ones (``invalid``), ids already in the
    registry (``exists``) and later requests for an id already accepted in the
    batch (``duplicate``, ordered by requested_at then request_id)."""
    regs = requests.where(F.col("action") == "register")
    complete = _all_present(REGISTRATION_FIELDS)
    known = devices.select("device_id", F.lit(True).alias("_known"))
    tagged = regs.join(known, "device_id", "left")
    candidates = tagged.where(complete & F.col("_known").isNull())
    winners = candidates.groupBy("device_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in REGISTRATION_FIELDS if c != "device_id"], F.col("request_id")),
                 _order("requested_at", "request_id")).alias("_w")
    )
    accepted = winners.select("device_id", *[F.col(f"_w.{c}").alias(c) for c in REGISTRATION_FIELDS if c != "device_id"],
                              F.col("_w.request_id").alias("request_id"))
    won = accepted.select("request_id", F.lit(True).alias("_won"))
    judged = tagged.join(won, "request_id", "left")
    reason = (
        F.when(~complete, F.lit("invalid"))
        .when(F.col("_known").isNotNull(), F.lit("exists"))
        .when(F.col("_won").isNull(), F.lit("duplicate"))
    )
    rejected = _rejected(judged.where(reason.isNotNull()), "request_id", reason)
    registry = devices.select(*S.DEVICE_COLUMNS).unionByName(accepted.select(*S.DEVICE_COLUMNS))
    return registry, rejected


def rotate_secrets(devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``reset_secret`` requests: the latest valid request per registered device
    sets its secret. Requests missing id or secret are ``invalid``; ids not in
    the registry are ``not_found``. No device is added or removed."""
    resets = requests.where(F.col("action") == "reset_secret")
    valid = F.col("device_id").isNotNull() & F.col("secret").isNotNull()
    known = devices.select("device_id", F.lit(True).alias("_known"))
    tagged = resets.join(known, "device_id", "left")
    reason = F.when(~valid, F.lit("invalid")).when(F.col("_known").isNull(), F.lit("not_found"))
    rejected = _rejected(tagged.where(reason.isNotNull()), "request_id", reason)
    latest = tagged.where(valid & F.col("_known").isNotNull()).groupBy("device_id").agg(
        F.max_by(F.col("secret"), _order("requested_at", "request_id")).alias("_new_secret")
    )
    registry = devices.join(latest, "device_id", "left").select(
        *[F.coalesce("_new_secret", "secret").alias("secret") if c == "secret" else F.col(c) for c in S.DEVICE_COLUMNS]
    )
    return registry, rejected


def apply_device_requests(devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply registrations and secret resets one at a time in (requested_at, request_id) order."""
    judged = judge_device_requests(devices, requests)
    rejected = judged.where(F.col("reason").isNotNull()).select("request_id", "reason")
    added = judged.where("_reg_ok").select(*S.DEVICE_COLUMNS)
    latest = judged.where("_reset_ok").groupBy("device_id").agg(
        F.max_by("secret", "_ord").alias("_new_secret"))
    base = devices.select(*S.DEVICE_COLUMNS).unionByName(added)
    registry = base.join(latest, "device_id", "left").select(
        *[F.coalesce("_new_secret", "secret").alias("secret") if c == "secret" else F.col(c) for c in S.DEVICE_COLUMNS]
    )
    return registry, rejected


def judge_device_requests(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request with ``_reg_ok`` or ``_reset_ok`` if it changes the registry, else a ``reason``.

    Per device id the sequence reduces to: the first complete registration is
    accepted if the id was not registered before the batch; a reset is accepted
    once the id exists (before the batch, or after that registration); the last
    accepted reset sets the secret. All of it is keyed aggregation, no loop.
    """
    ordered = requests.withColumn("_ord", _order("requested_at", "request_id"))
    known = devices.select("device_id", F.lit(True).alias("_known"))
    complete = _all_present(REGISTRATION_FIELDS)
    first_reg = ordered.where((F.col("action") == "register") & complete).groupBy("device_id").agg(
        F.min("_ord").alias("_reg_ord"))
    tagged = ordered.join(known, "device_id", "left").join(first_reg, "device_id", "left")
    is_known = F.col("_known").isNotNull()
    reg_accepted = (F.col("action") == "register") & complete & ~is_known & (F.col("_ord") == F.col("_reg_ord"))
    reset_ok = F.col("device_id").isNotNull() & F.col("secret").isNotNull()
    reset_accepted = (F.col("action") == "reset_secret") & reset_ok & (
        is_known | (F.col("_reg_ord").isNotNull() & ~is_known & (F.col("_reg_ord") < F.col("_ord"))))
    reason = (
        F.when(F.col("action") == "register",
               F.when(~complete, F.lit("invalid")).when(~reg_accepted, F.lit("exists")))
        .when(F.col("action") == "reset_secret",
              F.when(~reset_ok, F.lit("invalid")).when(~reset_accepted, F.lit("not_found")))
        .otherwise(F.lit("unknown_action"))
    )
    return tagged.select("*", reg_accepted.alias("_reg_ok"), reset_accepted.alias("_reset_ok"), reason.alias("reason"))


def list_devices(devices: DataFrame) -> DataFrame:
    """Registered devices with their attributes; never the secret."""
    return devices.select(*S.DEVICE_ATTRIBUTES)


# ---------------------------------------------------------------- secrets at rest

def _key_column(spark, master_key: bytes) -> Column:
    # The key travels as data in a one-row relation read through a scalar
    # subquery, never as a literal, so it does not show up in plan text or logs.
    return spark.createDataFrame([(bytearray(master_key),)], "_mk binary").scalar()


def seal_secrets(devices: DataFrame, master_key: bytes) -> DataFrame:
    """Encrypt each secret with AES-GCM under ``master_key`` (16, 24 or 32 bytes).

    Ciphertexts are randomised; the plain secret is not in the output.
    """
    key = _key_column(devices.sparkSession, master_key)
    return devices.select(
        *S.DEVICE_ATTRIBUTES, F.aes_encrypt(F.col("secret"), key, F.lit("GCM")).alias("sealed_secret"))


def unseal_secrets(sealed: DataFrame, master_key: bytes) -> DataFrame:
    """Decrypt ``sealed_secret`` back into ``secret``; null where the key is wrong."""
    key = _key_column(sealed.sparkSession, master_key)
    return sealed.select(
        *S.DEVICE_ATTRIBUTES, F.try_aes_decrypt(F.col("sealed_secret"), key, F.lit("GCM")).alias("secret"))


def load_sealed_registry(sealed: DataFrame, master_key: bytes) -> DataFrame:
    """Unseal and fail loudly if any secret does not decrypt: a wrong master key
    must stop the load, not dead-letter every reading."""
    opened = unseal_secrets(sealed, master_key)
    failed = opened.where(F.col("secret").isNull()).limit(1).count()
    if failed:
        raise ValueError("registry secrets failed to decrypt with the supplied master key")
    return opened


# ---------------------------------------------------------------- model parameters

PARAM_NULL_CODES = ["model_id", "metric_name", "threshold_type", "a0", "a1", "a2", "a3"]


def param_violations(changes: DataFrame) -> DataFrame:
    """Each change plus ``violations``: sorted codes for nulls, a bad threshold type and
    a key that another change of the batch also has."""
    key_present = _all_present(S.PARAM_KEY)
    dup_keys = changes.where(key_present).groupBy(*S.PARAM_KEY).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select(*S.PARAM_KEY, F.lit(True).alias("_dup"))
    tagged = changes.join(dup_keys, S.PARAM_KEY, "left")
    codes = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in PARAM_NULL_CODES]
    codes.append(F.when(F.col("threshold_type").isNotNull() & ~F.col("threshold_type").isin(*S.THRESHOLD_TYPES),
                        F.lit("bad_threshold_type")))
    codes.append(F.when(F.col("_dup").isNotNull(), F.lit("duplicate_key")))
    violations = F.sort_array(F.filter(F.array(*codes), lambda x: x.isNotNull()))
    return tagged.withColumn("violations", violations).drop("_dup")


def valid_param_change() -> Column:
    """Whether a parameter change has all its values and a known threshold type."""
    return _all_present(PARAM_NULL_CODES) & F.col("threshold_type").isin(*S.THRESHOLD_TYPES)


def upsert_model_params(params: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert valid changes on (model_id, metric_name, threshold_type); the latest change
    per key (changed_at, then change_id) wins. Invalid changes are refused."""
    valid = valid_param_change()
    checked = param_violations(changes)
    rejected = checked.where(~valid).select(
        "change_id", F.array_join(F.filter("violations", lambda x: x != "duplicate_key"), ",").alias("reason"))
    winners = changes.where(valid).groupBy(*S.PARAM_KEY).agg(
        F.max_by(F.struct("a0", "a1", "a2", "a3", "notes"), _order("changed_at", "change_id")).alias("_w"))
    winners = winners.select(*S.PARAM_KEY, *[F.col(f"_w.{c}").alias(c) for c in ("a0", "a1", "a2", "a3", "notes")])
    kept = params.select(*S.PARAM_COLUMNS).join(winners.select(*S.PARAM_KEY), S.PARAM_KEY, "left_anti")
    return kept.unionByName(winners.select(*S.PARAM_COLUMNS)), rejected


# ---------------------------------------------------------------- subscribers


def _sequential_refusals(reqs: DataFrame, subscribers: DataFrame, is_sub: Column, is_unsub: Column) -> DataFrame:
    from pyspark.sql import Window
    invalid_reason = (
        F.when(~F.col("action").isin("subscribe", "unsubscribe"), F.lit("unknown_action"))
        .when(F.col("_chat").isNull(), F.lit("invalid_chat_id"))
        .when((F.col("action") == "subscribe") & F.col("username").isNull(), F.lit("missing_username"))
    )
    invalid = reqs.where(invalid_reason.isNotNull()).select("request_id", invalid_reason.alias("reason"))
    # State just before each valid request: the previous valid request of that chat
    # decides it, else whether the chat was subscribed before the batch. The window
    # only spans one chat's requests in a change batch.
    valid = reqs.where(is_sub | is_unsub)
    prev = F.lag("action").over(Window.partitionBy("_chat").orderBy("_ord"))
    initially = subscribers.select(F.col("chat_id").alias("_chat"), F.lit(True).alias("_was"))
    staged = valid.withColumn("_prev", prev).join(initially, "_chat", "left")
    present_before = F.when(F.col("_prev").isNotNull(), F.col("_prev") == "subscribe").otherwise(
        F.col("_was").isNotNull())
    noop_reason = (
        F.when((F.col("action") == "subscribe") & present_before, F.lit("already_subscribed"))
        .when((F.col("action") == "unsubscribe") & ~present_before, F.lit("not_subscribed"))
    )
    noops = staged.where(noop_reason.isNotNull()).select("request_id", noop_reason.alias("reason"))
    return invalid.unionByName(noops)


def list_subscribers(subscribers: DataFrame) -> DataFrame:
    """Current subscribers, unchanged."""
    return subscribers.select("chat_id", "username")
