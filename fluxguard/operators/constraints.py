"""Table constraints as row flags: NOT NULL, primary key and allowed values.

A database refuses a whole statement when one row breaks a constraint; here
each row is flagged instead, so a batch can be split into rows to apply and
rows to set aside with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S


def check_constraints(df: DataFrame, not_null: list[str], key: list[str] | None = None,
                      allowed: dict[str, tuple] | None = None) -> DataFrame:
    """``df`` plus ``violations``: sorted codes ``null_<col>``, ``bad_<col>`` (a non-null
    value outside ``allowed[col]``) and ``duplicate_key`` (a complete key shared with
    another row). Keys are counted where they lie, and only repeated ones are joined back."""
    codes = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in not_null]
    for col, values in (allowed or {}).items():
        codes.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*values), F.lit(f"bad_{col}")))
    out = df
    if key:
        repeated = df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
        out = df.join(repeated.select(*key, F.lit(True).alias("_dup")), key, "left").select(*df.columns, "_dup")
        codes.append(F.when(F.col("_dup"), F.lit("duplicate_key")))
    out = out.withColumn("violations", F.sort_array(F.filter(F.array(*codes), lambda x: x.isNotNull())))
    return out.drop("_dup") if key else out


def param_row_violations(params: DataFrame) -> DataFrame:
    """Parameter rows: all but notes NOT NULL, type lower or upper, three-column key."""
    return check_constraints(params, ["model_id", "metric_name", "threshold_type", "a0", "a1", "a2", "a3"],
                             S.PARAM_KEY, {"threshold_type": S.THRESHOLD_TYPES})
