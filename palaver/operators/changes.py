"""Applying edits to snapshot tables: upserts and deletes by key, ban expiry, single
permission bits, binding new threads to visits, and bulk lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.sources.tables import current_threads

DAY = 86400


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str | list[str], order: str = "change_id",
                  op: str = "op") -> DataFrame:
    """Next snapshot after a batch of changes: per key the latest change (by ``order``)
    wins; 'delete' removes the row, 'upsert' inserts or replaces it with the change's
    values. Columns that ``changes`` lacks keep the snapshot's value; a NULL empties the column.

    Changes carry the snapshot's columns plus ``op`` and ``order`` columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = (changes.groupBy(*keys)
              .agg(F.max_by(F.struct(*[c for c in changes.columns if c not in keys]), F.col(order)).alias("c"))
              .select(*keys, "c.*"))
    kept = snapshot.join(latest.select(*keys), keys, "left_anti")
    cols = [c for c in snapshot.columns if c not in keys]
    old = snapshot.select(*keys, *[F.col(c).alias("_old_" + c) for c in cols])
    upserts = latest.filter(F.col(op) != "delete").join(old, keys, "left")
    merged = upserts.select(*keys, *[
        F.col(c if c in changes.columns else "_old_" + c).alias(c)
        for c in cols])
    return kept.unionByName(merged.select(*snapshot.columns))


def ban_rows(requests: DataFrame, now: int) -> DataFrame:
    """Ban edits (ban_id, address, comment, days) as ban rows expiring ``days`` after now."""
    return requests.select("ban_id", "address", "comment", F.lit(now).cast("long").alias("created_at"),
                           (F.lit(now) + F.col("days") * DAY).cast("long").alias("expires_at"))


def set_permission_bits(agents: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply (agent_id, bit, on) edits: set or clear single bits of the permission mask."""
    per_agent = edits.groupBy("agent_id").agg(
        F.aggregate(F.collect_list(F.when(F.col("on"), F.pow(F.lit(2), F.col("bit")).cast("int"))),
                    F.lit(0), lambda a, x: a.bitwiseOR(F.coalesce(x, F.lit(0)))).alias("_set"),
        F.aggregate(F.collect_list(F.when(~F.col("on"), F.pow(F.lit(2), F.col("bit")).cast("int"))),
                    F.lit(0), lambda a, x: a.bitwiseOR(F.coalesce(x, F.lit(0)))).alias("_clear"))
    j = agents.join(per_agent, "agent_id", "left")
    perm = F.coalesce(F.col("permissions"), F.lit(0))
    new = F.when(F.col("_set").isNull(), F.col("permissions")).otherwise(
        perm.bitwiseOR(F.col("_set")).bitwiseAND(F.bitwise_not(F.col("_clear"))))
    return j.withColumn("permissions", new.cast("int")).select(*agents.columns)


def bind_new_threads(visitors: DataFrame, threads: DataFrame) -> DataFrame:
    """Visits with their bound thread: a visitor token's newest thread binds to every
    visit row of that token (the previous binding stays when the token has none)."""
    newest = (current_threads(threads).filter(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max_by("thread_id", F.struct("created_at", "thread_id")).alias("_new")))
    j = visitors.join(newest, "user_id", "left")
    return j.withColumn("thread_id", F.coalesce("_new", "thread_id")).select(*visitors.columns)


def lookup(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Bulk form of the by-key fetches: rows of ``df`` whose key appears in ``keys``.

    A semi-join: the planner broadcasts ``keys`` when it is small, else sort-merges.
    """
    on = [on] if isinstance(on, str) else on
    return df.join(keys.select(*on).distinct(), on, "left_semi")
