"""Fold the log of staff edits into the tables it edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaver.sources.tables import SCHEMAS, distinct_by

#: Tables that can be edited, by their key.
EDITED = {"answer_id": "canned_answers", "ban_id": "bans", "agent_id": "agents", "group_id": "agent_groups"}


def _fits(value: Column, kind: T.DataType) -> Column:
    """Whether a text is a value of a column's type; NULL always is."""
    if isinstance(kind, (T.LongType, T.IntegerType)):
        fits = value.rlike(r"^-?[0-9]+\z") & value.try_cast(kind).isNotNull()
    elif isinstance(kind, T.BooleanType):
        fits = value.isin("true", "false")
    else:
        fits = F.lit(True)
    return value.isNull() | fits


def _valid(key: str) -> Column:
    """Whether all changes of an add or save name columns of the key's table with fitting values."""
    fields = [f for f in SCHEMAS[EDITED[key]].fields if f.name != key]

    def one(change: Column) -> Column:
        good = F.lit(False)
        for field in fields:
            good = F.when(change["name"].eqNullSafe(F.lit(field.name)), _fits(change["value"], field.dataType)).otherwise(good)
        return good
    return F.forall(F.coalesce("changes", F.array().cast(SCHEMAS["staff_edits"]["changes"].dataType)), one)


def checked_edits(edits: DataFrame) -> DataFrame:
    """Each edit once, with ``good``; edits of whole member sets are left out."""
    filled = sum(F.col(key).isNotNull().cast("int") for key in EDITED)
    valid = F.lit(False)
    for key in EDITED:
        valid = F.when(F.col(key).isNotNull(), _valid(key)).otherwise(valid)
    good = F.col("action").isin("add", "save", "delete") & (filled == 1) & ((F.col("action") == "delete") | valid)
    return distinct_by(edits, "edit_id").filter(F.col("action") != "members").withColumn("good", F.coalesce(good, F.lit(False)))


def apply_edits(snapshot: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """The next snapshot of the table that ``key`` names, after all good edits in time order.

    A record's last 'add' or 'delete' settles whether it exists and where its columns start
    from; after that, the last value saved for a column stands. So one grouping by record
    gives the result, with no row-by-row replay, and arrival order doesn't matter.
    """
    columns = [f for f in SCHEMAS[EDITED[key]].fields if f.name != key]
    mine = (checked_edits(edits).filter(F.col("good") & F.col(key).isNotNull())
            .select(key, "action", F.struct("edited_at", "edit_id").alias("_when"), "changes"))
    settled = (mine.filter(F.col("action") != "save").groupBy(key)
               .agg(F.max(F.struct("_when", "action")).alias("_last")))
    saved = (mine.filter(F.col("action") != "delete").join(settled, key, "left")
             .filter(F.col("_last").isNull() | (F.col("_when") >= F.col("_last._when")))
             .select(key, "_when", F.posexplode("changes").alias("_at", "_change")))
    latest = saved.groupBy(key).agg(*[
        F.max(F.when(F.col("_change.name") == f.name, F.struct("_when", "_at", F.col("_change.value").alias("value"))))
        .alias("_" + f.name) for f in columns])
    merged = (snapshot.withColumn("_old", F.lit(True)).join(settled, key, "full_outer").join(latest, key, "left"))
    fresh = F.col("_last").isNotNull()  # created anew: nothing of the old row stays
    exists = F.when(fresh, F.col("_last.action") == "add").otherwise(F.coalesce("_old", F.lit(False)))
    value = lambda f: (F.when(F.col("_" + f.name).isNotNull(), F.col(f"_{f.name}.value").cast(f.dataType))
                       .when(~fresh, F.col(f.name)).alias(f.name))
    return merged.filter(exists).select(key, *map(value, columns)).select(*snapshot.columns)
