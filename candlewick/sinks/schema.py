"""Schema changes on stored tables, made in the catalog: existing files stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.incremental import POLICIES, align


def append_aligned(spark: SparkSession, table: str, batch: DataFrame, policy: str = "append_new_columns") -> list[str]:
    """Append a batch whose schema may differ from the table's; returns the columns added.

    ``append_new_columns`` adds batch-only columns to the table's definition, and stored rows read as null there.
    ``ignore`` keeps the table's columns, ``fail`` raises on any difference.  Dropping or retyping columns means
    rewriting files, so ``sync_all_columns`` is refused when the batch calls for either.
    """
    stored = spark.table(table)
    added = []
    if policy in POLICIES[2:]:
        added = [f for f in batch.schema.fields if f.name not in stored.columns]
        types = {f.name: f.dataType for f in batch.schema.fields}
        if policy == "sync_all_columns" and any(types.get(f.name) != f.dataType for f in stored.schema.fields):
            raise ValueError(f"{table}: columns would have to be dropped or retyped, which needs a rebuild")
        if added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in added)})")
            stored = spark.table(table)
    _, rows = align(stored, batch, "fail" if policy == "fail" else "ignore")
    rows.select(*stored.columns).write.insertInto(table)
    return [f.name for f in added]
