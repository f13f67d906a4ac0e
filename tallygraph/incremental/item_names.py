"""The current name of each item (SCD Type 1). Incoming names overwrite stored ones, and rows are never deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.names import Names
from tallygraph.sources.store import Store, Table

ITEM_NAMES_TABLE = Table("item_names", "item_id long, item_name string", ("item_id",))


def initialize(store: Store, names: DataFrame) -> None:
    """Store the latest name of each item in ``names``."""
    store.create({ITEM_NAMES_TABLE: Names(names).latest()})


def apply(store: Store, batch: DataFrame) -> DataFrame:
    """Upsert a batch of names. Return every item with its ``old_name`` and ``outcome``: inserted, updated or kept."""
    existing = store.read(ITEM_NAMES_TABLE)
    upserts = (
        Names(batch).latest().join(existing, ["item_id", "item_name"], "left_anti")
    )
    changes = store.commit({ITEM_NAMES_TABLE: upserts})[ITEM_NAMES_TABLE]
    merged = existing.toDF("item_id", "old_name").join(changes, "item_id", "full")
    outcome = (
        F.when(F.isnull("old_name"), "inserted")
        .when(F.isnull("item_name"), "kept")
        .otherwise("updated")
    )
    current_name = F.coalesce("item_name", "old_name")
    return merged.select(
        "item_id", current_name.alias("item_name"), "old_name", outcome.alias("outcome")
    )
