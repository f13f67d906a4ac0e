"""Each customer's opening balance, spend added by later batches, and total. Each file is processed exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.measures import MONEY_TOTAL_TYPE
from tallygraph.incremental import ledger
from tallygraph.operators.spending import customer_totals
from tallygraph.scratch import materialize
from tallygraph.sources.layouts import PURCHASES
from tallygraph.sources.store import Store, Table

TOTALS_TABLE = Table(
    "totals",
    f"customer_id long, opening {MONEY_TOTAL_TYPE}, added {MONEY_TOTAL_TYPE}, total {MONEY_TOTAL_TYPE}",
    keys=("customer_id",),
    order=("customer_id",),
)


def initialize(store: Store, purchases: DataFrame) -> None:
    """Store each customer's opening balance."""
    store.create(
        {
            TOTALS_TABLE: customer_totals(purchases).withColumns(
                {"opening": F.col("total"), "added": F.lit(0)}
            )
        }
    )


def apply(store: Store, lines: DataFrame) -> None:
    """Add purchases from unprocessed files to the totals. Only the affected customers' rows are written."""
    new_lines, ledger_entry = ledger.unapplied(store, lines)
    batch_totals = materialize(
        customer_totals(PURCHASES.records(new_lines)).selectExpr(
            "customer_id", "total AS delivered"
        )
    )
    opening = F.zeroifnull("opening")
    added = F.zeroifnull("added") + F.col("delivered")
    updated = batch_totals.join(
        store.read_matching(TOTALS_TABLE, batch_totals), "customer_id", "left"
    ).withColumns({"opening": opening, "added": added, "total": opening + added})
    store.commit({TOTALS_TABLE: updated, **ledger_entry})
