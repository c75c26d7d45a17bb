"""Exactly-once writes from a stream to a table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.operators.latest import get_latest_per_key
from reelmart.operators.skew import skew_join
from reelmart.schemas import BIGINT, Table, define_table
from reelmart.sources.store import TableStore, Transaction
from reelmart.sources.tables import TableSource

EPOCH = "epoch"


def create_store_writer(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Create a writer that processes each micro-batch in one transaction. The caller sets a trigger and starts it.

    Spark replays a micro-batch if the query stops before checkpointing it. The epoch ID is committed
    atomically with the batch's changes, so replays are detected and skipped. The checkpoint lives in the
    store's directory, so a store must not be shared between streams.
    """

    def process_batch_once(batch_df: DataFrame, epoch_id: int) -> None:
        with store.transaction() as txn:
            if epoch_id <= txn.marks.get(EPOCH, -1):
                # Stateful operators commit their state only when their output is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            txn.marks[EPOCH] = epoch_id
            process_batch(batch_df, txn)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    return writer.option("checkpointLocation", f"{store.root}/stream-progress")


class KeyedTable:
    """A merge-on-read table with one current row per key. Each micro-batch appends only its changed rows.

    Reads resolve the latest version of each key. Versions are compacted once they span ``max_parts``
    directories, which bounds the read cost and amortises the rewrite cost over many micro-batches.
    """

    def __init__(self, table: Table, keys: Sequence[str], max_parts: int = 24):
        self.versions = define_table(table.name, **table.types, epoch=BIGINT)
        self.keys = list(keys)
        self.values = [name for name in table.columns if name not in keys]
        self.max_parts = max_parts

    def read(self, source: TableSource, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``only`` on the first key column."""
        versions_df = source.read(self.versions)
        join_key, *other_keys = self.keys
        if only is not None and other_keys:
            versions_df = skew_join(
                versions_df,
                only.select(join_key),
                join_key,
                "left_semi",
                spread=F.hash(*other_keys),
            )
        elif only is not None:
            versions_df = versions_df.join(only.select(join_key), join_key, "left_semi")
        return get_latest_per_key(versions_df, self.keys, [EPOCH], self.values)

    def start_with(self, df: DataFrame, txn: Transaction) -> None:
        """Seed the table with rows versioned before every micro-batch, unless it is already initialised."""
        if not txn.parts(self.versions):
            txn.append(self.versions, df.withColumn(EPOCH, F.lit(-1)))

    def upsert(self, df: DataFrame, txn: Transaction) -> DataFrame:
        """Append new row versions and return them as written. Expects at most one per key and micro-batch."""
        if len(txn.parts(self.versions)) >= self.max_parts:
            txn.overwrite(
                self.versions,
                get_latest_per_key(txn.read(self.versions), self.keys, [EPOCH]),
            )
        return txn.append(
            self.versions, df.withColumn(EPOCH, F.lit(txn.marks[EPOCH]))
        ).drop(EPOCH)


def increment_totals(
    deltas_df: DataFrame, txn: Transaction, table: Table, keys: Sequence[str]
) -> None:
    """Add ``deltas_df`` to an aggregate table in which every column other than ``keys`` is a sum."""
    sum_exprs = [F.sum(name).alias(name) for name in table.columns if name not in keys]
    combined_df = txn.read(table).unionByName(deltas_df.select(*table.columns))
    txn.overwrite(table, combined_df.groupBy(*keys).agg(*sum_exprs))
