"""Starting a stream, and storing its results so that a replayed micro-batch changes nothing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.keys import top_n_per_key
from ordermill.session import default_settings
from ordermill.storage import NumberedFolders, scratch_scope

# Every this many micro-batches, a table of upserts is folded into one folder again.
COMPACT_EVERY = 100


@dataclass(frozen=True)
class LiveTable:
    """A running stream, and `read` for the table as it stands after the last micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the stream to end and return the final table."""
        self.query.awaitTermination()
        return self.read()


def start(
    rows: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run `on_batch` at an interval such as '5 minutes', or else until the input is used up."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            on_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = rows.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    # A stream keeps a copy of the settings that it starts with.
    with default_settings(rows.sparkSession):
        return writer.foreachBatch(run_batch).trigger(**trigger).start()


def start_overwrite_sink(
    totals: DataFrame, folder: str, every: str | None
) -> LiveTable:
    """Keep a small streaming aggregate as a table, replacing it every time."""
    versions = NumberedFolders(totals.sparkSession, f"{folder}/table", totals.schema)

    def replace(batch: DataFrame, batch_id: int) -> None:
        _store_state_rows(versions, batch_id, batch)

    return LiveTable(
        start(totals, folder, replace, every, "complete"), versions.read_latest
    )


class ChangeLog:
    """A table kept as the changes of each micro-batch, which `fold` turns into its current rows.

    The cost of an update thus follows the size of the update, not that of the table. Now and then
    the folded table is written instead, so that reading never has to go far back.
    """

    def __init__(
        self, folders: NumberedFolders, fold: Callable[[DataFrame], DataFrame]
    ):
        self.folders, self.fold = folders, fold

    def write(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPACT_EVERY == 0:
            stored = self.folders.read_all(
                since=batch_id - COMPACT_EVERY, before=batch_id
            )
            changes = self.fold(stored.unionByName(changes))
        _store_state_rows(self.folders, batch_id, changes)

    def read(self) -> DataFrame:
        last = self.folders.last_number()
        rows = self.folders.read_all(since=last - last % COMPACT_EVERY, before=last + 1)
        return self.fold(rows) if last % COMPACT_EVERY else rows


class UpsertLog(ChangeLog):
    """A change log of rows like those of `totals`, in which the newest row of each key counts."""

    def __init__(self, totals: DataFrame, keys: Sequence[str], path: str):
        schema = totals.selectExpr("*", "0L AS batch_id").schema
        folders = NumberedFolders(totals.sparkSession, path, schema)
        super().__init__(
            folders, lambda rows: top_n_per_key(rows, keys, ["batch_id DESC"])
        )

    def write(self, changes: DataFrame, batch_id: int) -> None:
        super().write(changes.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")


def start_upsert_sink(
    totals: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> LiveTable:
    """Keep a large streaming aggregate as a table with one row per key."""
    table = UpsertLog(totals, keys, f"{folder}/table")
    return LiveTable(start(totals, folder, table.write, every, "update"), table.read)


def _store_state_rows(folders: NumberedFolders, batch_id: int, rows: DataFrame) -> None:
    """Store a micro-batch once. A replay is still computed, for that is what commits its state."""
    if batch_id in folders.locations():
        rows.write.format("noop").mode("append").save()
    else:
        folders.write(batch_id, rows)
