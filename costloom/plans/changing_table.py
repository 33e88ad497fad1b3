"""A merge-on-read table that supports upserts and deletes."""

from pyspark.sql import DataFrame

from costloom.errors import MissingTableError
from costloom.operators import changes
from costloom.sources.warehouse import Warehouse


class MergeOnReadTable:
    """An immutable snapshot plus a change log that is applied at read time.

    A merge appends the batch's latest change per key, so its cost scales with the batch size. Merges are
    atomic, idempotent and order-independent.

    ``source`` is the fingerprint of the snapshot. Changes merged under a different fingerprint are ignored,
    so a new snapshot starts a new change log.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, feed: changes.ChangeFeed, source: int
    ) -> None:
        self._warehouse = warehouse
        self._snapshot = f"{name}_snapshot"
        self._changes = f"{name}_changes"
        self._feed = feed
        self._source = source

    def load(self, snapshot: DataFrame) -> None:
        """Write ``snapshot`` unless one with the same source fingerprint is already stored."""
        if self._warehouse.notes(self._snapshot).get("source") != self._source:
            self._warehouse.publish(
                self._snapshot, snapshot, notes={"source": self._source}
            )

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Merge a batch of changes. Previously merged batch IDs are skipped to avoid redundant work."""
        merged_ids = self._merged_batches()
        metadata = {"source": self._source, "batches": [*merged_ids, batch_id]}
        if not merged_ids:
            self._warehouse.publish(self._changes, self._latest(batch), notes=metadata)
        elif batch_id not in merged_ids:
            self._warehouse.append(self._changes, batch, self._latest, metadata)

    def read(self) -> DataFrame:
        """Return the snapshot with all changes applied. Includes the change feed columns after the first merge."""
        if self._warehouse.notes(self._snapshot).get("source") != self._source:
            raise MissingTableError(
                f"{self._snapshot} has not been loaded from the present source"
            )
        snapshot = self._warehouse.read(self._snapshot)
        if not self._merged_batches():
            return snapshot
        return changes.apply_changes(
            snapshot, self._latest(self._warehouse.read(self._changes)), self._feed
        )

    def _merged_batches(self) -> list[str]:
        metadata = self._warehouse.notes(self._changes)
        return metadata["batches"] if metadata.get("source") == self._source else []

    def _latest(self, df: DataFrame) -> DataFrame:
        return changes.get_latest_changes(df, self._feed)
