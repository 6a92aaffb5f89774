"""An object store backed by an inventory table, so that jobs can find their input without listing storage.

Listing a folder is sequential and runs in a single task, and one folder holds a tag's entire corpus. A table scan
is parallelized according to its size. `InventoriedStore` is a drop-in replacement for `ObjectStore`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from answermill.operators.prefixes import starts_with_any, join_on_prefix
from answermill.sources.store import ObjectStore
from answermill.sources.tables import KeyedTable
from answermill.workspace import stage

_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp, last_writer string, noted_at timestamp"


class InventoriedStore(ObjectStore):
    """Wraps `store` with an inventory table at `path`, which must be outside the store.

    The inventory is updated after files are written. If a run fails in between, some files are missing from it until
    the job is rerun. Files added or deleted by other programs are only reflected after `take_stock`.
    """

    def __init__(self, store: ObjectStore, path: str):
        self.spark = store.spark
        self.root = store.root
        self.open_files = store.open_files
        self._table = KeyedTable(
            store.spark, path, _SCHEMA, ["object_key"], ["noted_at"]
        )

    def take_stock(self, listing: DataFrame | None = None) -> None:
        """Rebuild the inventory from a detailed listing (e.g. a bucket inventory report), or else list the store."""
        listing = super().list(details=True) if listing is None else listing
        self._table.replace(_to_inventory_rows(listing, "earlier"))

    def inventory(self) -> DataFrame:
        """Return one row per `object_key` with `size_bytes`, `modified_at` and `last_writer`. Built on first use."""
        return self._stocked().read().drop("noted_at")

    def list(
        self, prefixes: str | Sequence[str] | DataFrame = "", details: bool = False
    ) -> DataFrame:
        files = self.inventory().select(
            "object_key", *(["size_bytes", "modified_at"] if details else [])
        )
        if isinstance(prefixes, DataFrame):
            return join_on_prefix(files, prefixes).drop("prefix")
        return files.filter(
            starts_with_any([prefixes] if isinstance(prefixes, str) else prefixes)
        )

    def note_written(self, keys: DataFrame, writer: str) -> None:
        self._stocked().append(_to_inventory_rows(self.describe(keys), writer))

    def _run_write(self, written_files: DataFrame, writer: str) -> int:
        table = self._stocked()
        written_files = stage(written_files)
        if file_count := written_files.count():
            table.append(_to_inventory_rows(written_files, writer))
        return file_count

    def _stocked(self) -> KeyedTable:
        if not self._table.exists():
            self.take_stock()
        return self._table


def _to_inventory_rows(files: DataFrame, writer: str) -> DataFrame:
    """Add audit columns and sort each partition by key, so prefix filters can skip most Parquet pages by min/max."""
    inventory_rows = files.withColumns(
        {"last_writer": lit(writer), "noted_at": current_timestamp()}
    )
    return inventory_rows.sortWithinPartitions("object_key")
