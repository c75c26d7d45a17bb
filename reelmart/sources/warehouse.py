"""Table store for the star-schema warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from urllib.parse import quote

from reelmart.schemas import WAREHOUSE_TABLES
from reelmart.sources.paths import SharedPath, exclusive_lock
from reelmart.sources.store import TableStore
from reelmart.sources.tables import ParquetFolder

SERVED_VIEWS = "served_views"
# Table property that identifies which warehouse owns a catalog view.
OWNER = "reelmart.warehouse"


class Warehouse(TableStore):
    """Stores four dimensions, the bridge table, the fact table and the validation log. All tables start empty."""

    @classmethod
    def clone(cls, source: ParquetFolder, root: str) -> Warehouse:
        """Create a zero-copy clone of plain Parquet tables. Writes to the clone never modify ``source``."""
        warehouse = cls(source.spark, root)
        if warehouse.version():
            raise FileExistsError(f"{root} already holds a warehouse")
        with warehouse.transaction() as txn:
            for table in WAREHOUSE_TABLES:
                txn.adopt(table, source.path(table))
        return warehouse

    def run_lock(
        self, holder: str, take_over: bool = False
    ) -> AbstractContextManager[None]:
        """Return a context manager that holds an exclusive lock to prevent concurrent runs."""
        return exclusive_lock(
            SharedPath(self.spark, f"{self.root}/run.lock"), holder, take_over
        )

    def serve(self, views: Mapping[str, str]) -> None:
        """Register catalog views that track the latest commit.

        ``views`` maps qualified names to SQL templates with a ``{placeholder}`` per table. The definitions are
        committed with the warehouse, so any later writer refreshes the views when it commits. An existing view
        with the same name is replaced, even if another warehouse owns it.
        """
        for name, query in self._on_latest_commit(views).items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{OWNER}' = '{self._location()}') AS {query}"
            )
        with self.transaction() as txn:
            txn.marks[SERVED_VIEWS] = txn.marks.get(SERVED_VIEWS, {}) | dict(views)

    def _committed(self) -> None:
        """Refresh the registered views. Repeat after a concurrent commit, whose refresh may have been overwritten."""
        refreshed_version = None
        while (
            views := self.snapshot().marks.get(SERVED_VIEWS)
        ) and refreshed_version != (version := self.version()):
            refreshed_version = version
            for name, query in self._on_latest_commit(views).items():
                if self._owns(name):
                    self.spark.sql(f"ALTER VIEW {name} AS {query}")

    def _on_latest_commit(self, views: Mapping[str, str]) -> dict[str, str]:
        snapshot = self.snapshot()
        subqueries = {
            table.name: f"({snapshot.select_text(table)})" for table in WAREHOUSE_TABLES
        }
        return {name: query.format(**subqueries) for name, query in views.items()}

    def _owns(self, view: str) -> bool:
        if not self.spark.catalog.tableExists(view):
            return False
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(OWNER)
            == self._location()
        )

    def _location(self) -> str:
        return quote(SharedPath(self.spark, self.root).absolute(), safe=":/")
