"""Per-handle materialized views over the city store, refreshed incrementally from version to version.

Apart from the service codes, all data for a handle is in its own place. A new version can therefore affect a result
only in the replaced sub-blocks, and for parcels billed under a service code whose description changed.
Only those are recomputed, and only the changed rows are written. These rows also serve as the change feed.

    views/<name>/v0000000000-full/       full snapshot at version 0
    views/<name>/v0000000003-changes/    rows that changed in version 3
    views/<name>/basis/3/                store state at version 3: its replaced places and service codes
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from lotline import storage
from lotline.operators.frames import named_columns, empty_dataframe, union_by_name
from lotline.sinks.files import write_parquet
from lotline.sinks.tables import VersionedTable
from lotline.sources.store import CityStore
from lotline.sources.tables import to_ddl
from lotline.sources.versions import (
    CODES_TABLE,
    Version,
    place_from_handle,
    build_place_lookup,
)

_CODE_COLUMNS = {"ServiceType": "bigint", "Descr": "string"}


class HandleView:
    """A view with at most one row of ``columns`` per ``Handle`` (including null), saved in the store under ``name``.

    ``derive`` yields the rows for a version, or for a subset of its places. A row may depend only on its handle's
    records and their service descriptions. Use a new ``name`` whenever the semantics of ``derive`` change.

    The view does not read earlier store versions, so they may be skipped, rolled back, compacted or expired.
    """

    def __init__(
        self,
        store: CityStore,
        name: str,
        columns: Mapping[str, str],
        derive: Callable[[Version], AbstractContextManager[DataFrame]],
    ):
        self.spark = store.spark
        self.folder = f"{store.folder}/views/{name}"
        self._derive = derive
        self._row = struct(
            *(
                col(column).cast(dtype).alias(column)
                for column, dtype in columns.items()
            )
        ).alias("new")
        schema = f"Handle string, old struct<{to_ddl(columns)}>, new struct<{to_ddl(columns)}>, version_no int"
        self._table = VersionedTable(self.spark, self.folder, schema, ["Handle"])

    def versions(self) -> list[int]:
        """Return the store versions that the view was refreshed to, oldest first."""
        return list(self._table.written())

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read the view as of the latest refresh, or the latest one at or before ``version_no``."""
        df = self._table.read(None if version_no is None else version_no + 1)
        return df.where("new IS NOT NULL").select("Handle", "new.*")

    def changes(self, since: int | None = None) -> DataFrame:
        """Return the change feed after version ``since``: ``Handle``, its ``old`` and ``new`` row, and ``version_no``.

        ``since`` defaults to the version of the first refresh; earlier changes are not recorded and cannot be
        requested. ``old`` is null for inserts, and ``new`` is null for deletes.
        """
        dfs_by_version = self._table.written()
        first_version = min(dfs_by_version, default=None)
        since = first_version if since is None else since
        if first_version is None or since < first_version:
            raise ValueError(
                f"{self.folder} knows only the changes between the versions {list(dfs_by_version)}"
            )
        change_dfs = (
            df.where(col("version_no") == version_no)
            for version_no, df in dfs_by_version.items()
            if version_no > since
        )
        return union_by_name(
            [empty_dataframe(self.spark, self._table.schema), *change_dfs]
        )

    def refresh(self, version: Version) -> None:
        """Refresh the view to ``version``. Idempotent; if interrupted, the view stays at the previous refresh."""
        last_version_no = self._table.version()
        if last_version_no == version.number:
            return
        if last_version_no is not None and last_version_no > version.number:
            raise ValueError(
                f"{self.folder} has reached version {last_version_no}; roll the store back to return to an older one"
            )

        state_path = self._basis(version.number)
        write_parquet(
            version.table(CODES_TABLE).select(*_CODE_COLUMNS), f"{state_path}/codes"
        )
        storage.write_note(
            self.spark, f"{state_path}/replaced.json", json.dumps(version.replaced)
        )
        if last_version_no is None:
            with self._derive(version) as derived_df:
                self._table.replace(
                    self._stamped(derived_df.select("Handle", self._row), version),
                    version.number,
                )
            return

        stale_subset = version.at(self._stale_places(version, last_version_no))
        existing_df = (
            self._table.read()
            .where("new IS NOT NULL")
            .withColumn("place", place_from_handle(col("Handle")))
        )
        with self._derive(stale_subset) as derived_df:
            combined_df = union_by_name(
                [
                    stale_subset.covered(existing_df).selectExpr(
                        "Handle", "new AS old"
                    ),
                    derived_df.select("Handle", self._row),
                ]
            )
            paired_df = combined_df.groupBy("Handle").agg(
                *named_columns(old="first(old, true)", new="first(new, true)")
            )
            self._table.upsert(
                self._stamped(paired_df.where("NOT old <=> new"), version),
                version.number,
            )

    def _stale_places(self, version: Version, last_version_no: int) -> DataFrame:
        """Find places that may have changed since ``last_version_no``. Services are scanned only if a code changed."""
        state_path = self._basis(last_version_no)
        replaced_places = version.replaced_since(
            json.loads(
                storage.read_text_file(self.spark, f"{state_path}/replaced.json")
            )
        )
        place_dfs = [build_place_lookup(self.spark, replaced_places - {CODES_TABLE})]
        if CODES_TABLE in replaced_places:
            reader = self.spark.read.schema(to_ddl(_CODE_COLUMNS))
            old_codes, new_codes = (
                reader.parquet(f"{self._basis(version_no)}/codes")
                for version_no in (last_version_no, version.number)
            )
            changed_codes = union_by_name(
                [old_codes.exceptAll(new_codes), new_codes.exceptAll(old_codes)]
            ).selectExpr("ServiceType AS ServType")
            if not changed_codes.isEmpty():
                # Superseded rows only add a few extra parcels to recompute, which is cheaper than filtering them out.
                services_df = version.rows_of(
                    [part for part in version.parts if part.table == "services"]
                )
                place_dfs.append(
                    services_df.join(changed_codes, "ServType", "left_semi").select(
                        "place", "Handle"
                    )
                )
        return union_by_name(place_dfs)

    def _stamped(self, df: DataFrame, version: Version) -> DataFrame:
        return union_by_name(
            [
                empty_dataframe(self.spark, self._table.schema),
                df.withColumn("version_no", lit(version.number)),
            ]
        )

    def _basis(self, version_no: int) -> str:
        return f"{self.folder}/basis/{version_no}"
