"""Path-based Parquet tables addressed by dotted names (``raw.serials``).

A warehouse is a root folder; ``layer.table`` lives at ``root/layer/table``.
Staging folders for merges and batched loads are unique per run, so
concurrent loads never share scratch space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hopper.session import is_table, remove_own_folder


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []

    def path(self, name: str) -> str:
        if "://" in name or name.startswith("/"):
            return name
        return f"{self.root}/{name.replace('.', '/')}"

    def exists(self, name: str) -> bool:
        return is_table(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        from hopper.operators import versions

        return versions.read(self.spark, self.path(name))

    @property
    def load_log(self) -> str:
        return self.path("audit.load_log")

    def staging(self, label: str) -> str:
        """A new staging folder; removed by :meth:`drop_staging`."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        self._staged.append(path)
        return path

    def drop_staging(self, path: str) -> None:
        if path in self._staged:
            remove_own_folder(self.spark, path)
            self._staged.remove(path)
