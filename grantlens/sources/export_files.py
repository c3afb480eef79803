"""Catalog exports as files, one for each cluster, read as a Spark data source.

A folder holds ``<cluster>.json`` files, with the cluster's name quoted as in URLs, such as
``db1.test%3A5432.json``; each is one JSON object of lists.  Every file is a partition of its
own.  A filter on ``cluster_id`` is applied to the names, so other files are not opened, and
a file that cannot be read gives one row with the reason instead of ending the job.

    register(spark)
    spark.read.format("cluster_exports").load("/data/exports").where("cluster_id = 'db1.test:5432'")
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

SCHEMA = "cluster_id string, list_name string, entry string, error string"

# Ship this module's code with the task so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class ExportFile(InputPartition):
    cluster_id: str
    path: str


class ExportReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder, self.wanted = folder, None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take conditions on the cluster's name; Spark applies the others."""
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute == ("cluster_id",):
                named = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.wanted = named if self.wanted is None else self.wanted & named
            else:
                yield condition

    def partitions(self) -> list[ExportFile]:
        system, root = fs.FileSystem.from_uri(self.folder)
        files = system.get_file_info(fs.FileSelector(root))
        named = [ExportFile(unquote(f.base_name.removesuffix(".json")), f.path) for f in files if f.base_name.endswith(".json")]
        # Without a single partition, Spark would ask for the whole folder at once.
        return [f for f in named if self.wanted is None or f.cluster_id in self.wanted] or [ExportFile("", "")]

    def read(self, partition: ExportFile) -> Iterator[tuple]:
        if not partition.path:
            return
        try:
            system, _ = fs.FileSystem.from_uri(self.folder)
            with system.open_input_stream(partition.path) as file:
                body = json.loads(file.read())
            lists = {name: entries for name, entries in body.items() if isinstance(entries, list)}
            if not lists:
                raise ValueError("no list of entries")
        except (OSError, ValueError, AttributeError) as problem:
            yield partition.cluster_id, None, None, f"{type(problem).__name__}: {problem}"
            return
        for name, entries in lists.items():
            for entry in entries:
                yield partition.cluster_id, name, json.dumps(entry, sort_keys=True, ensure_ascii=False), None


class ClusterExports(DataSource):
    @classmethod
    def name(cls) -> str:
        return "cluster_exports"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ExportReader:
        return ExportReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``cluster_exports`` known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ClusterExports)
