"""A table store outside the session's catalog, as a Spark data source.

A store is a folder, local or on any file system that PyArrow knows, with one subfolder a
table. Data files never change; a numbered version file names those that make up the table.
Tasks write data files of their own, and the job's commit writes the next version file, so
readers see all rows of a run or none. A failed run removes its data files, and files of
lost tasks are in no version. After ``spark.dataSource.register(TableStore)``::

    df.write.format("table_store").option("path", store).option("table", name).mode("overwrite").save()
    spark.read.format("table_store").option("path", store).option("table", name).load()
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType


class StoredTable:
    """The version and data files of one table."""

    def __init__(self, options: dict[str, str]) -> None:
        absent = [name for name in ("path", "table") if not options.get(name)]
        if absent:
            raise ValueError(f"table_store needs the options: {', '.join(absent)}")
        self.uri = f"{options['path'].rstrip('/')}/{options['table']}"

    def open(self) -> tuple[fs.FileSystem, str]:
        """File system and folder; opened where they are used, as connections cannot be sent to tasks."""
        return (fs.LocalFileSystem(), self.uri) if self.uri.startswith("/") else fs.FileSystem.from_uri(self.uri)

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest version; number 0 and no files before the first one."""
        files, folder = self.open()
        found = files.get_file_info(fs.FileSelector(f"{folder}/versions", allow_not_found=True))
        names = [f.base_name for f in found if f.base_name.endswith(".json")]
        if not names:
            return 0, {"files": []}
        with files.open_input_stream(f"{folder}/versions/{max(names)}") as stream:
            return int(max(names).removesuffix(".json")), json.loads(stream.read())

    def publish(self, number: int, version: dict) -> None:
        """Write a version file under a temporary name, then give it its own."""
        files, folder = self.open()
        files.create_dir(f"{folder}/versions")
        temporary = f"{folder}/versions/{uuid.uuid4().hex}.tmp"
        with files.open_output_stream(temporary) as stream:
            stream.write(json.dumps(version).encode())
        files.move(temporary, f"{folder}/versions/{number:012d}.json")


@dataclass
class RowGroup(InputPartition):
    """One row group of a data file: what one task reads."""

    file: str
    number: int


class StoreReader(DataSourceReader):
    def __init__(self, table: StoredTable) -> None:
        self.table = table

    def partitions(self) -> list[RowGroup]:
        return [RowGroup(f["name"], i) for f in self.table.latest()[1]["files"] for i in range(f["row_groups"])]

    def read(self, partition: RowGroup | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a table without rows
            return
        files, folder = self.table.open()
        with files.open_input_file(f"{folder}/data/{partition.file}") as stream:
            yield from pq.ParquetFile(stream).iter_batches(row_groups=[partition.number])


@dataclass
class TaskFiles(WriterCommitMessage):
    """Entries for the version file: the data file of one task, or none if it had no rows."""

    files: list[dict]


class StoreWriter(DataSourceArrowWriter):
    def __init__(self, table: StoredTable, schema: StructType, overwrite: bool) -> None:
        self.table, self.schema, self.overwrite = table, schema.json(), overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFiles:
        batch = next(iterator, None)
        if batch is None:
            return TaskFiles([])
        name, groups = f"{uuid.uuid4().hex}.parquet", 0
        files, folder = self.table.open()
        files.create_dir(f"{folder}/data")
        with files.open_output_stream(f"{folder}/data/{name}") as stream, pq.ParquetWriter(stream, batch.schema) as out:
            # A row group for every few Arrow batches, so that large files are read by several tasks.
            held, rows = [], 0
            while batch is not None:
                held.append(batch)
                rows += batch.num_rows
                batch = next(iterator, None)
                if rows >= 1 << 19 or batch is None:
                    out.write_table(pa.Table.from_batches(held), row_group_size=rows or None)
                    groups += rows > 0
                    held, rows = [], 0
        return TaskFiles([{"name": name, "row_groups": groups}])

    def commit(self, messages: list[TaskFiles | None]) -> None:
        number, version = self.table.latest()
        kept = [] if self.overwrite else version["files"]
        written = [file for message in messages if message for file in message.files]
        self.table.publish(number + 1, {"schema": self.schema, "files": kept + written})

    def abort(self, messages: list[TaskFiles | None]) -> None:
        files, folder = self.table.open()
        for message in messages:
            for file in message.files if message else ():
                files.delete_file(f"{folder}/data/{file['name']}")


class TableStore(DataSource):
    """Spark data source ``table_store`` (see module docstring)."""

    @classmethod
    def name(cls) -> str:
        return "table_store"

    def schema(self) -> StructType:
        table = StoredTable(self.options)
        number, version = table.latest()
        if not number:
            raise ValueError(f"no table at {table.uri}")
        return StructType.fromJson(json.loads(version["schema"]))

    def reader(self, schema: StructType) -> StoreReader:
        return StoreReader(StoredTable(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> StoreWriter:
        return StoreWriter(StoredTable(self.options), schema, overwrite)
