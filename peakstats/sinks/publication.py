"""Publishing documents all at once: a Spark data source whose documents appear together or not at all.

Tasks write their documents where no reader looks. When all have succeeded, one new file in
``<folder>/published`` names the files of the finished tasks, and from then on readers see those
documents and no others. If any task fails for good, the run's files are removed. Documents of
repeated tasks are named once, since only the attempt that Spark accepted counts.

    spark.dataSource.register(PublicationSource)
    documents.write.format("publication").mode("overwrite").option("folder", folder).save()
    read_publication(spark, folder, documents.schema)
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class FolderStore:
    """Documents in a folder that all executors reach. Another store needs the same methods."""

    def __init__(self, folder: str):
        self.files, self.base = fs.FileSystem.from_uri(folder)

    def put(self, run: str, documents: Iterator[dict]) -> str:
        """Store the documents of one task, unseen by readers, and return their name."""
        name = f"{run}/{uuid.uuid4().hex}.json"
        self.files.create_dir(f"{self.base}/documents/{run}", recursive=True)
        with self.files.open_output_stream(f"{self.base}/documents/{name}", compression=None) as out:
            for document in documents:
                out.write((json.dumps(document, ensure_ascii=False, default=str) + "\n").encode())
        return name

    def _numbers(self) -> list[int]:
        listed = self.files.get_file_info(fs.FileSelector(f"{self.base}/published", allow_not_found=True))
        return sorted(int(f.base_name[:-5]) for f in listed if f.base_name.endswith(".json"))

    def publish(self, names: list[str]) -> None:
        """Let readers see these documents instead of the ones before."""
        self.files.create_dir(f"{self.base}/published", recursive=True)
        number, unseen = max(self._numbers(), default=0) + 1, f"{self.base}/published/.{uuid.uuid4().hex}"
        with self.files.open_output_stream(unseen, compression=None) as out:
            out.write(json.dumps(names).encode())
        self.files.move(unseen, f"{self.base}/published/{number:012d}.json")

    def withdraw(self, run: str) -> bool:
        """Remove what a run has put. False if there was nothing."""
        found = self.files.get_file_info(f"{self.base}/documents/{run}").type != fs.FileType.NotFound
        if found:
            self.files.delete_dir(f"{self.base}/documents/{run}")
        return found

    def published(self) -> list[str]:
        """Names of the documents that readers see."""
        numbers = self._numbers()
        if not numbers:
            return []
        with self.files.open_input_stream(f"{self.base}/published/{numbers[-1]:012d}.json", compression=None) as file:
            return json.loads(file.read())


@dataclass
class _Stored(WriterCommitMessage):
    name: str


class _PublicationWriter(DataSourceWriter):
    def __init__(self, folder: str, run: str):
        self.folder, self.run = folder, run

    def write(self, iterator: Iterator[Row]) -> _Stored:
        return _Stored(FolderStore(self.folder).put(self.run, (row.asDict(recursive=True) for row in iterator)))

    def commit(self, messages: list[_Stored | None]) -> None:
        FolderStore(self.folder).publish([m.name for m in messages if m is not None])

    def abort(self, messages: list[_Stored | None]) -> None:
        FolderStore(self.folder).withdraw(self.run)


class PublicationSource(DataSource):
    """The data source ``publication`` with the option ``folder``. Each write replaces what was published."""

    @classmethod
    def name(cls) -> str:
        return "publication"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if not overwrite:
            raise ValueError("a publication is replaced as a whole: use mode('overwrite')")
        return _PublicationWriter(self.options["folder"], self.options.get("run") or uuid.uuid4().hex)


def publish(documents: DataFrame, folder: str) -> None:
    """Replace the documents published in ``folder`` by ``documents``, null fields included."""
    documents.sparkSession.dataSource.register(PublicationSource)
    run = uuid.uuid4().hex
    try:
        documents.write.format("publication").mode("overwrite").option("folder", folder).option("run", run).save()
    except Exception:
        # Tasks that are stopped late can leave a file after the run was withdrawn.
        quiet = 0
        while quiet < 6:
            quiet = 0 if FolderStore(folder).withdraw(run) else quiet + 1
            time.sleep(0.5)
        raise


def read_publication(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The documents that are published in ``folder``."""
    names = FolderStore(folder).published()
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json([f"{folder.rstrip('/')}/documents/{name}" for name in names])
