"""A plain partitioned folder that is replaced as a whole, for readers that know nothing of casario.

    store/region=sul/part-....parquet          the current rows, and nothing else that is visible
    store/_versions/0000000002.9be07a55.json   the schema and the partition folders of a version
    store/_versions/0000000001.3fa4c1d2/       a version's folders before and after its time

A version is written in full under `_versions`, which readers skip. Only then are the earlier
version's folders moved out and the new ones in, so a failed write changes nothing, and no reader
ever sees both. An interrupted move is finished by the next run. Nothing is deleted, and nothing is
moved that no version lists.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casario.session import clone_session_for_small_files, bind_to_session
from casario.sinks.folder import Folder
from casario.sinks.table import empty_dataframe, write_partitioned


class PublishedFolder:
    """A Parquet or JSON Lines dataset partitioned by `partition_by`; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str = "region"):
        self._spark = spark
        self._partition_by = partition_by
        self._root = Folder(spark, path)
        self._versions = Folder(spark, f"{self._root.path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._version_names())

    def replace(self, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the whole dataset with `df`, which may itself be derived from this dataset."""
        prior_versions = self._version_names()
        self._move_in(prior_versions)
        version_number = (
            int(prior_versions[-1].partition(".")[0]) + 1 if prior_versions else 1
        )
        version = f"{version_number:010d}.{uuid.uuid4().hex[:8]}"
        write_partitioned(
            df, self._home(version).path, [self._partition_by], file_format
        )

        partitions = self._parts_in(self._home(version))
        unmanaged_entries = set(self._root.names()) - set(
            self._described(prior_versions[-1])["parts"] if prior_versions else []
        )
        if conflicts := unmanaged_entries & set(partitions):
            raise FileExistsError(
                f"{self._root.path} holds {min(conflicts)} from another writer"
            )
        manifest = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "parts": partitions,
        }
        self._versions.write_text(f"{version}.json", json.dumps(manifest))
        self._move_in([*prior_versions, version])

    def read(self) -> DataFrame:
        """Read the latest version, even if its partition swap was interrupted.

        The stored schema is applied, so a partition value such as region '015' stays a string.
        """
        if not (versions := self._version_names()):
            raise FileNotFoundError(f"nothing has been published in {self._root.path}")
        manifest = self._described(versions[-1])
        staging_dir = self._home(versions[-1])
        schema = StructType.fromJson(manifest["schema"])
        staged = set(self._parts_in(staging_dir))
        reader = (
            clone_session_for_small_files(self._spark)
            .read.format(manifest["format"])
            .schema(schema)
        )
        scans = [
            reader.load(
                [f"{folder.path}/{partition}" for partition in partitions],
                basePath=folder.path,
            )
            for folder, partitions in (
                (self._root, set(manifest["parts"]) - staged),
                (staging_dir, staged),
            )
            if partitions
        ]
        if not scans:
            return empty_dataframe(self._spark, schema)
        return bind_to_session(reduce(DataFrame.union, scans), self._spark).select(
            schema.names
        )

    def stale_folders(self) -> list[str]:
        """List superseded and orphaned version directories, safe to delete between writes."""
        latest = self._version_names()[-1:]
        version_dirs = [
            name for name in self._versions.names() if not name.endswith(".json")
        ]
        return [self._home(name).path for name in version_dirs if name not in latest]

    def _version_names(self) -> list[str]:
        return [
            name[: -len(".json")]
            for name in self._versions.names()
            if name.endswith(".json")
        ]

    def _described(self, version: str) -> dict:
        return json.loads(self._versions.read_text(f"{version}.json"))

    def _home(self, version: str) -> Folder:
        return Folder(self._spark, f"{self._versions.path}/{version}")

    def _parts_in(self, folder: Folder) -> list[str]:
        return [
            name for name in folder.names() if name.startswith(f"{self._partition_by}=")
        ]

    def _move_in(self, versions: list[str]) -> None:
        """Swap in the latest version's staged partitions, resuming any interrupted swap."""
        staged = self._parts_in(self._home(versions[-1])) if versions else []
        # New partitions are moved in only after all the old ones have been moved out.
        if len(versions) > 1 and staged == self._described(versions[-1])["parts"]:
            root_entries = set(self._root.names())
            for partition in root_entries.intersection(
                self._described(versions[-2])["parts"]
            ):
                self._home(versions[-2]).create()
                self._root.rename(partition, f"_versions/{versions[-2]}/{partition}")
        for partition in staged:
            self._root.rename(f"_versions/{versions[-1]}/{partition}", partition)
