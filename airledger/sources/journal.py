"""A table's commit log: a sequence of small files, the latest of which holds the current state."""

import bisect
import json

from pyspark.sql import SparkSession

from airledger.sources.storage import Folder


class Journal:
    """A log of numbered JSON entries. If two writers open the same version, only one can commit the next."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Folder(spark, location)
        upper_bound = 1
        while self._holds(upper_bound - 1):
            upper_bound *= 2
        self.length = bisect.bisect_left(
            range(upper_bound), True, key=lambda version: not self._holds(version)
        )
        if not self.length and self.folder.names("*.json"):
            raise FileExistsError(
                f"{location} holds entries but no first one, so its table cannot be continued"
            )
        self.latest: dict = (
            json.loads(self.folder.read_text(_name(self.length - 1)))
            if self.length
            else {}
        )

    def append(self, entry: dict) -> None:
        """Append ``entry`` to the log, or raise ``FileExistsError`` if a concurrent writer committed first."""
        entry_json = json.dumps(entry)
        self.folder.create_text(_name(self.length), entry_json)
        self.length, self.latest = self.length + 1, json.loads(entry_json)

    def _holds(self, version: int) -> bool:
        return self.folder.holds(_name(version))


def _name(version: int) -> str:
    return f"{version:010d}.json"
