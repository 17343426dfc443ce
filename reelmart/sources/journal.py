"""Durable checkpoints of completed steps, used to resume an interrupted job."""

import json

from pyspark.sql import SparkSession

from reelmart.sources.filesystem import SharedPath


class Journal:
    """An append-only journal, stored as a directory with one small JSON file per completed step."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def get(self, step: str) -> dict | None:
        """Return the step's recorded metadata, or None if it has not completed."""
        entry_path = self._note(step)
        return json.loads(entry_path.read_text()) if entry_path.exists() else None

    def put(self, step: str, metadata: dict) -> dict:
        """Record the step as completed and return `metadata`."""
        self._note(step).create_text(json.dumps(metadata))
        return metadata

    def last_number(self, prefix: str) -> int | None:
        """Return the highest `n` among completed steps named `<prefix><n>`, or None if there are none."""
        entry_paths = self._note(f"{prefix}*").matches()
        return max(
            (
                int(path.removesuffix(".json").rpartition(prefix)[2])
                for path in entry_paths
            ),
            default=None,
        )

    def _note(self, step: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{step}.json")
