"""Job state persisted between runs, in addition to Spark's checkpoints."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from instep.sources import storage


@dataclass(frozen=True)
class Journal:
    """A folder of small, sequentially numbered JSON entries. The latest entry holds the current state."""

    spark: SparkSession
    folder: str

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        file_name = self._last_name()
        return (
            json.loads(storage.read_text(self.spark, f"{self.folder}/{file_name}"))
            if file_name
            else {}
        )

    def add(self, entry: dict) -> None:
        """Append an entry atomically."""
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        sequence_number = int(self._last_name() or 0) + 1
        storage.write_text(self.spark, temp_path, json.dumps(entry))
        storage.publish(self.spark, temp_path, f"{self.folder}/{sequence_number:010}")

    def _last_name(self) -> str | None:
        return next(storage.glob_names(self.spark, f"{self.folder}/[0-9]*"), None)
