"""Persist a job's completed steps so that an interrupted job can resume."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from levybook.storage.files import FileSystemClient


class ProgressLog:
    """A text file with one completed step per line."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = FileSystemClient(spark, path)
        self._path = path
        self.done = (
            self._files.read_text(path).splitlines() if self._files.exists(path) else []
        )

    def begin(self, steps: Sequence[str]) -> list[str]:
        """Return the pending steps. If there are none, reset the log and return all steps."""
        pending = [step for step in steps if step not in self.done]
        if pending:
            return pending
        self.reset()
        return list(steps)

    def reset(self) -> None:
        """Clear the completed steps. Use this when their output is stale."""
        self._save([])

    def mark(self, step: str) -> None:
        """Record that a step's output is committed."""
        self._save([*self.done, step])

    def _save(self, completed_steps: list[str]) -> None:
        self._files.write_text(
            self._path, "".join(f"{step}\n" for step in completed_steps)
        )
        self.done = completed_steps
