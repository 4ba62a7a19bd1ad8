"""Two-phase writes that make multi-file changes recoverable after a crash."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from timepoint.sources import files

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class TwoPhaseWrite(Generic[Outcome]):
    """A write that is staged in its own directory under `workspace` and then published.

    `publish` receives the staging directory and must be idempotent.
    """

    workspace: str
    publish: Callable[[str], Outcome]

    def recover(self) -> None:
        """Finish any interrupted publish. Writes that failed during staging have no visible effect and are skipped."""
        for name in files.names_in(self.workspace):
            staging_dir = f"{self.workspace}/{name}"
            if files.exists(f"{staging_dir}/_READY") and not files.exists(
                f"{staging_dir}/_PUBLISHED"
            ):
                self.publish(staging_dir)
                files.write_text(f"{staging_dir}/_PUBLISHED")

    def run(self, prepare: Callable[[str], object]) -> Outcome:
        """Stage and publish a write. Call `recover` first, before reading any data that the write depends on."""
        staging_dir = f"{self.workspace}/{uuid.uuid4().hex}"
        prepare(staging_dir)
        files.write_text(f"{staging_dir}/_READY")
        result = self.publish(staging_dir)
        filesystem, resolved_path = files.resolve_filesystem(staging_dir)
        filesystem.delete_file(f"{resolved_path}/_READY")
        filesystem.delete_dir(resolved_path)
        return result
