"""Track build progress alongside a release's outputs so that a build can resume on any machine."""

from __future__ import annotations

from trendspark.functions.times import format_file_timestamp
from trendspark.jobs.layout import ReleaseFolder
from trendspark.sources.locations import Location

# Build steps in execution order.
STEPS = ("metadata", "samples", "summaries", "trends", "report", "latest", "index")


class Journal:
    """Event log for one build. Each event is an empty marker file, written after the work completes."""

    def __init__(self, folder: Location):
        self.folder = folder

    @classmethod
    def new(cls, release: ReleaseFolder) -> Journal:
        return cls(release.builds / format_file_timestamp())

    @classmethod
    def last(cls, release: ReleaseFolder) -> Journal | None:
        return cls.last_in(release.builds)

    @classmethod
    def last_in(cls, folder: Location) -> Journal | None:
        builds = folder.children()
        return cls(builds[-1]) if builds else None

    @property
    def build_name(self) -> str:
        return self.folder.name

    @property
    def is_finished(self) -> bool:
        return self.has(STEPS[-1])

    @property
    def lacks_output(self) -> bool:
        """Whether any selected task is missing samples or summaries in this build."""
        return self.is_incomplete("samples") or self.is_incomplete("summaries")

    def is_incomplete(self, step: str) -> bool:
        """Return whether the step ran with incomplete input."""
        return self.has(f"{step}-incomplete")

    def record_incomplete(self, step: str) -> None:
        self.record(f"{step}-incomplete")

    def has(self, event: str) -> bool:
        return (self.folder / event).exists()

    def record(self, event: str) -> None:
        (self.folder / event).touch()
