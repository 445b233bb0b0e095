"""Path layouts for task output files in a model store."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_KINDS = ("samples", "summaries", "diagnostics", "metadata")


@dataclass(frozen=True)
class StoreLayout:
    """Store-relative path templates for the :data:`OUTPUT_KINDS`, with ``{job_id}`` and ``{task_id}`` placeholders."""

    templates: Mapping[str, str]

    def path(self, job_id: Column, kind: str, task_id: Column) -> Column:
        """Build the path of a task's output file. The result is null if either ID is null."""
        ids = {"job_id": job_id, "task_id": task_id, None: F.lit("")}
        return F.concat(
            *[
                segment
                for literal, name in self._parts(kind)
                for segment in (F.lit(literal), ids[name])
            ]
        )

    def ids(self, path: Column, kind: str) -> dict[str, Column]:
        """Extract the job and task IDs (the inverse of :meth:`path`). Both are null if the path does not match."""
        parts = self._parts(kind)
        pattern = "".join(
            re.escape(literal) + ("([^/]+)" if name else "") for literal, name in parts
        )
        names = [name for _, name in parts if name]
        captures = [
            F.regexp_extract(path, rf"\A{pattern}\z", group)
            for group in range(1, len(names) + 1)
        ]
        return {
            name: F.nullif(value, F.lit("")) for name, value in zip(names, captures)
        }

    def _parts(self, kind: str) -> list[tuple[str, str | None]]:
        return [
            (literal, name)
            for literal, name, _, _ in Formatter().parse(self.templates[kind])
        ]


# The layout written by the production model.
PLAIN_LAYOUT = StoreLayout(
    {
        "samples": "{job_id}/samples/{task_id}.parquet",
        "summaries": "{job_id}/summaries/{task_id}.parquet",
        "diagnostics": "{job_id}/diagnostics/{task_id}.parquet",
        "metadata": "{job_id}/tasks/{task_id}/metadata.json",
    }
)

# The documented layout for models in general.
DOCUMENTED_LAYOUT = StoreLayout(
    {
        "samples": "job_{job_id}/raw_samples/samples_{task_id}.parquet",
        "summaries": "job_{job_id}/summarized_quantiles/summarized_{task_id}.parquet",
        "diagnostics": "job_{job_id}/diagnostics/diagnostics_{task_id}.parquet",
        "metadata": "job_{job_id}/tasks/task_{task_id}/metadata.json",
    }
)

LAYOUTS = {"plain": PLAIN_LAYOUT, "documented": DOCUMENTED_LAYOUT}
