"""Lake folder layout. Data and checkpoints share a root, so they are moved and restored together."""

from dataclasses import dataclass

from loglake.sources.storage import join

_RESERVED_FOLDERS = (
    "checkpoints live merged metrics quarantine registry runs summaries table".split()
)


@dataclass(frozen=True)
class StreamOutput:
    """A stream's output path and checkpoint location. Never reset one without the other."""

    path: str
    checkpoint: str


@dataclass(frozen=True)
class Lake:
    """Resolves every path under a lake root, which may be any Hadoop-compatible URI."""

    root: str

    @property
    def table(self) -> str:
        """Path of the columnar table that holds the full history."""
        return join(self.root, "table")

    @property
    def merged(self) -> str:
        """Path of the compacted JSON copy of the landing zone."""
        return join(self.root, "merged")

    @property
    def run_log(self) -> str:
        """Path of the audit log of compaction and load runs."""
        return join(self.root, "runs")

    @property
    def metrics(self) -> str:
        """Parent path of the batch, streaming and backfill metric folders."""
        return join(self.root, "metrics")

    @property
    def running_metrics(self) -> str:
        """Path of the incrementally updated table of running totals."""
        return join(self.metrics, "running")

    @property
    def registry(self) -> str:
        """Path of the registry table, which has one record per IP address."""
        return join(self.root, "registry")

    @property
    def sketches(self) -> str:
        """Path of the table of daily IP address sketches."""
        return join(self.root, "summaries", "sketches")

    @property
    def membership(self) -> str:
        """Path of the Bloom filter over the lake table's rows."""
        return join(self.root, "summaries", "membership")

    def landing(self, topic: str) -> StreamOutput:
        """Return the landing zone location for a topic's JSON Lines records."""
        if topic in _RESERVED_FOLDERS:
            raise ValueError(f"a topic cannot land in the lake's own folder {topic!r}")
        return self.stream_output(topic)

    def quarantine(self, topic: str) -> StreamOutput:
        """Return the quarantine location for a topic's records that fail validation."""
        return self.stream_output("quarantine", topic)

    def live(self, view: str) -> StreamOutput:
        """Return the output location of a live view."""
        return self.stream_output("live", view)

    def stream_output(self, *path_parts: str) -> StreamOutput:
        """Resolve ``path_parts`` under the root and under ``checkpoints``."""
        return StreamOutput(
            join(self.root, *path_parts), join(self.root, "checkpoints", *path_parts)
        )
