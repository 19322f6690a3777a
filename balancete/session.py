"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": False,
    # Capturing the Python call site of every column accounts for a third of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # With a per-session class loader, compiling generated code makes a remote request for every unresolved name.
    "spark.sql.artifact.isolation.enabled": False,
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session. Settings not specified here fall back to the cluster configuration."""
    builder = SparkSession.builder.appName("balancete")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
