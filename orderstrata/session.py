"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def create_job_session(app_name: str, master: str | None = None) -> SparkSession:
    """Get or create a session that uses the cluster's resource and shuffle partition settings."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        # Skew join handling and output file sizing both rely on adaptive query execution (AQE).
        .config("spark.sql.adaptive.enabled", True)
        .config("spark.sql.adaptive.skewJoin.enabled", True)
    )
    return (builder if master is None else builder.master(master)).getOrCreate()
