"""SparkSession setup for the CLI. Library functions use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job compiles more classes than the default cache size of 100, and loops and streaming queries reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation is unnecessary with one session per application, and it slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_or_create_session(
    app_name: str = "answermill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` come from spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
