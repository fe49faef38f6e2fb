"""Spark session setup for the command line and tests. Jobs can run in any session passed to them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen should stay within this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Only ASCII is ever lower-cased here, and initializing ICU takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("waybill").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_format(spark: SparkSession, source: type[DataSource]) -> None:
    """Activate `spark` and register a Python data source. Spark always looks these up in the thread's active session."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(source)
