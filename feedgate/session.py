"""Session helpers: ship this package to executors and suggested settings for large runs."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

# Settings suited to large runs: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns joins whose measured
# side is small into broadcasts; the session time zone keeps timestamp
# conversions identical on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def _executors_import_package(spark: SparkSession) -> bool:
    def probe(batches):
        import importlib.util

        import pandas as pd
        found = importlib.util.find_spec("feedgate") is not None
        for _ in batches:
            pass
        yield pd.DataFrame({"found": [found]})

    rows = spark.range(1, numPartitions=1).mapInPandas(probe, "found boolean").collect()
    return bool(rows and rows[0].found)


def ship_package(spark: SparkSession) -> None:
    """Make ``feedgate`` importable in executor Python workers (checked once per application).

    Jobs that run Python on executors (file parsing, mail, workbook rendering)
    call this first. When the workers cannot import the package, a zip of it is
    written to the shared workspace (or, in local mode only, a private
    temporary folder) and added with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if not _executors_import_package(spark):
        from feedgate.workspace import workspace
        target = workspace(spark, "package")
        if target.startswith("file:"):
            target = target[len("file:"):]
        if "://" in target:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("install feedgate on the executors or submit it with --py-files")
            target = tempfile.mkdtemp(prefix="feedgate-pkg-")
        os.makedirs(target, exist_ok=True)
        archive = os.path.join(target, f"feedgate-{app}.zip")
        root = os.path.dirname(os.path.abspath(__file__))
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for base, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        z.write(full, os.path.join("feedgate", os.path.relpath(full, root)))
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder
