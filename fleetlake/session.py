"""Session settings every job relies on, and a shared scratch location.

All time arithmetic in this package is defined on UTC fields, so each job pins
``spark.sql.session.timeZone`` to UTC.  Jobs that must cut lineage or stage
intermediate tables write below the folder the cluster names in
``spark.checkpoint.dir``; a local default is set only when it is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and enable the settings the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Duplicate keys in a JSON object: the last one wins, as in common parsers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # The JVM leaves methods of more than 8000 bytes uncompiled, and a chain of geodesic steps generated as
    # one method is longer. Above this limit Spark generates it in parts, which run ten times faster.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset in a
    local run, a folder under the system temporary directory is created and
    registered; executors of a cluster could not share it, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="fleetlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{label}-{uuid.uuid4().hex[:12]}")
