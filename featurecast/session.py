"""Session helpers: where jobs cut lineage and write their outputs.

Jobs write state, quarantines and results under the folder the session names
in ``spark.checkpoint.dir``, which on a cluster must be shared storage. Only a
local-mode session with no such setting gets a fresh temporary folder of its
own, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurecast-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def lasting_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir`` itself, which later applications find again.

    Spark adds a new folder to it for every application, see ``checkpoint_root``.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}runs/{name}-{uuid.uuid4().hex[:12]}"


def prepare_wide_plans(spark: SparkSession) -> None:
    """Settings for plans with many joins and wide projections.

    Encoding a spec chains one lookup join per category column over rows
    filtered by large row-check expressions. Catalyst's constraint
    propagation re-derives those predicates at every join, which makes
    optimisation time grow steeply with the number of columns, so it is
    turned off for the session (a documented SQL setting; no result changes).

    Code that Spark generates for such rows in one method exceeds the 8,000
    bytes up to which the JVM compiles a method, and would be interpreted row by
    row. With the limit lowered to that size, Spark generates smaller methods.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df reliably in the checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application).

    The package's modules are zipped under the checkpoint root and added with
    ``addPyFile``, which distributes them to every executor. When the root is
    remote storage the package is expected to be installed on the cluster.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = local_path(checkpoint_root(spark))
    if "://" not in folder:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        base = os.path.dirname(pkg_dir)
        os.makedirs(folder, exist_ok=True)
        archive = os.path.join(folder, f"featurecast-{uuid.uuid4().hex[:12]}.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for dirpath, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(dirpath, f)
                        z.write(full, os.path.relpath(full, base))
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
