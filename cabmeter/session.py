"""Where jobs keep the tables they write.

Jobs write intermediate and result tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session.  Only a local-mode session without the setting (local runs and
tests) gets a private folder, which then also becomes its checkpoint
folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints."""
    conf_value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not conf_value:
        conf_value = spark.conf.get(_CHECKPOINT_KEY, None)
    if conf_value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_value)
        return conf_value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_KEY} to a folder on shared storage; "
            "a machine-local folder is only used for local runs"
        )
    local = tempfile.mkdtemp(prefix="cabmeter-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return the path of a fresh folder for one run of ``job``; Spark creates it on the first write."""
    return f"{shared_dir(spark)}/cabmeter-runs/{job}-{uuid.uuid4().hex[:12]}"


def ship_code() -> None:
    """Send this package's code with Python tasks instead of importing it on executors.

    Functions from the package are pickled by value, so executors need only
    NumPy, pandas and PyArrow, not an installed copy of the package.
    """
    import cabmeter
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(cabmeter)
    except ValueError:
        pass
