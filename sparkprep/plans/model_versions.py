"""A model folder that always holds a usable model.

Every published model is a numbered version of its own, and counts only once its marker file exists.  The marker
is written last, so a stop at any moment leaves the version before in use.  Earlier versions stay as history.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sparkprep.plans.training import FittedModel, load_model, save_model
from sparkprep.sources.snapshots import current_version


def publish_model(spark: SparkSession, model: FittedModel, folder: str) -> int:
    """Save ``model`` as the folder's next version and switch to it."""
    current = current_version(spark, folder)
    version = 0 if current is None else current + 1
    save_model(model, f"{folder}/v={version}")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/v={version}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
    return version


def current_model(spark: SparkSession, folder: str) -> FittedModel | None:
    """The model in use, or None for a folder without one."""
    version = current_version(spark, folder)
    return None if version is None else load_model(f"{folder}/v={version}")
