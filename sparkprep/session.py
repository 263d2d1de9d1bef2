"""Session helpers: where jobs keep checkpoints and written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "sparkprep.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; it is read from the
    session.  Only a local-mode session without the setting gets a fresh
    folder of its own, which is safe because everything runs on one machine.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="sparkprep-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Default output folder of a job: ``sparkprep.output.dir`` or the shared folder."""
    root = spark.conf.get(OUTPUT_CONF, None) or (shared_dir(spark) + "/sparkprep-output")
    return f"{root.rstrip('/')}/{name}"


def source_output_dir(spark: SparkSession, name: str, source: str) -> str:
    """Default folder for state kept per input source (such as a snapshot table)."""
    import hashlib
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return output_dir(spark, f"{name}/{tag}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for intermediate tables."""
    return f"{shared_dir(spark)}/sparkprep-scratch/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)
