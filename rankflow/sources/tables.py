"""Readers for the archive tables and the session settings the library relies on.

The archive is a folder of Parquet tables, one per name:

* ``board_entries``     - one row per item per archived snapshot (the fact table);
* ``snapshot_files``    - one row per archived snapshot file;
* ``landed_files``      - raw snapshot files waiting in the landing zone;
* ``run_audit``         - one row per collection run;
* ``channel_snapshots`` - channel lookups captured per day;
* ``video_categories``  - the category lookup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "board_entries",
    "snapshot_files",
    "landed_files",
    "run_audit",
    "channel_snapshots",
    "video_categories",
)


def use_utc(spark: SparkSession) -> None:
    """All capture times and dates are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one archive table ``name`` from the folder ``base_dir``."""
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def board_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "board_entries")


def shared_root(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a single-machine session (``local`` master) without that setting, a new
    folder under the system temporary directory is used, since the driver and
    its executor threads share one disk.  A cluster session must name the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rankflow-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's outputs, under the shared checkpoint folder.

    Tables written there survive the loss of any executor.  Each call returns a
    new sub-folder, so reruns never clobber each other.
    """
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder; return it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system (local, HDFS, object store) it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
