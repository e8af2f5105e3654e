"""Session settings the jobs are written for.

The jobs leave physical choices to Catalyst and adaptive execution; these
settings let that work at scale:

* adaptive execution re-plans after each shuffle: it coalesces small shuffle
  partitions toward ``advisory_partition_bytes``, splits skewed join
  partitions (a hot game or runner), and turns a join into a broadcast only
  when the measured side is below the broadcast threshold;
* ``files.maxPartitionBytes`` sizes scan splits;
* the session time zone is UTC so timestamps without zone read back unchanged;
* ``spark.checkpoint.dir`` names the shared folder jobs write their tables to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(
    shuffle_partitions: int = 2000,
    advisory_partition_bytes: str = "128m",
    max_partition_bytes: str = "256m",
) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def build_session(
    shared_dir: str, master: str | None = None, app: str = "ballpark", **kwargs
) -> SparkSession:
    """A session with the recommended settings and ``spark.checkpoint.dir`` set to ``shared_dir``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in recommended_conf(**kwargs).items():
        builder = builder.config(k, v)
    return builder.config("spark.checkpoint.dir", shared_dir).getOrCreate()
