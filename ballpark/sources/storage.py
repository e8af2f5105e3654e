"""Snapshot folders on the cluster's file system (any Hadoop file system).

A table is a folder of snapshots ``snap-<batch>-f<last_file_seq>-<token>``; a
snapshot is committed once Spark has written its ``_SUCCESS`` marker, and the
table's current state is its newest committed snapshot.  The name records the
last feed file the snapshot includes, which is what a restarted load resumes
from.  The random token keeps a retried write out of the folder an
interrupted attempt left behind; uncommitted folders are ignored, never read.

The snapshot of a stream that met a bad file is called ``...-stopped-<token>``, so
the rows and the stop are committed in one step.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_SNAP = re.compile(r"^snap-(\d+)-f(-?\d+)(-stopped)?-[0-9a-f]+$")


@dataclass(frozen=True)
class Snapshot:
    path: str
    batch: int
    last_file_seq: int
    stopped: bool = False


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_snapshots(spark: SparkSession, table_dir: str) -> list[Snapshot]:
    """Committed snapshots of a table folder, oldest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _SNAP.match(name)
        if m and st.isDirectory() and exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            out.append(Snapshot(f"{table_dir}/{name}", int(m.group(1)), int(m.group(2)), m.group(3) is not None))
    return sorted(out, key=lambda s: s.batch)


def latest_snapshot(spark: SparkSession, table_dir: str) -> Snapshot | None:
    snaps = committed_snapshots(spark, table_dir)
    return snaps[-1] if snaps else None


def snapshot_path(table_dir: str, batch: int, last_file_seq: int, stopped: bool = False) -> str:
    return f"{table_dir}/snap-{batch:06d}-f{last_file_seq}{'-stopped' if stopped else ''}-{uuid.uuid4().hex[:8]}"


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """The values for which a table partitioned by an integer column has a folder."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(int(name.removeprefix(f"{column}=")) for name in names if name.startswith(f"{column}="))
