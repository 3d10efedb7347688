"""Session helpers: a tuned session for jobs, and the shared work folder.

Jobs keep checkpoints, staged tables and published records under the
session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
points at shared storage so that any executor or a restarted driver sees
it.  Each run takes a new sub-folder, so nothing is ever cleared.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """Shuffle partitions so that each holds about ``partition_bytes`` of input.

    Shuffled rows of these jobs are narrower than their input (decoded
    fields instead of raw messages), so sizing by input bytes errs on the
    side of partitions that fit in executor memory without spilling.
    Adaptive execution then coalesces partitions that turn out small.
    """
    return max(minimum, -(-int(input_bytes) // int(partition_bytes)))


def build_session(
    master: str | None = None,
    app_name: str = "tumblecash",
    shuffle_partitions: int | None = None,
    with_queue_connector: bool = False,
    max_partition_bytes: int = 256 << 20,
) -> SparkSession:
    """A session with UTC time, adaptive execution, RocksDB state and the UI off.

    ``shuffle_partitions`` should be sized so one shuffle partition fits in
    executor memory at the target data size; adaptive execution coalesces
    small partitions and splits skewed join partitions at run time.
    ``with_queue_connector`` asks Spark to fetch its queue connector package,
    needed to read or write broker topics rather than folders.
    ``max_partition_bytes`` caps the input bytes of one scan task, and the
    same size is the adaptive target for a shuffle partition.
    """
    builder = SparkSession.builder.appName(app_name)
    if with_queue_connector:
        from tumblecash.sources.queue import CONNECTOR_PACKAGE

        builder = builder.config("spark.jars.packages", CONNECTOR_PACKAGE)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", str(int(max_partition_bytes)))
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(int(max_partition_bytes)))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a new local folder is
    taken and set on the session; on a cluster an unset folder is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    found = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if found:
        return found.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="tumblecash-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    from tumblecash.sources import fs

    path = os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)
    fs.mkdirs(spark, path)
    return path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Steps that run Python on executors (grouped pandas functions) import the
    package there.  It is zipped once per application into the shared
    checkpoint folder and added with ``addPyFile``, the same route as
    ``--py-files``.
    """
    import hashlib
    import io
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(root.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, f.relative_to(root.parent).as_posix())
    data = buf.getvalue()
    from tumblecash.sources import fs

    folder = os.path.join(checkpoint_root(spark), "pyfiles", sc.applicationId)
    path = os.path.join(folder, f"tumblecash-{hashlib.sha256(data).hexdigest()[:16]}.zip")
    if not fs.exists(spark, path):
        fs.write_bytes(spark, path, data)
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
