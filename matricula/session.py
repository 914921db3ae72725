"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, table versions and checkpoints go below it, so they live on
    storage every executor can reach. A local-mode session without the setting (a
    single machine, as in tests) gets a fresh folder of its own; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            import tempfile

            path = tempfile.mkdtemp(prefix="matricula-work-")
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "matricula", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``matricula`` package importable in Python workers (once per application).

    Needed wherever rows pass through Python code of the package (pandas UDFs, the
    workbook source). The package is zipped into the shared work folder when that is a
    mounted path (else beside the driver, which then serves it) and added with
    ``SparkContext.addPyFile``, which copies it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    shared = work_root(spark)
    shared = shared[len("file:"):] if shared.startswith("file:") else shared
    if shared.startswith("/"):
        folder = f"{shared}/code-{sc.applicationId}"
        os.makedirs(folder, exist_ok=True)
    else:
        folder = tempfile.mkdtemp(prefix="matricula-py-")
    archive = os.path.join(folder, "matricula.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
