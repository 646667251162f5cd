"""Where a job keeps the tables and checkpoints it writes.

Jobs that save results write below one shared folder: the folder the session
names in ``spark.checkpoint.dir``.  On a cluster that is a shared file system
every executor can reach.  When a session leaves it unset (a local session on
one machine), a private temporary folder is made once per application and
registered as the context's checkpoint folder, so later jobs of the same
application share it.  On a cluster the setting is required: each executor would
write to a local folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Fallback folders of applications whose session names none, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder; a local one only if the session names none."""
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="tabulae-")
        path = _LOCAL_FOLDERS[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
