"""Exactly-once landing of a micro-batch's outputs from ``foreachBatch``.

Outputs are written to a staging folder and renamed to ``batches/<id>`` in
one step, so readers see a batch whole or not at all; a replayed batch whose
folder exists is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tickwise.sinks.tables import fs_path, exists


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batches/{batch_id:012d}"


def committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return exists(spark, batch_dir(root, batch_id))


def commit(spark: SparkSession, root: str, batch_id: int, write: Callable[[str], None]) -> None:
    """Run ``write(staging)`` and publish its folder as batch ``batch_id``."""
    final = batch_dir(root, batch_id)
    if exists(spark, final):
        return
    staging = f"{root.rstrip('/')}/_staging/{batch_id:012d}-{uuid.uuid4().hex}"
    write(staging)
    fs, src = fs_path(spark, staging)
    _, dst = fs_path(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit batch {batch_id}")
