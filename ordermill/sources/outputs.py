"""Publish outputs at fixed, unversioned paths that any tool can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from ordermill.sources import files

REPLACED = "_replaced"


@contextmanager
def replacing_outputs(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path. On success, each staged folder replaces the output of the same name in ``folder``.

    Outputs are swapped in one at a time. A previous output is deleted if this run wrote it,
    and archived under ``_replaced`` otherwise.
    """
    write_id = uuid.uuid4().hex
    with closing(files.TemporaryFolder(spark, folder)) as staging:
        yield staging.path
        names = files.list_folder(spark, staging.path)
        marker = f"_written-{write_id}"
        for name in names:
            files.create_text(spark, f"{staging.path}/{name}/{marker}", "")
        for name in names:
            path = f"{folder}/{name}"
            if not files.remove_owned_folder(spark, path) and files.exists(spark, path):
                files.move(spark, path, f"{folder}/{REPLACED}/{write_id}/{name}")
            files.move(spark, f"{staging.path}/{name}", path)
            files.register_owned_folder(path, marker)
