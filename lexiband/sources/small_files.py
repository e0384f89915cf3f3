"""Many small text files on a disk, one per key, in the layout of a partitioned write.

Where Hadoop has no native library, it sets the permissions of every new local file and folder by a
process of its own, which takes far longer than to write a small file. So tasks write such files
themselves. Other storage has no such cost and is left to Spark's writers.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Sequence
from itertools import chain, groupby

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lexiband.session import local_path, path_exists, spread

# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_local_files(lines: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], suffix: str, header: str | None = None) -> bool:
    """Write the column ``line`` to one file per distinct ``keys``, in ``order``, each after ``header``.

    Returns False and writes nothing if ``path`` is not on a local or mounted disk. An existing path is
    refused. The files appear under ``path`` all at once, when every task has ended.
    """
    spark = lines.sparkSession
    folder = local_path(spark, path)
    if folder is None:
        return False
    if path_exists(spark, path):
        raise AnalysisException(f"[PATH_ALREADY_EXISTS] Path {path} already exists.")
    unfinished = f"{os.path.dirname(folder)}/_unfinished-{uuid.uuid4().hex}"
    os.makedirs(unfinished)

    def folder_name(key: str, value: str) -> str:
        escaped = ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", value)
        return f"{key}={escaped or '__HIVE_DEFAULT_PARTITION__'}"

    def write(rows: Iterable[Row]) -> None:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}{suffix}"
        for values, some in groupby(rows, key=lambda row: row[:-1]):
            own = "/".join([unfinished, *map(folder_name, keys, values)])
            os.makedirs(own, exist_ok=True)
            # Another attempt at this task may write the same file.
            begun = f"{own}/.{name}-{task.taskAttemptId()}"
            with open(begun, "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{line}\n" for line in chain([] if header is None else [header], (row[-1] for row in some)))
            os.replace(begun, f"{own}/{name}")

    # Null and empty keys share a folder, so they must share a task and a file.
    named = lines.withColumns({key: F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys})
    spread(named, keys[0]).sortWithinPartitions(*keys, *order).select(*keys, "line").foreachPartition(write)
    open(f"{unfinished}/_SUCCESS", "w").close()
    os.rename(unfinished, folder)
    return True
