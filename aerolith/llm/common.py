"""What the corpus operators share: the word pattern, narrow written tables and files for tasks."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import new_run_dir

#: Words are runs of anything but the ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANK}]+"), "")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    Later steps then start from stored files: nothing is computed twice, and a
    lost executor costs only its running tasks.  Each call takes a new folder,
    which stays until the work folder is cleared.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_small_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that sends rows to Python 4 MB at a time.

    By default 10,000 rows go at once, which for long texts takes hundreds of MB in every task.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Bytes of a vocabulary file (a few MB, whatever the corpus) for sending to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
