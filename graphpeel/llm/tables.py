"""Intermediate tables of the corpus operators, in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from graphpeel.sources import fs

#: White space as the corpus operators see it: space, tab, LF, VT, FF and CR.
SPACE = r"[\x20\x09-\x0D]+"
#: A word: the longest run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def new_folder(df: DataFrame, name: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return f"{fs.checkpoint_root(df.sparkSession)}/graphpeel/llm/{name}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then reuse its rows instead of computing them again, also
    after executors are lost.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
