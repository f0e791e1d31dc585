"""Repeatable train/test assignment from row content.

A row's set depends only on a seed and its key columns, so it is the same on
any partitioning, cluster size or rerun, and identical rows land together.
The hash is the first 8 hex digits of the MD5 of ``seed|k1|k2|...``, read as
an unsigned number, modulo 10000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000


def split_bucket(seed: int, key_cols: Sequence[str]) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols])
    head = F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(BUCKETS))


def split_label(seed: int, train_share: float, key_cols: Sequence[str]) -> Column:
    """'train' when the bucket is below ``train_share`` x 10000, else 'test'."""
    cut = int(round(train_share * BUCKETS))
    return F.when(split_bucket(seed, key_cols) < cut, F.lit("train")).otherwise(F.lit("test"))
