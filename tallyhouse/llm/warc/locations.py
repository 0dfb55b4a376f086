"""Convert Spark's Hadoop URIs for PyArrow, which tasks use to read and write archives."""

from __future__ import annotations

import re

_HADOOP_S3_SCHEME = re.compile(r"^s3[an]://")


def arrow_uri(uri: str) -> str:
    """Replace a Hadoop `s3a://` or `s3n://` scheme with the `s3://` scheme that PyArrow expects."""
    return _HADOOP_S3_SCHEME.sub("s3://", uri)
