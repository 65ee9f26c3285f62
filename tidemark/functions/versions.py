"""Model versions of the form ``major.minor.patch``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column

VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"
MAX_VERSION_PART = 999_999_999


def parse_version(version: Column | str) -> Column:
    """Parse a version into a sortable ``[major, minor, patch]`` array, or null if malformed."""
    version = as_column(version)
    return F.when(
        version.rlike(VERSION_PATTERN), F.split(version, r"\.").cast("array<bigint>")
    )


def bump_patch(parts: Column | str, increment: Column | int) -> Column:
    """Add ``increment`` to the patch number. If ``parts`` is null, versions start at ``1.0.0``."""
    parts = F.coalesce(parts, F.expr("array(1L, 0L, -1L)"))
    return F.concat_ws(".", parts[0], parts[1], parts[2] + increment)
