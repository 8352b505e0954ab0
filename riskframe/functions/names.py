"""Helpers for sanitising column and file names."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that separates words in a column name. Other punctuation is dropped.
WORD_SEPARATOR_PATTERN = r"[\[\]<>() \-.,]"
# Characters that are not safe in a file name.
UNSAFE_FILE_NAME_PATTERN = r"[^A-Za-z0-9_.-]"
MAX_SLUG_LENGTH = 80


def sanitise_column_names(names: Iterable[str]) -> list[str]:
    """Return unique column names containing only letters, digits and underscores, with no leading digit.

    Spark resolves column names case-insensitively, so names that differ only in case count as duplicates.
    """
    cleaned: dict[str, str] = {}
    for name in names:
        stem = re.sub(r"\W", "", re.sub(WORD_SEPARATOR_PATTERN, "_", name))
        stem = re.sub(r"^(?=\d|$)", "F_", stem)
        candidates = chain([stem], (f"{stem}_{suffix}" for suffix in count(1)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in cleaned
        )
        cleaned[unique_name.lower()] = unique_name
    return list(cleaned.values())


def safe_file_name(text: Column) -> Column:
    """Build a readable file name from any string. A hash suffix distinguishes strings that have the same slug."""
    slug = F.substring(
        F.regexp_replace(text, UNSAFE_FILE_NAME_PATTERN, "_"), 1, MAX_SLUG_LENGTH
    )
    return F.concat_ws("-", slug, F.substring(F.sha2(text, 256), 1, 12))
