"""Model versions and ids as column expressions.

A model file is announced by its path, ``/models/<app>/svm_<version>.<ext>``.
The version is read from the file name only: the text before its first dot,
with trailing underscores removed, after the last underscore.  Folder names
never matter, and a name without digits there carries no version (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_space(col: Column) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def _digits_to_int(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def version_from_path(path: Column) -> Column:
    """The version number carried by a model path, or NULL."""
    name = F.substring_index(path, "/", -1)
    stem = F.regexp_replace(F.substring_index(name, ".", 1), "_+$", "")
    return _digits_to_int(F.substring_index(stem, "_", -1))


def make_model_id(app: Column, version: Column) -> Column:
    """``<app>_<version>``, the version in plain decimal."""
    return F.concat(app, F.lit("_"), version.cast("string"))


def version_from_model_id(model_id: Column) -> Column:
    """The whole number after the last underscore of a model id, or NULL."""
    return _digits_to_int(F.substring_index(model_id, "_", -1))
