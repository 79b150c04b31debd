"""Distributed listing of input files as a DataFrame.

Spark's built-in listing silently skips empty files, names starting with an underscore or a dot,
and, by default, subfolders. Readers that must account for every file use this listing instead.
"""

from __future__ import annotations

import posixpath
import re
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, substring_index

from tillstar.schema import BIGINT, TEXT, struct_of
from tillstar.session import create_small_dataframe
from tillstar.sources import file_tasks
from tillstar.storage import hadoop_path, materialize

# Marker files created by writers or the OS, and hidden paths that Spark's readers skip.
_MARKER_FILE_PATTERN = r"\A(_SUCCESS|\.DS_Store|\..*\.crc)\z"
_HIDDEN_FILE_PATTERN = r"\A(\.|_[^=]*\z)|\._COPYING_\z"
_HIDDEN_FOLDER_PATTERN = (
    r"(\A|/)(\.[^/]*|_(?!(common_)?metadata)[^/=]*|[^/]*\._COPYING_)/"
)

_LISTING_SCHEMA = struct_of(file_path=TEXT, size=BIGINT, modified_ns=BIGINT)
_GLOB_TOKEN_PATTERN = r"\[[^\]]+\]|\{[^}]*\}|."


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file, folder or glob as ``file_path, file_name, size, modified_ns, is_hidden``.

    Folders are listed recursively, excluding only marker files such as ``_SUCCESS``.
    ``is_hidden`` flags paths that Spark's readers would skip. Raises ``FileNotFoundError`` if the
    path does not exist.
    """
    file_system, input_path = hadoop_path(spark, path)
    uri = file_system.makeQualified(input_path).toString()
    root = "/".join(
        takewhile(lambda part: not re.search(r"[*?\[{]", part), uri.split("/"))
    )
    if not file_system.exists(hadoop_path(spark, root)[1]):
        raise FileNotFoundError(f"There is no file or folder {path}.")
    status = file_system.getFileStatus(hadoop_path(spark, root)[1])
    if status.isFile():
        entry = (root, status.getLen(), status.getModificationTime() * 10**6)
        entries = create_small_dataframe(spark, [entry], _LISTING_SCHEMA)
    else:
        entries = (
            create_small_dataframe(spark, [(root, None, None)], _LISTING_SCHEMA)
            .mapInArrow(
                partial(file_tasks.list_folders, recursive=False), _LISTING_SCHEMA
            )
            .repartition(spark.sparkContext.defaultParallelism)
            .mapInArrow(
                partial(file_tasks.list_folders, recursive=True), _LISTING_SCHEMA
            )
        )
    path_pattern = rf"(?s)\A{re.sub(_GLOB_TOKEN_PATTERN, _glob_token_to_regex, posixpath.normpath(uri))}(/|\z)"
    normalized_path = regexp_replace("file_path", "//+", "/")
    name = substring_index("file_path", "/", -1)
    relative_path = regexp_replace(normalized_path, path_pattern, "")
    is_hidden = name.rlike(_HIDDEN_FILE_PATTERN) | relative_path.rlike(
        _HIDDEN_FOLDER_PATTERN
    )
    files = entries.filter(
        normalized_path.rlike(path_pattern) & ~name.rlike(_MARKER_FILE_PATTERN)
    )
    files = materialize(files.withColumns({"file_name": name, "is_hidden": is_hidden}))
    if root != uri and files.isEmpty():
        raise FileNotFoundError(f"No file matches {path}.")
    return files


def _glob_token_to_regex(match: re.Match) -> str:
    token = match[0]
    if len(token) == 1:
        return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token))
    if token.startswith("["):
        return token.replace("[!", "[^", 1)
    alternatives = (
        re.sub(_GLOB_TOKEN_PATTERN, _glob_token_to_regex, alt)
        for alt in token[1:-1].split(",")
    )
    return f"(?:{'|'.join(alternatives)})"
