"""Small-file I/O and path listing on any Hadoop-compatible file system, including object stores."""

import json
import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([base.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a single file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a dictionary to a single indented JSON file."""
    write_text(spark, path, json.dumps(document, indent=2, allow_nan=False))


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object, or return ``{}`` if the file is missing, malformed or not an object."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        document = json.loads(content)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}
