"""Declared schemas, readers for landed tables, stream readers and topic replay."""

from windtally.sources.tables import (
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    UPLOAD_LINE_SCHEMA,
    read_messages,
    read_requests,
    read_upload_lines,
    table_path,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "REQUEST_SCHEMA",
    "UPLOAD_LINE_SCHEMA",
    "read_messages",
    "read_requests",
    "read_upload_lines",
    "table_path",
]
