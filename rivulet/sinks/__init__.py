"""Writers: tables, CSV and text files, and message topics."""

from rivulet.sinks.keyed import compact, read_keyed, upsert
from rivulet.sinks.tables import (TableTarget, append_documents, append_table, jdbc_target,
                                  nested_as_json, path_exists, read_table, replace_table, write_csv,
                                  write_text)
from rivulet.sinks.topic import publish

__all__ = ["compact", "read_keyed", "upsert", "TableTarget", "append_documents", "append_table", "jdbc_target",
           "nested_as_json", "path_exists", "read_table", "replace_table", "write_csv", "write_text",
           "publish"]
