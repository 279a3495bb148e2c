"""The root directory for all job output."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallyhouse.session import configure, new_scratch_path
from tallyhouse.sinks.table import SCHEMA_DIR, Table, TableSpec
from tallyhouse.storage import Location


class Warehouse:
    """Tables, reports, saved models and streaming checkpoints under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark))

    def table(self, spec: TableSpec | str) -> Table:
        """Return a handle to a table, which need not exist yet. Existing or unpartitioned tables need only a name."""
        spec = TableSpec(spec) if isinstance(spec, str) else spec
        return Table(self.spark, self.path("tables", spec.name), spec)

    def table_names(self, prefix: str = "") -> list[str]:
        """List the existing tables whose name starts with ``prefix``."""
        entries = Location(self.spark, f"{self.root}/tables").children()
        escaped_names = (
            entry.removesuffix(SCHEMA_DIR)
            for entry in entries
            if entry.endswith(SCHEMA_DIR)
        )
        names = (unquote(escaped.replace("~", "%")) for escaped in escaped_names)
        return [
            name
            for name in names
            if name.startswith(prefix) and self.table(name).exists()
        ]

    def path(self, subdir: str, name: str) -> str:
        """Return the path for ``name``. Names may come from data, so each is escaped to one safe path segment."""
        if not name:
            raise ValueError("A name must not be empty.")
        escaped = re.sub(
            r"^_|[^A-Za-z0-9_-]", lambda match: "~" + match[0].encode().hex("~"), name
        )
        return f"{self.root}/{subdir}/{escaped}"
