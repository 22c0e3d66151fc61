"""Document collections: replace a collection's contents from a DataFrame.

A collection is any DataFrameWriter target.  The default is a folder of
JSON Lines documents; a document store connector plugs in through
``format`` and ``options`` (for example a MongoDB connector with its
database and collection options, which this package does not ship).

Replacing is ordered so that a failure while computing the new documents
leaves the old ones in place: the input is first materialized with a
reliable ``checkpoint`` (to the shared checkpoint folder), and only then
is the collection overwritten, by executors in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from opinio.session import work_root


def stage(docs: DataFrame) -> DataFrame:
    """Compute documents once into the checkpoint folder, cutting their lineage."""
    work_root(docs.sparkSession)
    return docs.checkpoint(eager=True)


@dataclass(frozen=True)
class Collection:
    """Where a collection lives and how to write it."""

    path: str | None
    format: str = "json"
    options: dict = field(default_factory=dict)

    def _options(self) -> dict:
        opts = dict(self.options)
        if self.format == "json":
            opts.setdefault("ignoreNullFields", "false")
        return opts

    def replace(self, docs: DataFrame) -> None:
        """Materialize ``docs``, then overwrite the collection with them."""
        self.write_staged(stage(docs))

    def write_staged(self, staged: DataFrame) -> None:
        """Overwrite the collection with documents already materialized by ``stage``."""
        writer = staged.write.format(self.format).options(**self._options()).mode("overwrite")
        if self.path is None:
            writer.save()
        else:
            writer.save(self.path)

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options).schema(schema)
        return reader.load() if self.path is None else reader.load(self.path)
