"""Where the collections live: a format, a location and reader options per collection.

Files and live connectors share one path. A document-store connector is a ``Source`` whose
format is the connector's name and whose options name the database and collection; a file
source is a format and a path. Options are kept out of ``repr`` because they can hold
credentials.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Source:
    """One readable collection.

    ``fields`` maps declared field names to the names they are stored under where these differ, such
    as ``{"customer_id": "1", "product_id": "2"}``.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fields: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Batch read with the declared ``schema`` imposed; nothing is inferred.

        Files that carry their own schema are checked: one that lacks a named stored field fails the
        read, where it would otherwise give nulls."""
        reader = spark.read.format(self.format).options(**dict(self.options))
        if self.fields and self.path and self.format in ("parquet", "orc"):
            lacking = set(self.fields.values()) - set(reader.load(self.path).columns)
            if lacking:
                raise ValueError(f"{self.path} has no field {sorted(lacking)}")
        reader = reader.schema(self.stored_schema(schema))
        return self._declared(reader.load(self.path) if self.path else reader.load())

    def read_stored(self, spark: SparkSession) -> DataFrame:
        """Batch read of every stored field, declared or not, for jobs that write the collection anew.

        Mapped fields come under their declared names."""
        reader = spark.read.format(self.format).options(**dict(self.options))
        return self._declared(reader.load(self.path) if self.path else reader.load())

    def stored_schema(self, schema: T.StructType) -> T.StructType:
        """The declared schema under the stored names."""
        return T.StructType([T.StructField(self.fields.get(f.name, f.name), f.dataType, f.nullable) for f in schema])

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({stored: name for name, stored in self.fields.items()})

    def read_stream(
        self, spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Streaming read of the same collection.

        A file stream watches a folder. When the path names a single file, the stream watches
        its folder and admits only that file name, so new files dropped beside it by other
        feeds are not mixed in.
        """
        reader = spark.readStream.format(self.format).schema(self.stored_schema(schema)).options(**dict(self.options))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if not self.path:
            return self._declared(reader.load())
        if _is_file(spark, self.path):
            folder, _, name = self.path.rstrip("/").rpartition("/")
            return self._declared(reader.option("pathGlobFilter", name).load(folder))
        return self._declared(reader.load(self.path))

    def with_options(self, **options: str) -> "Source":
        return replace(self, options={**dict(self.options), **options})

    @classmethod
    def document_store(
        cls,
        uri: str,
        database: str,
        collection: str,
        pipeline: str | None = None,
        format: str = "mongodb",
        fields: Mapping[str, str] | None = None,
        **options: str,
    ) -> "Source":
        """A collection read through the MongoDB Spark connector (its jar must be on the
        classpath). ``pipeline`` is an aggregation pipeline the store runs before sending
        documents, passed through unparsed. ``fields`` names stored fields, see the class."""
        opts = {"connection.uri": uri, "database": database, "collection": collection, **options}
        if pipeline:
            opts["aggregation.pipeline"] = pipeline
        return cls(format=format, options=opts, fields=fields or {})

    @classmethod
    def graph_store(
        cls,
        endpoints: list[str] | str,
        database: str,
        table: str,
        user: str | None = None,
        password: str | None = None,
        ssl: bool = False,
        query: str | None = None,
        table_type: str = "document",
        format: str = "com.arangodb.spark",
        **options: str,
    ) -> "Source":
        """A document or edge collection read through the ArangoDB Spark data source (its jar
        must be on the classpath). Every option, including the SSL settings, reaches the
        reader; ``query`` is store-side query text passed through unparsed."""
        opts = {
            "endpoints": endpoints if isinstance(endpoints, str) else ",".join(endpoints),
            "database": database,
            "table": table,
            "table.type": table_type,
            "ssl.enabled": "true" if ssl else "false",
            **options,
        }
        if user is not None:
            opts["user"] = user
        if password is not None:
            opts["password"] = password
        if query:
            opts["query"] = query
        return cls(format=format, options=opts)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


# Logical collection name -> table name used when all collections sit in one folder.
TABLE_NAMES = {
    "customers": "retail_customer",
    "products": "retail_product",
    "features": "feature_signals",
    "inferences": "inference_signals",
    "labels": "label_signals",
    "edges": "customer_product_edge",
    "designs": "model_design",
    "deliveries": "signal_delivery",
}

# Signal kind name -> logical collection name.
SIGNAL_COLLECTIONS = {"feature": "features", "inference": "inferences", "label": "labels"}


@dataclass(frozen=True)
class SourceSet:
    """The collections one job reads."""

    customers: Source
    products: Source
    features: Source
    inferences: Source
    labels: Source
    edges: Source | None = None
    designs: Source | None = None
    deliveries: Source | None = None

    @classmethod
    def from_folder(cls, folder: str, format: str = "parquet", suffix: str = ".parquet") -> "SourceSet":
        """All collections as ``<folder>/<table><suffix>`` in one file format."""
        base = folder.rstrip("/")
        return cls(**{name: Source(format, f"{base}/{table}{suffix}") for name, table in TABLE_NAMES.items()})

    @classmethod
    def coerce(cls, tables: "SourceSet | str") -> "SourceSet":
        return tables if isinstance(tables, SourceSet) else cls.from_folder(tables)

    def signal(self, kind_name: str) -> Source:
        return getattr(self, SIGNAL_COLLECTIONS[kind_name])

    def collection(self, name: str) -> Source:
        source = getattr(self, name)
        if source is None:
            raise ValueError(f"no source configured for {name}")
        return source
