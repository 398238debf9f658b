"""Reading and publishing the catalog's JSON documents in the object store.

* The exercise manifest is ``{"created": [...], "processed": [...]}``; a bare
  array counts as ``created`` and a missing file as empty. Entries keep their
  array order as ``position``.
* The staging manifest is an array of entries.
* Exercise metadata is one JSON document per exercise folder; unreadable
  documents are kept as rows with ``_corrupt_record`` set.

All reads declare their schema (no inference) and use ``multiLine`` JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.sources.export import export_files
from tracklake.sources.filesystem import resolve
from tracklake.sources.warehouse import snapshot

DOCUMENT_DDL = "id string, name string, description string, path string, size bigint, mimetype string, uploadedAt string"
SIMULATION_DDL = "id string, name string, path string, originalPath string, movedAt string"
METADATA_DDL = (
    "id string, name string, description string, simulationType string, origin string, startDate string, "
    "endDate string, trainedForce string, wikiUrl string, "
    f"documents array<struct<{DOCUMENT_DDL.replace(' string', ':string').replace(' bigint', ':bigint')}>>, "
    f"simulations array<struct<{SIMULATION_DDL.replace(' string', ':string')}>>, "
    "createdAt string, updatedAt string, _corrupt_record string"
)

_ENTRY = "struct<id:string,data:struct<origin:string,path:string,createdAt:string,processedAt:string>>"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_exercise_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Manifest entries ``(manifest, state, position, id, origin, path, created_at, processed_at)``."""
    out_ddl = (
        "manifest string, state string, position bigint, id string, origin string, path string, "
        "created_at timestamp, processed_at timestamp"
    )
    if not _exists(spark, path):
        return spark.createDataFrame([], out_ddl)
    text = spark.read.text(path, wholetext=True)
    trimmed = F.trim(F.col("value"))
    doc = text.select(
        F.when(trimmed.startswith("["), F.from_json(trimmed, f"array<{_ENTRY}>")).alias("_bare"),
        F.when(trimmed.startswith("{"), F.from_json(trimmed, f"struct<created:array<{_ENTRY}>,processed:array<{_ENTRY}>>")).alias("_doc"),
    )
    created = F.coalesce(F.col("_doc.created"), F.col("_bare"), F.array().cast(f"array<{_ENTRY}>"))
    processed = F.coalesce(F.col("_doc.processed"), F.array().cast(f"array<{_ENTRY}>"))
    states = doc.select(
        F.inline(
            F.array(
                F.struct(F.lit("created").alias("state"), created.alias("entries")),
                F.struct(F.lit("processed").alias("state"), processed.alias("entries")),
            )
        )
    )
    rows = states.select("state", F.posexplode("entries").alias("position", "e"))
    return rows.select(
        F.lit("exercises").alias("manifest"),
        "state",
        F.col("position").cast("long").alias("position"),
        F.col("e.id").alias("id"),
        F.col("e.data.origin").alias("origin"),
        F.col("e.data.path").alias("path"),
        F.to_timestamp("e.data.createdAt").alias("created_at"),
        F.to_timestamp("e.data.processedAt").alias("processed_at"),
    )


def read_exercise_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``exercise-metadata.json`` under ``folder``; broken documents keep ``_corrupt_record``."""
    return (
        spark.read.schema(METADATA_DDL)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "exercise-metadata.json")
        .json(folder)
        .withColumn("source_file", F.input_file_name())
    )


# ---------------------------------------------------------------- publishing

MANIFEST, STAGING, METADATA = "exercises/manifest.json", "staging/manifest.json", "exercise-metadata.json"


def _camel(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(part.capitalize() for part in rest)


def _published(value: Column, kind: T.DataType) -> Column:
    """A value with its fields' names in camelCase and its times as ISO 8601 text in milliseconds."""
    if isinstance(kind, T.StructType):
        fields = F.struct(*[_published(value[f.name], f.dataType).alias(_camel(f.name)) for f in kind.fields])
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _published(item, kind.elementType))
    if isinstance(kind, T.TimestampType):
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return value


def catalog_files(manifest: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """(path, content) of the catalog's JSON files: both manifests and one metadata file per exercise.

    NULL fields are left out. A manifest is one file, so its list is gathered in one row.
    """
    data = {"origin": "origin", "path": "path", "createdAt": "created_at", "processedAt": "processed_at"}
    entry = F.struct("id", F.struct(*[_published(F.col(c), manifest.schema[c].dataType).alias(n) for n, c in data.items()]).alias("data"))
    placed = F.struct("position", "entry_id", entry.alias("entry"))

    def listed(condition: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.when(F.expr(condition), placed))), lambda e: e["entry"])

    exercises = F.struct(*[listed(f"manifest = 'exercises' and state = '{s}'").alias(s) for s in ("created", "processed")])
    lists = manifest.agg(F.to_json(exercises).alias("exercises"), F.to_json(listed("manifest = 'staging'")).alias("staging"))
    manifests = lists.select(F.inline(F.array(
        F.struct(F.lit(MANIFEST).alias("path"), F.col("exercises").alias("content")), F.struct(F.lit(STAGING).alias("path"), F.col("staging").alias("content")),
    )))
    fields = [
        _published(F.col(f.name), f.dataType).alias("id" if f.name == "exercise_id" else _camel(f.name)) for f in exercise_meta.schema.fields
    ]
    path = F.concat(F.lit("exercises/"), F.col("exercise_id"), F.lit(f"/{METADATA}"))
    return manifests.unionByName(exercise_meta.select(path.alias("path"), F.to_json(F.struct(*fields)).alias("content")))


def publish_catalog(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Write ``files(path, content)`` below ``root`` in UTF-8, replacing those of an earlier run, and read them back.

    Returns path, content and ``entries``: a manifest's elements, or an exercise's documents and simulations.
    """
    written = snapshot(spark, export_files(files.withColumn("content", F.encode("content", "utf-8")), lambda content: (1, content), root, ""), "published")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    start = len("/" + resolve(spark, root).split("://", 1)[-1].lstrip("/")) + 2
    path = F.substring(F.regexp_replace("path", "^[a-z0-9]+:/+", "/"), start, 1 << 30)
    text = found.select(path.alias("path"), F.decode("content", "utf-8").alias("content")).join(written.select("path"), "path", "left_semi")

    def size(*keys: str) -> Column:
        return sum((F.coalesce(F.json_array_length(F.get_json_object("content", f"$.{k}")), F.lit(0)) for k in keys), F.lit(0))

    entries = F.when(F.col("path") == STAGING, F.json_array_length("content")).when(F.col("path") == MANIFEST, size("created", "processed"))
    return text.select("path", "content", entries.otherwise(size("documents", "simulations")).cast("long").alias("entries"))
