"""Object-store file listings: scanning captures by prefix and discovering simulations.

A file listing is a DataFrame ``(path, modification_time, length, content)``,
the shape Spark's ``binaryFile`` source produces. ``read_binary_files`` reads a
real folder that way; the other functions take any listing DataFrame.
Listing-only steps select ``path`` and ``length`` so the bytes are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_INPUT_BYTES = 104857600  # 100 MiB: larger captures and documents are skipped


def read_binary_files(spark: SparkSession, paths: list[str], glob: str | None = None) -> DataFrame:
    """Files under ``paths`` (recursively) as ``(path, modification_time, length, content)``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(paths)


def scan_binary_files(files: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """One row per file whose key lies under any of the folder ``prefixes``.

    A prefix names a folder: it matches keys that continue with ``/`` after it
    (a trailing slash on the prefix is allowed). A file under several prefixes appears once (the
    predicate is an OR over the prefixes, so no union or de-duplication runs).
    Empty files are kept. Case matters.
    """
    prefixes = prefixes if prefixes is not None else ["exercises/"]
    cond = F.lit(False)
    for prefix in prefixes:
        folder = prefix.rstrip("/")
        if not folder:
            cond = F.lit(True)
            break
        cond = cond | F.col("path").startswith(folder + "/")
    return files.filter(cond).select("path", "modification_time", "length", "content")


def path_prefixes(path):
    """All proper folder prefixes of a key: ``a/b/c`` gives ``a`` and ``a/b``."""
    parts = F.split(path, "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))


def simulations(exercise_meta: DataFrame) -> DataFrame:
    """One row per simulation element with a non-empty path."""
    return (
        exercise_meta.select("exercise_id", F.posexplode("simulations").alias("simulation_index", "sim"))
        .select("exercise_id", "simulation_index", F.col("sim.path").alias("simulation_path"))
        .filter(F.col("simulation_path").isNotNull() & (F.col("simulation_path") != ""))
    )


MAX_BROADCAST_BYTES = 200 << 20


def with_content(chosen: DataFrame, files: DataFrame) -> DataFrame:
    """The ``chosen`` rows of a file listing, joined to their files' bytes by ``path``.

    A listing of up to 200 MB is sent to every executor, so that the bytes stay where they are read. Only beyond
    that are files shuffled to their listing.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in chosen.columns), F.lit(64))
    small = (chosen.agg(F.sum(size)).first()[0] or 0) <= MAX_BROADCAST_BYTES
    return files.join(F.broadcast(chosen) if small else chosen, "path")


SEGMENT_NAME = r"(?i)^session-(pdus|proto)_([0-9]+)\.(bin|pb)$"


def segment_number(path):
    """N of a file named ``session-pdus_N.bin`` or ``session-proto_N.pb`` (any case), else NULL."""
    digits = F.regexp_extract(F.element_at(F.split(path, "/", -1), -1), SEGMENT_NAME, 2)
    return F.when(digits != "", digits).try_cast("int")


def captures_by_folder(files: DataFrame) -> DataFrame:
    """Every ``.bin`` (DIS) and ``.pb`` (PROTO) file of any case, once for each folder above it."""
    lowered = F.lower(F.col("path"))
    kind = F.when(lowered.endswith(".bin"), F.lit("DIS")).when(lowered.endswith(".pb"), F.lit("PROTO"))
    return files.select("path", "length", kind.alias("capture_type")).filter("capture_type is not null").select(
        "path", "length", "capture_type", F.explode(path_prefixes(F.col("path"))).alias("folder")
    )


def discover_captures(exercise_meta: DataFrame, files: DataFrame) -> DataFrame:
    """Capture files of every simulation, with its DIS or PROTO decision.

    A file belongs to a simulation when its key starts with the simulation's
    path plus ``/`` (any depth); the match is an equi-join on the file's folder
    prefixes, so no theta join runs. Candidates end in ``.bin`` (DIS) or
    ``.pb`` (PROTO) in any case and are at most 100 MiB. A simulation with any
    DIS candidate drops its PROTO files. A simulation without any remaining
    file gives one row with the file columns NULL.
    """
    sims = simulations(exercise_meta)
    candidates = captures_by_folder(files.filter(F.col("length") <= MAX_INPUT_BYTES))
    matched = sims.join(candidates, sims.simulation_path == candidates.folder, "inner").drop("folder")
    has_dis = Window.partitionBy("exercise_id", "simulation_index")
    kept = matched.withColumn(
        "sim_has_dis", F.max(F.col("capture_type") == "DIS").over(has_dis)
    ).filter(~F.col("sim_has_dis") | (F.col("capture_type") == "DIS"))
    kept = kept.select(
        "exercise_id",
        "simulation_index",
        "path",
        "capture_type",
        "length",
        segment_number(F.col("path")).alias("segment_no"),
    )
    out = sims.join(kept, ["exercise_id", "simulation_index"], "left")
    return out.select("exercise_id", "simulation_path", "path", "capture_type", "length", "segment_no")


def skipped_captures(exercise_meta: DataFrame, files: DataFrame) -> DataFrame:
    """Captures below an exercise's simulations that ``discover_captures`` leaves out, and why.

    ``too_large`` files exceed 100 MiB; ``dis_preferred`` ones are protobuf captures of a simulation that has DIS captures.
    """
    sims = simulations(exercise_meta).select("exercise_id", "simulation_path").distinct()
    found = sims.join(captures_by_folder(files), F.col("simulation_path") == F.col("folder"))
    fits = F.col("length") <= MAX_INPUT_BYTES
    has_dis = F.max(fits & (F.col("capture_type") == "DIS")).over(Window.partitionBy("exercise_id", "simulation_path"))
    reason = F.when(~fits, "too_large").when((F.col("capture_type") == "PROTO") & has_dis, "dis_preferred")
    return found.select("exercise_id", "simulation_path", "path", "length", reason.alias("reason")).filter("reason is not null")
