"""Operational metrics: KPIs from logs and job histories, long-format rows and health status.

Each KPI is an aggregate over a time window ending at ``as_of`` (a timestamp
argument). Top-k selections (last 1,000 log lines, latest 100 runs, first 500
jobs) are ``orderBy().limit()`` plans, which Spark runs as a per-partition
top-k followed by a merge. A rate or mean over no input is 0.0, not NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.numeric import round_places

COMPONENTS = ["nginx", "airflow", "minio", "spark", "dremio"]
ACCESS_LOG_CANDIDATES = ["proxy/access.log", "proxy/access_json.log"]
LOOKBACK = "INTERVAL 7 DAYS"
CONTAINER_WINDOW = "INTERVAL 20 MINUTES"
GIB = 1024.0 ** 3

# Health status labels, in rule order.
STATUS_CPU = "🔴 CPU CRÍTICO"
STATUS_MEMORY = "🟡 MEMÓRIA ALTA"
STATUS_PERFORMANCE = "🟡 PERFORMANCE BAIXA"
STATUS_OFFLINE = "🟡 COMPONENTES OFFLINE"
STATUS_HEALTHY = "🟢 SAUDÁVEL"


def _ts(value) -> Column:
    return value.cast("timestamp") if isinstance(value, Column) else F.lit(str(value)).cast("timestamp")


def _ratio(part: Column, whole: Column, places: int) -> Column:
    return F.coalesce(round_places(F.try_divide(100.0 * part, whole), places), F.lit(0.0))


def _mean(col: Column, places: int) -> Column:
    return F.coalesce(round_places(F.avg(col), places), F.lit(0.0))


# ---------------------------------------------------------------- containers


def container_usage(service_logs: DataFrame, as_of, components: list[str] | None = None) -> DataFrame:
    """CPU percent and memory (GB) of each component from its first matching stats line.

    One aggregation computes, per component, the earliest parsable line (by
    ``line_no``) that names it, so no join against the component list runs.
    """
    components = components or COMPONENTS
    t = _ts(as_of)
    lines = service_logs.filter(
        (F.col("source") == "container_stats")
        & (F.col("captured_at") > t - F.expr(CONTAINER_WINDOW))
        & (F.col("captured_at") <= t)
    )
    return first_usage(lines, components).select(F.inline(usage_rows(components)))


def container_stats(line: Column) -> Column:
    """Container, Name, CPUPerc and MemUsage of a container statistics line, NULL if it isn't a JSON object."""
    fields = F.from_json(line, "Container string, Name string, CPUPerc string, MemUsage string")
    return F.when(F.trim(line).startswith("{"), fields)


def cpu_percent(stats: Column) -> Column:
    return F.replace(stats["CPUPerc"], F.lit("%"), F.lit("")).try_cast("double")


def first_usage(lines: DataFrame, components: list[str], *by: str) -> DataFrame:
    """CPU and memory of each component's first usable line, as structs ``m0``, ``m1``, ..., per group."""
    parsed = lines.select(*by, "line_no", "line_id", container_stats(F.col("line")).alias("j"))
    cpu = cpu_percent(F.col("j"))
    mem_text = F.trim(F.split(F.coalesce(F.col("j.MemUsage"), F.lit("0B / 0B")), " / ", 2).getItem(0))
    mem_num = F.regexp_replace(mem_text, r"[^0-9.]", "").try_cast("double")
    mem = (
        F.when(mem_text.contains("GiB") | mem_text.contains("GB"), mem_num)
        .when(mem_text.contains("MiB") | mem_text.contains("MB"), mem_num / 1024.0)
        .when(mem_text.contains("KiB") | mem_text.contains("KB"), mem_num / 1048576.0)
        .otherwise(F.lit(0.0))
    )
    usable = parsed.select(
        *by, "line_no", "line_id",
        F.lower(F.coalesce(F.col("j.Container"), F.lit(""))).alias("_c"),
        F.lower(F.coalesce(F.col("j.Name"), F.lit(""))).alias("_n"),
        cpu.alias("_cpu"),
        F.coalesce(mem, F.lit(0.0)).alias("_mem"),
    ).filter(F.col("_cpu").isNotNull())
    order = F.struct("line_no", "line_id")
    aggs = []
    for i, comp in enumerate(components):
        hit = F.col("_c").contains(comp.lower()) | F.col("_n").contains(comp.lower())
        aggs.append(F.min_by(F.struct("_cpu", "_mem"), F.when(hit, order)).alias(f"m{i}"))
    return usable.groupBy(*by).agg(*aggs)


def usage_rows(components: list[str]) -> Column:
    """The structs of ``first_usage`` as an array of rows, one per component."""
    return F.array(
        *[
            F.struct(
                F.lit(comp).alias("component"),
                F.coalesce(round_places(F.col(f"m{i}._cpu"), 2), F.lit(0.0)).alias("cpu_usage"),
                F.coalesce(round_places(F.col(f"m{i}._mem"), 3), F.lit(0.0)).alias("memory_usage"),
            )
            for i, comp in enumerate(components)
        ]
    )


# ---------------------------------------------------------------- access log


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")


def parse_access_log(service_logs: DataFrame) -> DataFrame:
    """Status code and response time of every access-log line (JSON or text)."""
    lines = service_logs.filter(F.col("source") == "access")
    line = _trimmed(F.col("line"))
    braces = line.startswith("{") & line.endswith("}")
    v = F.when(braces, F.try_parse_json(line))
    # a variant can't hold a repeated key; of these lines the last value counts
    repeated = braces & v.isNull() & F.get_json_object(line, "$").isNotNull()
    last = F.when(repeated, F.from_json(line, "status variant, response_time variant"))
    status_v = F.coalesce(F.try_variant_get(v, "$.status", "variant"), last["status"])
    time_v = F.coalesce(F.try_variant_get(v, "$.response_time", "variant"), last["response_time"])
    status_type = F.schema_of_variant(status_v)
    time_type = F.schema_of_variant(time_v)
    integer_types = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
    json_status = F.when(status_type.isin(integer_types), F.try_variant_get(status_v, "$", "int"))
    json_time = F.when(
        time_type.isin(integer_types) | time_type.isin("DOUBLE", "FLOAT") | time_type.startswith("DECIMAL"),
        F.try_variant_get(time_v, "$", "double"),
    )
    text_status = F.regexp_extract(line, r'" ([0-9]{3}) ', 1)
    text_time = F.regexp_extract(line, r"([0-9]+\.[0-9]+)$", 1)
    parsed_json = braces & (v.isNotNull() | repeated)
    blank = line == ""
    return lines.select(
        "line_id",
        "file",
        "line_no",
        "captured_at",
        blank.alias("is_blank"),
        F.when(blank, None)
        .when(parsed_json, json_status)
        .otherwise(F.when(text_status != "", text_status.cast("int")))
        .alias("status"),
        F.when(blank, None)
        .when(parsed_json, json_time)
        .when(~braces & (text_time != ""), text_time.try_cast("double"))
        .alias("response_time"),
    )


def access_log_kpis(service_logs: DataFrame, as_of, candidates: list[str] | None = None, tail: int = 1000) -> DataFrame:
    """Success rate and response times over the last ``tail`` lines of the first active log."""
    candidates = candidates or ACCESS_LOG_CANDIDATES
    t = _ts(as_of)
    lines = service_logs.filter((F.col("source") == "access") & F.col("file").isin(candidates) & (F.col("captured_at") <= t))
    rank = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("file"))
    chosen = (
        lines.filter(_trimmed(F.col("line")) != "")
        .groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(rank).limit(1).select("file")
    )
    last_lines = lines.join(F.broadcast(chosen), "file").orderBy(F.col("line_no").desc(), F.col("line_id").desc()).limit(tail)
    return access_stats(parse_access_log(last_lines))


def access_stats(lines: DataFrame, *by: str) -> DataFrame:
    """Success rate and response times over parsed access lines, per group."""
    kept = lines.withColumn("status", F.when(~F.col("is_blank"), F.col("status")))
    request = F.when(~F.col("is_blank"), F.col("file"))
    good_time = F.when((F.col("response_time") > 0) & (F.col("response_time") < 60), F.col("response_time"))
    stats = kept.groupBy(*by).agg(
        F.max(request).alias("file"),
        F.count(request).alias("requests"),
        F.count_if((F.col("status") >= 200) & (F.col("status") < 400)).alias("_ok"),
        F.avg(good_time).alias("_mean"),
        F.min(good_time).alias("_min"),
        F.max(good_time).alias("_max"),
    )
    return stats.select(
        *by,
        "file",
        "requests",
        _ratio(F.col("_ok"), F.col("requests"), 2).alias("response_success"),
        F.coalesce(round_places("_mean", 4), F.lit(0.0)).alias("response_time"),
        F.coalesce("_min", F.lit(0.0)).alias("min_response_time"),
        F.coalesce("_max", F.lit(0.0)).alias("max_response_time"),
    )


def approx_response_time_quantiles(service_logs: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate p50, p90 and p99 response times per access-log file (all lines)."""
    parsed = parse_access_log(service_logs).filter((F.col("response_time") > 0) & (F.col("response_time") < 60))
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("response_time", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("file", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- job histories


def workflow_run_kpis(workflow_runs: DataFrame, as_of, limit: int = 100) -> DataFrame:
    """Success share of the latest runs of the last 7 days and mean minutes of successes."""
    t = _ts(as_of)
    recent = (
        workflow_runs.filter((F.col("start_date") >= t - F.expr(LOOKBACK)) & (F.col("start_date") <= t))
        .orderBy(F.col("start_date").desc(), F.col("run_id").desc())
        .limit(limit)
    )
    return run_stats(recent)


def run_stats(runs: DataFrame, *by: str) -> DataFrame:
    """Success share and mean minutes of successful runs, per group."""
    ok = F.col("state") == "success"
    minutes = (F.unix_micros("end_date") - F.unix_micros("start_date")) / 60_000_000.0
    bounded = F.when(ok & (minutes > 0) & (minutes < 1440), minutes)
    return runs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(ok).alias("_ok"),
        F.avg(bounded).alias("_mean"),
    ).select(
        *by,
        "total_runs",
        _ratio(F.col("_ok"), F.col("total_runs"), 2).alias("proexec_success"),
        F.coalesce(round_places("_mean", 2), F.lit(0.0)).alias("proexec_time"),
    )


def _epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def application_kpis(spark_apps: DataFrame, as_of) -> DataFrame:
    """Share of recent applications whose last attempt completed, and their mean seconds."""
    t = _ts(as_of)
    first = F.try_element_at("attempts", F.lit(1))
    last = F.try_element_at("attempts", F.lit(-1))
    apps = spark_apps.select(first.alias("first"), last.alias("last")).filter(
        (F.col("first.start_time") >= _epoch_ms(t - F.expr(LOOKBACK))) & (F.col("first.start_time") <= _epoch_ms(t))
    )
    done = F.coalesce(F.col("last.completed"), F.lit(False))
    seconds = (F.col("last.end_time") - F.col("last.start_time")) / 1000.0
    bounded = F.when(done & (seconds >= 1) & (seconds <= 7200), seconds)
    return apps.agg(
        F.count(F.lit(1)).alias("total_apps"),
        F.count_if(done).alias("_ok"),
        F.avg(bounded).alias("_mean"),
    ).select(
        "total_apps",
        _ratio(F.col("_ok"), F.col("total_apps"), 2).alias("proexecjob_success"),
        F.coalesce(round_places("_mean", 2), F.lit(0.0)).alias("proexec_job_time"),
    )


def query_job_kpis(query_jobs: DataFrame, as_of, limit: int = 500) -> DataFrame:
    """Completed share, failures and mean seconds of recent jobs among the first listed."""
    t = _ts(as_of)
    first = query_jobs.orderBy("list_position", "job_id").limit(limit)
    recent = first.filter((F.col("start_time") >= _epoch_ms(t - F.expr(LOOKBACK))) & (F.col("start_time") <= _epoch_ms(t)))
    return query_stats(recent)


def query_stats(jobs: DataFrame, *by: str) -> DataFrame:
    """Completed share, failures and mean seconds of query jobs, per group."""
    state = F.upper(F.col("job_state"))
    done = state == "COMPLETED"
    seconds = (F.col("end_time") - F.col("start_time")) / 1000.0
    bounded = F.when(done & (seconds >= 0.1) & (seconds <= 600), seconds)
    return jobs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(done).alias("_ok"),
        F.count_if(state.isin("FAILED", "CANCELLED")).alias("failed_jobs"),
        F.avg(bounded).alias("_mean"),
    ).select(
        *by,
        "total_jobs",
        _ratio(F.col("_ok"), F.col("total_jobs"), 2).alias("query_success"),
        "failed_jobs",
        F.coalesce(round_places("_mean", 3), F.lit(0.0)).alias("query_time"),
    )


# ---------------------------------------------------------------- storage


def storage_tier(bucket: Column) -> Column:
    """``bronze`` or ``warehouse`` tier of a bucket name, NULL for other buckets."""
    name = F.lower(bucket)
    return F.when(name.contains("bronze") | name.contains("raw") | name.contains("landing"), "bronze").when(
        name.contains("warehouse") | name.contains("processed") | name.contains("curated"), "warehouse"
    )


def storage_usage(bucket_objects: DataFrame) -> DataFrame:
    """Exact stored GiB per tier over the whole listing."""
    tier = storage_tier(F.col("bucket"))
    return bucket_objects.agg(
        F.sum(F.when(tier == "bronze", F.col("size"))).alias("_b"),
        F.sum(F.when(tier == "warehouse", F.col("size"))).alias("_w"),
    ).select(
        F.coalesce(round_places(F.col("_b") / GIB, 6), F.lit(0.0)).alias("bronze_storage_used"),
        F.coalesce(round_places(F.col("_w") / GIB, 6), F.lit(0.0)).alias("warehouse_storage_used"),
    )


def storage_usage_sampled(bucket_objects: DataFrame, listed: int = 50, sampled: int = 10) -> DataFrame:
    """Per tier: mean size of the first keys of its last bucket times the keys listed.

    The per-bucket key limit is a ``row_number`` filter, which Spark applies
    partially before the shuffle (window group limit).
    """
    tiered = bucket_objects.withColumn("tier", storage_tier(F.col("bucket"))).filter(F.col("tier").isNotNull())
    last_bucket = tiered.groupBy("tier").agg(F.max("bucket").alias("bucket"))
    objs = tiered.join(last_bucket, ["tier", "bucket"], "left_semi")
    n = Window.partitionBy("tier", "bucket").orderBy("object_key", "size")
    first = objs.withColumn("_n", F.row_number().over(n)).filter(F.col("_n") <= listed)
    est = first.groupBy("tier").agg(
        F.avg(F.when(F.col("_n") <= sampled, F.col("size"))).alias("_mean"), F.count(F.lit(1)).alias("_listed")
    )
    value = round_places(F.col("_mean") * F.col("_listed") / GIB, 6)
    return est.agg(
        F.max(F.when(F.col("tier") == "bronze", value)).alias("b"),
        F.max(F.when(F.col("tier") == "warehouse", value)).alias("w"),
    ).select(
        F.coalesce("b", F.lit(0.0)).alias("bronze_storage_used"),
        F.coalesce("w", F.lit(0.0)).alias("warehouse_storage_used"),
    )


def modelled_throughput(storage: DataFrame, service_logs: DataFrame, as_of) -> DataFrame:
    """Modelled storage and cluster speeds (formulas, not measurements)."""
    t = _ts(as_of)
    latest = (
        service_logs.filter((F.col("source") == "cluster_status") & (F.col("captured_at") <= t))
        .orderBy(F.col("captured_at").desc(), F.col("line_no").desc(), F.col("line_id").desc())
        .limit(1)
        .select(cluster_size(F.col("line")).alias("j")).select("j.*")
    )
    g = storage.select((F.col("bronze_storage_used") + F.col("warehouse_storage_used")).alias("g"))
    facts = g.select("g", F.lit(None).cast("int").alias("cores"), F.lit(None).cast("int").alias("alive")).unionByName(
        latest.select(F.lit(None).cast("double").alias("g"), "cores", "alive")
    )
    one = facts.agg(F.max("g").alias("g"), F.max("cores").alias("cores"), F.max("alive").alias("alive"))
    return one.select(*modelled_speeds(t))


def cluster_size(line: Column) -> Column:
    """Cores and live workers that a cluster status line names, 0 where it does not parse."""
    j = F.from_json(line, "cores int, workers array<struct<state:string>>")
    alive = F.size(F.filter(j["workers"], lambda w: w["state"] == "ALIVE"))
    return F.struct(F.coalesce(j["cores"], F.lit(0)).alias("cores"), F.coalesce(alive, F.lit(0)).alias("alive"))


def modelled_speeds(t: Column) -> list[Column]:
    """Speeds at time ``t`` from the stored gigabytes ``g``, ``cores`` and ``alive`` workers."""
    hour = F.hour(t)
    factor = F.when((hour >= 8) & (hour <= 18), 1.5).when((hour >= 19) & (hour <= 23), 1.0).otherwise(0.3)
    g = F.coalesce(F.col("g"), F.lit(0.0))
    cores = F.coalesce(F.col("cores"), F.lit(0))
    alive = F.greatest(F.coalesce(F.col("alive"), F.lit(0)), F.lit(0))
    both = (cores > 0) & (alive > 0)
    return [
        F.when(g > 0, round_places(F.least(150.0 * g, F.lit(2000.0)) * factor, 2)).otherwise(0.0).alias("minio_read_speed"),
        F.when(g > 0, round_places(F.least(75.0 * g, F.lit(1000.0)) * factor, 2)).otherwise(0.0).alias("minio_write_speed"),
        F.when(both, round_places((cores * alive * 50).cast("double"), 2)).otherwise(0.0).alias("spark_read_speed"),
        F.when(both, round_places((cores * alive * 25).cast("double"), 2)).otherwise(0.0).alias("spark_write_speed"),
    ]


# ---------------------------------------------------------------- long format


def metric_unit(component: Column, name: Column) -> Column:
    """Unit of a metric, by the first rule its name matches."""
    return (
        F.when(name.contains("cpu") & name.contains("usage"), "%")
        .when(name.contains("memory") & name.contains("usage"), "GB")
        .when(name.contains("speed"), "MB/s")
        .when(name.contains("time"), F.when((component == "airflow") & (name == "proexec_time"), "min").otherwise("s"))
        .when(name.contains("success") | name.contains("rate"), "%")
        .when(name.contains("storage"), "GB")
        .otherwise("")
    )


def metric_number(value: Column) -> Column:
    """Numeric value of a metric written as text, with its unit suffixes removed."""
    text = value.cast("string")
    for suffix in ["%", "GB", "MB/s", "s"]:
        text = F.replace(text, F.lit(suffix), F.lit(""))
    return F.trim(text).try_cast("decimal(15,6)")


def metrics_to_long(wide: DataFrame, experiment_id: str, as_of) -> DataFrame:
    """``(component, metric_name, value)`` rows to metrics-table rows."""
    ts = F.timestamp_millis(F.unix_millis(_ts(as_of)))
    return wide.select(
        F.lit(experiment_id).alias("experiment_id"),
        F.lower("component").alias("component"),
        ts.alias("collection_timestamp"),
        "metric_name",
        metric_number(F.col("value")).alias("metric_value"),
        metric_unit(F.lower("component"), F.col("metric_name")).alias("unit"),
        ts.alias("created_at"),
    ).filter(F.col("metric_value").isNotNull())


def _long(df: DataFrame, component: str, names: dict[str, str]) -> DataFrame:
    """Rows ``(component, metric_name, value)`` from named columns of a one-row KPI table."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(component).alias("component"), F.lit(name).alias("metric_name"), F.col(col).cast("double").alias("value"))
                    for name, col in names.items()
                ]
            )
        )
    )


def component_values(
    containers: DataFrame, access: DataFrame, runs: DataFrame, storage: DataFrame, speeds: DataFrame,
    apps: DataFrame, queries: DataFrame,
) -> DataFrame:
    """Every component's KPI values as ``(component, metric_name, value)`` rows."""
    usage = containers.select(
        F.inline(
            F.array(
                F.struct(F.col("component"), F.lit("cpu_usage").alias("metric_name"), F.col("cpu_usage").cast("double").alias("value")),
                F.struct(F.col("component"), F.lit("memory_usage").alias("metric_name"), F.col("memory_usage").cast("double").alias("value")),
            )
        )
    )
    parts = [
        usage,
        _long(access, "nginx", {"response_success": "response_success", "response_time": "response_time"}),
        _long(runs, "airflow", {"proexec_success": "proexec_success", "proexec_time": "proexec_time"}),
        _long(speeds, "minio", {"read_speed": "minio_read_speed", "write_speed": "minio_write_speed"}),
        _long(storage, "minio", {"bronze_storage_used": "bronze_storage_used", "warehouse_storage_used": "warehouse_storage_used"}),
        _long(speeds, "spark", {"read_speed": "spark_read_speed", "write_speed": "spark_write_speed"}),
        _long(apps, "spark", {"proexecjob_success": "proexecjob_success", "proexec_job_time": "proexec_job_time"}),
        _long(queries, "dremio", {"query_success": "query_success", "query_time": "query_time"}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def system_health(values: DataFrame, activity: DataFrame) -> DataFrame:
    """Totals, mean success rate, active components and the first health rule that fires.

    ``values`` are the component KPI rows of ``component_values``; ``activity``
    has one row per component with a boolean ``active``.
    """
    totals = system_totals(values)
    active = activity.agg(F.count_if("active").cast("int").alias("active_components"))
    row = totals.select("*", F.lit(None).cast("int").alias("active_components")).unionByName(
        active.select(
            F.lit(None).cast("double").alias("cpu_total"), F.lit(None).cast("double").alias("memory_total"),
            F.lit(None).cast("double").alias("storage_total"), F.lit(None).cast("double").alias("avg_success_rate"),
            "active_components",
        )
    ).agg(*[F.max(c).alias(c) for c in ["cpu_total", "memory_total", "storage_total", "avg_success_rate", "active_components"]])
    out = row.select(
        F.coalesce("cpu_total", F.lit(0.0)).alias("cpu_total"),
        F.coalesce("memory_total", F.lit(0.0)).alias("memory_total"),
        F.coalesce("storage_total", F.lit(0.0)).alias("storage_total"),
        F.coalesce("avg_success_rate", F.lit(0.0)).alias("avg_success_rate"),
        F.coalesce("active_components", F.lit(0)).alias("active_components"),
    )
    return out.withColumn("health_status", health_status())


def system_totals(values: DataFrame, *by: str) -> DataFrame:
    """Total CPU, memory and storage and the mean of the four success rates, per group."""
    name = F.col("metric_name")
    rates = ["response_success", "proexec_success", "proexecjob_success", "query_success"]
    return values.groupBy(*by).agg(
        F.sum(F.when(name == "cpu_usage", F.col("value"))).alias("cpu_total"),
        F.sum(F.when(name == "memory_usage", F.col("value"))).alias("memory_total"),
        F.sum(F.when(name.isin("bronze_storage_used", "warehouse_storage_used"), F.col("value"))).alias("storage_total"),
        (F.sum(F.when(name.isin(rates), F.col("value"))) / 4.0).alias("avg_success_rate"),
    )


def health_status() -> Column:
    """The first health rule that fires on the system totals."""
    return (
        F.when(F.col("cpu_total") > 80, STATUS_CPU)
        .when(F.col("memory_total") > 15, STATUS_MEMORY)
        .when(F.col("avg_success_rate") < 70, STATUS_PERFORMANCE)
        .when(F.col("active_components") < 4, STATUS_OFFLINE)
        .otherwise(STATUS_HEALTHY)
    )


def health_as_metrics(health: DataFrame, *by: str) -> DataFrame:
    """System totals as ``system_aggregate`` component values."""
    names = ["cpu_total", "memory_total", "storage_total", "avg_success_rate", "active_components"]
    return health.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit("system_aggregate").alias("component"), F.lit(n).alias("metric_name"), F.col(n).cast("double").alias("value"))
                    for n in names
                ]
            )
        )
    )


# ---------------------------------------------------------------- rolling KPIs

TICK_SECONDS = 20 * 60
WINDOW_TICKS = 7 * 24 * 3
DEFAULT_TICK_RANGE = ("2026-09-01 00:00:00", "2026-12-01 00:00:00")


def _tick_events(rows: DataFrame, source: str, start_us: Column, success: Column, duration_units: Column) -> DataFrame:
    """+1/-1 sweep events: a row counts for ticks t with start <= t <= start + 7 days."""
    tick_us = TICK_SECONDS * 1_000_000
    first = F.ceil(start_us / tick_us).cast("long")
    last = F.floor(start_us / tick_us).cast("long") + WINDOW_TICKS
    base = rows.select(
        first.alias("_first"), last.alias("_last"), success.cast("long").alias("_ok"),
        F.when(duration_units.isNotNull(), 1).otherwise(0).cast("long").alias("_dn"),
        F.coalesce(duration_units, F.lit(0)).cast("long").alias("_ds"),
    ).filter(F.col("_first").isNotNull())
    ev = base.select(
        F.inline(
            F.array(
                F.struct(F.col("_first").alias("tick_no"), F.lit(1).cast("long").alias("d_total"), F.col("_ok").alias("d_ok"),
                         F.col("_dn").alias("d_dn"), F.col("_ds").alias("d_ds")),
                F.struct((F.col("_last") + 1).alias("tick_no"), F.lit(-1).cast("long").alias("d_total"), (-F.col("_ok")).alias("d_ok"),
                         (-F.col("_dn")).alias("d_dn"), (-F.col("_ds")).alias("d_ds")),
            )
        )
    )
    return ev.groupBy("tick_no").agg(*[F.sum(c).alias(c) for c in ["d_total", "d_ok", "d_dn", "d_ds"]]).withColumn(
        "source", F.lit(source)
    )


def tick_grid(spark, start: str = DEFAULT_TICK_RANGE[0], end: str = DEFAULT_TICK_RANGE[1]) -> DataFrame:
    """Every multiple of 20 minutes since the epoch from ``start`` to ``end`` inclusive (UTC)."""
    import datetime as dt

    def micros(text):
        t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
        return int(t.timestamp()) * 1_000_000

    step = TICK_SECONDS * 1_000_000
    lo = -(-micros(start) // step)
    hi = micros(end) // step
    return spark.range(lo, hi + 1).select(F.timestamp_micros(F.col("id") * step).alias("tick"))


def first_tick_number(start: str = DEFAULT_TICK_RANGE[0]) -> int:
    """Tick number (multiples of 20 minutes since the epoch) of the first tick at or after ``start``."""
    import datetime as dt

    t = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    return -(-int(t.timestamp()) // TICK_SECONDS)


def rolling_kpis(workflow_runs: DataFrame, spark_apps: DataFrame, query_jobs: DataFrame, ticks: DataFrame, first_tick_no: int) -> DataFrame:
    """Success rate and bounded mean duration per source at every tick over its trailing 7 days.

    Each row becomes two sweep events (enter at its first tick, leave after
    its last), summed per tick, and a running sum over the tick grid gives
    every tick's totals: work grows with rows plus ticks, never rows x ticks.
    Durations are summed as exact integers (microseconds or milliseconds).
    ``ticks`` is a DataFrame of ``tick`` timestamps on the 20-minute grid whose
    first tick number (tick / 20 minutes) is ``first_tick_no``.
    """
    run_us = F.unix_micros("end_date") - F.unix_micros("start_date")
    ok_run = F.col("state") == "success"
    airflow = _tick_events(
        workflow_runs.filter(F.col("start_date").isNotNull()), "airflow", F.unix_micros("start_date"), ok_run,
        F.when(ok_run & (run_us > 0) & (run_us < 1440 * 60_000_000), run_us),
    )
    first = F.try_element_at("attempts", F.lit(1))
    last = F.try_element_at("attempts", F.lit(-1))
    apps = spark_apps.select(first.alias("f"), last.alias("l")).filter(F.col("f.start_time").isNotNull())
    done = F.coalesce(F.col("l.completed"), F.lit(False))
    app_ms = F.col("l.end_time") - F.col("l.start_time")
    spark = _tick_events(
        apps, "spark", F.col("f.start_time") * 1000, done,
        F.when(done & (app_ms >= 1000) & (app_ms <= 7_200_000), app_ms),
    )
    state = F.upper(F.col("job_state"))
    job_ms = F.col("end_time") - F.col("start_time")
    dremio = _tick_events(
        query_jobs, "dremio", F.col("start_time") * 1000, state == "COMPLETED",
        F.when((state == "COMPLETED") & (job_ms >= 100) & (job_ms <= 600_000), job_ms),
    )
    events = airflow.unionByName(spark).unionByName(dremio)
    tick_us = TICK_SECONDS * 1_000_000
    grid = ticks.select(
        "tick",
        (F.unix_micros("tick") / tick_us).cast("long").alias("tick_no"),
        F.explode(F.array(F.lit("airflow"), F.lit("spark"), F.lit("dremio"))).alias("source"),
    )
    # Events before the first tick still count for it: fold them into the first tick.
    folded = events.withColumn("tick_no", F.greatest(F.col("tick_no"), F.lit(first_tick_no))).groupBy(
        "source", "tick_no"
    ).agg(*[F.sum(c).alias(c) for c in ["d_total", "d_ok", "d_dn", "d_ds"]])
    joined = grid.join(folded, ["source", "tick_no"], "left")
    run = Window.partitionBy("source").orderBy("tick_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = joined.select(
        "tick", "source",
        *[F.coalesce(F.sum(c).over(run), F.lit(0)).alias(c[2:]) for c in ["d_total", "d_ok", "d_dn", "d_ds"]],
    )
    scale = F.when(F.col("source") == "airflow", 60_000_000.0).otherwise(1000.0)
    places_mean = F.when(F.col("source") == "dremio", round_places(F.col("ds") / F.col("dn") / scale, 3)).otherwise(
        round_places(F.col("ds") / F.col("dn") / scale, 2)
    )
    return sums.select(
        "tick",
        "source",
        F.col("total").cast("long").alias("total"),
        F.when(F.col("total") > 0, round_places(100.0 * F.col("ok") / F.col("total"), 2)).otherwise(0.0).alias("success_rate"),
        F.when(F.col("dn") > 0, places_mean).otherwise(0.0).alias("mean_duration"),
    )
