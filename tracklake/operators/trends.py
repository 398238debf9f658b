"""What changes in the platform's logs and metrics: kinds of log lines, and the hours at which a KPI's level shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators import metrics

VARIABLE = "<*>"

# ---------------------------------------------------------------- log line templates


def merge_wordings(wordings: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """The template of each of some distinct wordings with equally many words.

    Wordings are taken in sorted order, so the result depends on nothing else. Each joins the template with which it
    shares most words, if these are at least half of all places, and leaves only the shared words in it. Templates
    so never come to share more words with each other than before.
    """
    order = sorted(range(len(wordings)), key=wordings.__getitem__)
    known = {VARIABLE: 0}
    coded = np.array([[known.setdefault(w, len(known)) for w in wordings[k]] for k in order], dtype=np.int64)
    places = coded.shape[1]
    templates = np.empty_like(coded)
    joined, n = np.empty(len(order), dtype=np.int64), 0
    for k, words in enumerate(coded):
        same = (templates[:n] == words) & (words != 0)
        shared = same.sum(axis=1)
        best = int(shared.argmax()) if n else -1
        if best >= 0 and 2 * shared[best] >= places:
            templates[best] = np.where(same[best], words, 0)
        else:
            best, n = n, n + 1
            templates[best] = words
        joined[k] = best
    names = list(known)
    texts = [tuple(names[w] for w in row) for row in templates[:n].tolist()]
    out: list[tuple[str, ...]] = [()] * len(order)
    for k, at in enumerate(order):
        out[at] = texts[joined[k]]
    return out


def log_line_templates(service_logs: DataFrame) -> DataFrame:
    """Wordings of each source's log lines with the number of lines and the smallest line_id of each.

    Words with a digit are variable. Lines are first counted by their other words, which shrinks them to a few distinct
    wordings; those of one source and length then meet in one task to be merged. Blank lines are left out.
    """
    words = F.array_remove(F.split("line", r"(?U)\s+"), "")
    masked = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), VARIABLE).otherwise(w))
    counted = (
        service_logs.select("source", "line_id", masked.alias("words")).filter(F.size("words") > 0)
        .groupBy("source", "words").agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
        .withColumn("places", F.size("words"))
    )

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows["template"] = [" ".join(t) for t in merge_wordings([tuple(w) for w in rows["words"]])]
        return rows.groupby(["source", "template"], as_index=False, dropna=False).agg(lines=("lines", "sum"), first_line_id=("first_line_id", "min"))

    return counted.groupBy("source", "places").applyInPandas(merge, "source string, template string, lines long, first_line_id long")


# ---------------------------------------------------------------- change points

LEAST_HOURS = 24
CUT_PENALTY = 3.0


def hourly_series(service_logs: DataFrame, workflow_runs: DataFrame, spark_apps: DataFrame, query_jobs: DataFrame) -> DataFrame:
    """(series, hour, value): hourly means of response time, CPU use and the success rates of requests, workflows, applications and queries."""
    def share(ok: Column) -> Column:
        return F.when(F.coalesce(ok, F.lit(False)), 100.0).otherwise(0.0)

    access = metrics.parse_access_log(service_logs).filter("not is_blank")
    time = F.col("response_time")
    cpu = metrics.cpu_percent(metrics.container_stats(F.col("line")))
    first, last = (F.try_element_at("attempts", F.lit(k)) for k in (1, -1))
    parts = {
        "response_time": access.filter((time > 0) & (time < 60)).select(F.col("captured_at").alias("at"), time.alias("value")),
        "response_success": access.select("captured_at", share((F.col("status") >= 200) & (F.col("status") < 400))),
        "cpu_usage": service_logs.filter("source = 'container_stats'").select("captured_at", cpu),
        "airflow": workflow_runs.select("start_date", share(F.col("state") == "success")),
        "spark": spark_apps.select(F.timestamp_millis(first["start_time"]), share(last["completed"])),
        "dremio": query_jobs.select(F.timestamp_millis("start_time"), share(F.upper("job_state") == "COMPLETED")),
    }
    out = None
    for name, rows in parts.items():
        rows = rows.toDF("at", "value").filter("at is not null and value is not null").withColumn("series", F.lit(name))
        out = rows if out is None else out.unionByName(rows)
    return out.groupBy("series", F.date_trunc("hour", "at").alias("hour")).agg(F.avg("value").alias("value"))


def best_cuts(values: np.ndarray, least: int = LEAST_HOURS, penalty: float = CUT_PENALTY) -> list[int]:
    """Where to cut a series so that squared deviations from the segments' means, plus a penalty per cut, are smallest.

    Dynamic programming over the last cut. A start that is already worse than cutting once more is dropped for good; it only takes effect
    ``least`` values later, when that cut is allowed. Of equal sums the fewest cuts count, then the earliest.
    """
    n = len(values)
    if n < 2 * least:
        return []
    values = values - values.mean()
    total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    price = penalty * square[-1] / n * np.log(n)
    slack = 1e-9 * max(square[-1], 1e-300)
    cost = np.full(n + 1, np.inf)
    cost[0], paths = -price, {0: ()}
    starts, dropped = np.array([0]), {}
    for end in range(least, n + 1):
        if end - least >= least:
            starts = np.append(starts, end - least)
        starts = np.setdiff1d(starts, dropped.pop(end, []))
        spread = square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        sums = cost[starts] + np.maximum(spread, 0) + price
        cost[end] = sums.min()
        near = starts[sums <= cost[end] + slack].tolist()
        paths[end] = min((paths[s] + ((s,) if s else ()) for s in near), key=lambda p: (len(p), p))
        dropped[end + least] = starts[sums - price > cost[end] + slack]
    return list(paths[n])


def kpi_change_points(series: DataFrame) -> DataFrame:
    """(series, changed_at, before, after) of every hour at which the level of ``series(series, hour, value)`` shifted.

    A series has one row per hour, so that it fits in one task.
    """

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour", ignore_index=True)
        values = rows["value"].to_numpy(dtype=float)
        cuts = best_cuts(values)
        bounds = [0, *cuts, len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame({"series": rows["series"].iloc[0], "changed_at": rows["hour"].iloc[cuts].to_numpy(), "before": means[:-1], "after": means[1:]})

    return series.groupBy("series").applyInPandas(find, "series string, changed_at timestamp, before double, after double")
