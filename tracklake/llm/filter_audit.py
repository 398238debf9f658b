"""How text filters interact: what each removes, repeats or alone finds, in every order of applying them.

A document is known by the set of filters it fails. Filters applied so far form a state of
the subset lattice, and applying one more is an edge to the next state. Counting the orders that reach an edge and those that
leave it weighs what the edge removes, which gives the filter's Shapley value; the steps of
each single order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.session import prepare
from tracklake.sources.warehouse import snapshot

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
#: Short text, repeated words, many capitals, symbols of markup or code, and copies of another document.
FILTERS = "ABCDE"


def failed_filters(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) of every row of ``docs``: its language and the filters that it fails, the first one as bit 0.

    Null texts count as empty, a null language as ''. A copy is a text that also stands under a smaller doc_id; rows without
    doc_id are never copies. Words are separated by ASCII white space and compared by case.
    """
    prepare(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    looked = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"), words.alias("words")
    ).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"), F.length("text").alias("chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).alias("capitals"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"),
    )
    checks = [
        F.col("n") < LEAST_WORDS,
        F.col("distinct") * 100 < F.col("n") * LEAST_DISTINCT_PERCENT,
        F.col("capitals") * 100 > F.col("chars") * MOST_CAPITALS_PERCENT,
        F.col("symbols"),
    ]
    bits = sum((F.when(check, 1 << k).otherwise(0) for k, check in enumerate(checks)), F.lit(0))
    rows = snapshot(spark, looked.select("doc_id", "part", "digest", bits.alias("fails")), "filter-checks")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 1 << len(checks)).otherwise(0)).alias("fails")
    )


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """(filters before, filter, orders through it) of every edge, all as bits: orders reaching it times orders leaving it."""
    reach, leave = [0] * (1 << n), [0] * (1 << n)
    reach[0] = leave[-1] = 1
    for state in range(1 << n):
        for k in range(n):
            if state >> k & 1:
                reach[state] += reach[state ^ 1 << k]
    for state in reversed(range(1 << n)):
        for k in range(n):
            if not state >> k & 1:
                leave[state] += leave[state | 1 << k]
    assert reach[-1] == leave[0] == factorial(n)
    return [(s, 1 << k, reach[s] * leave[s | 1 << k]) for s in range(1 << n) for k in range(n) if not s >> k & 1]


def interactions(spark: SparkSession, failed: DataFrame, names: str = FILTERS) -> DataFrame:
    """What every step of every order of the filters ``names`` does in each part.

    ``failed`` has part, ``fails`` (a bit per filter, the first as bit 0), ``good`` and ``toxic`` (0 or 1) per document.
    Returns part, filter_order, step, and how many documents are ``kept`` after it, ``removed`` in it, ``redundant``
    (failing its filter, but removed before), failing no other filter (``unique_fails``), good or toxic among
    the removed, and ``shapley``: the filter's removals summed over all orders. There is a row for each
    part, order and step, also where nothing is removed; no documents give no rows.
    """
    counts = failed.groupBy("part", "fails").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    edges = F.array(*(F.struct(F.lit(s).alias("before"), F.lit(f).alias("filter"), F.lit(w).alias("orders")) for s, f, w in lattice_edges(len(names))))
    hit = F.col("fails").bitwiseAND(F.col("filter")) != 0
    gone = F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(column: str, when) -> F.Column:
        return F.sum(F.when(when, F.col(column)).otherwise(0)).cast("long")

    steps = (
        counts.select("*", F.inline(edges)).groupBy("part", "before", "filter", "orders").agg(
            total("n", ~hit & ~gone).alias("kept"), total("n", hit & ~gone).alias("removed"), total("n", hit & gone).alias("redundant"),
            total("n", F.col("fails") == F.col("filter")).alias("unique_fails"),
            total("good", hit & ~gone).alias("good_lost"), total("toxic", hit & ~gone).alias("toxic_lost"),
        ).withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    )
    bit = {name: 1 << k for k, name in enumerate(names)}
    walks = [
        ("".join(order), k + 1, sum(bit[name] for name in order[:k]), bit[order[k]])
        for order in permutations(names) for k in range(len(names))
    ]
    orders = spark.createDataFrame(walks, "filter_order string, step int, before int, filter int")
    return steps.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the five filters over ``docs``, a part per language, with ``labels(doc_id, quality, toxic)``.

    Documents without a label count as neither good nor toxic; a repeated label counts once, as 1 if any says so.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    failed = failed_filters(spark, docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    return interactions(spark, failed)
