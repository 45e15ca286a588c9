"""Approximate counts stay within 5 % in every group, and quantiles within their sketch's error. Rows are made up."""

from pyspark.sql import functions as F

from clickcredit.operators import audits, report


def many_sessions(spark, groups=800, sessions=10_000):
    rows = spark.range(groups * sessions, numPartitions=16)
    return rows.select(
        F.concat(F.lit("L"), F.col("id") % groups).alias("event_label"),
        F.lit("iOS").alias("platform"),
        F.lit("MLA").alias("site"),
        F.lit("2026-03-10").cast("date").alias("session_date"),
        F.concat(F.lit("s"), "id").alias("session_id"),
    )


def test_every_group_is_within_tolerance(spark):
    counts = report.approx_session_counts(many_sessions(spark))
    assert counts.count() == 800
    assert counts.where("abs(total_sessions - 10000) > 500").count() == 0


def test_groups_with_few_sessions_are_listed_instead_of_estimated(spark):
    """A sketch of full size for every small group would fill a task's memory."""
    counts = report.approx_session_counts(many_sessions(spark, 500, 1000))
    assert counts.where("abs(total_sessions - 1000) > 1").count() == 0


def test_top_labels_are_those_with_most_sessions(spark):
    touches = many_sessions(spark, 40, 2000)
    number = F.substring("event_label", 2, 9).cast("int")
    touches = touches.where(F.xxhash64("session_id") % 100 < 100 * number / 40)  # more sessions for higher numbers
    exact = {r.event_label: r.n for r in touches.groupBy("event_label").agg(F.count("*").alias("n")).collect()}
    top = audits.approx_top_labels(touches).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    least = sorted(exact.values())[-10]
    for r in top:
        assert abs(r.sessions - exact[r.event_label]) <= max(2, 0.05 * exact[r.event_label])
        assert exact[r.event_label] >= 0.9 * least


def test_quantiles_of_hours(spark):
    hours = [((k * 37) % 1000) // 5 for k in range(1000)]
    moments = spark.createDataFrame(list(enumerate(hours)), "order_id long, hours int").withColumn(
        "touch_time", F.expr("timestamp_ntz'2026-03-01 00:00:00'")
    )
    winners = moments.select("order_id", "touch_time", F.expr("touch_time + make_dt_interval(0, hours, 59)").alias("track_time"))
    orders = moments.select("order_id", F.lit("MLB").alias("site"))
    (r,) = audits.touch_to_order_hour_quantiles(winners, orders).collect()
    ranked = sorted(hours)
    assert (r.site, r.q50, r.q90, r.q99) == ("MLB", ranked[499], ranked[899], ranked[989])
