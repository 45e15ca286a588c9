"""Credit by the plain rule, over every pair of a touch and a later order of the same visitor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.labels import safe_int
from clickcredit.functions.targets import in_deals
from clickcredit.operators.credit import PAIR_COLUMNS, PAIR_ORDER_COLUMNS


def match_all_pairs(touches: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select(
        F.col("visitor_id").alias("o_visitor_id"), F.col("site").alias("o_site"), *PAIR_ORDER_COLUMNS, "deals", "id_l1", "id_l2", "id_l3"
    )
    earlier = (
        (F.col("visitor_id") == F.col("o_visitor_id")) & (F.col("site") == F.col("o_site")) & (F.col("touch_time") <= F.col("track_time"))
    )
    num, kind = safe_int(F.col("target_id")), F.col("target_type")
    fits = (kind == "DEAL") & in_deals(num, F.col("deals"))
    for level in ("L1", "L2", "L3"):
        fits = fits | ((kind == level) & (num == F.col(f"id_{level.lower()}")))
    return touches.join(o, earlier).where(fits).select(PAIR_COLUMNS).distinct()


def latest_by_rank(matches: DataFrame) -> DataFrame:
    rank = F.rank().over(Window.partitionBy("order_id").orderBy(F.desc("touch_time")))
    return matches.withColumn("_rank", rank).where("_rank = 1").drop("_rank").distinct()
