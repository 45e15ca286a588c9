"""Column expressions of the job, built only from native Spark functions."""

from clickcredit.functions.codes import item_key, normalize_code, session_key, transaction_key
from clickcredit.functions.devices import classify_platform, custom_dimension, device_value
from clickcredit.functions.labels import label_target_id, label_target_type, safe_int
from clickcredit.functions.money import order_gmv, revenue_from_micros
from clickcredit.functions.targets import in_deals, order_targets
from clickcredit.functions.times import elapsed_hours, epoch_millis_to_local, hour_bucket, local_hit_time

__all__ = [
    "classify_platform",
    "custom_dimension",
    "device_value",
    "elapsed_hours",
    "epoch_millis_to_local",
    "hour_bucket",
    "in_deals",
    "item_key",
    "label_target_id",
    "label_target_type",
    "local_hit_time",
    "normalize_code",
    "order_gmv",
    "order_targets",
    "revenue_from_micros",
    "safe_int",
    "session_key",
    "transaction_key",
]
