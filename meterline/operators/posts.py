"""Parse requests to the alert endpoint, whose bodies may be any JSON value or not JSON at all."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import json_values
from meterline.operators.frames import evaluate_once
from meterline.operators.uploads import parse_bodies


def filter_json_posts(posts: DataFrame) -> DataFrame:
    """Return the posts whose body is valid JSON, unchanged and with status `received`."""
    json_posts = posts.where(F.try_parse_json("payload").isNotNull())
    return json_posts.select(
        "post_id", "received_at", "payload", F.lit("received").alias("status")
    )


def get_posts_with_device_id(posts: DataFrame) -> DataFrame:
    """Return `post_id`, `device_id` and `received_at` for JSON objects with a string device ID."""
    device_id = json_values.as_string(F.col("body.device_id"))
    parsed = evaluate_once(parse_bodies(posts, ["device_id"]), device_id=device_id)
    return parsed.dropna(subset=["device_id"]).select(
        "post_id", "device_id", "received_at"
    )
