"""Small daily summaries of jam sightings that can be merged over any dates.

A summary holds the number of sightings, a sketch of the different jams and one of
their speeds.  Merged sketches are as exact as sketches of all the rows, so a report
over weeks or months reads one row per city and day instead of the sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import parse_scrape_time
from roadlens.operators.validation import valid_jams

#: Standard errors: 0.8 per cent of the number of jams, 0.3 per cent of the rank of a speed.
JAM_BITS, SPEED_ITEMS = 14, 1000


def daily_summaries(flat_jams: DataFrame) -> DataFrame:
    """(city, date, sightings, jams, speeds): one mergeable summary per lowercased city and scrape date."""
    seen = valid_jams(flat_jams).withColumn("date", F.to_date(parse_scrape_time("scraped_at"))).where("date is not null")
    return seen.groupBy(F.lower("city").alias("city"), "date").agg(
        F.count("*").alias("sightings"), F.hll_sketch_agg("uuid", JAM_BITS).alias("jams"),
        F.kll_sketch_agg_double("speed", SPEED_ITEMS).alias("speeds"))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """What the summaries of each key say together."""
    both = summaries.groupBy(*keys).agg(
        F.sum("sightings").alias("sightings"), F.hll_union_agg("jams").alias("jams"), F.kll_merge_agg_double("speeds").alias("speeds"))
    return both.select(*keys, "sightings", F.hll_sketch_estimate("jams").cast("double").alias("jams_est"),
                       F.kll_sketch_get_quantile_double("speeds", F.lit(0.5)).alias("speed_median"),
                       F.kll_sketch_get_quantile_double("speeds", F.lit(0.95)).alias("speed_p95"))


def trailing(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each city and date with sightings, the ``days`` dates that end with it."""
    ends = summaries.select("city", "date")
    spread = summaries.withColumn("date", F.explode(F.sequence("date", F.date_add("date", days - 1))))
    return merged(spread.join(ends, ["city", "date"], "left_semi"), "city", "date")
