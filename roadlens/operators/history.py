"""What was known at the end of each day: states of incidents, their changes, and reports.

An incident has a state from the date of one version to that of the next better
one.  A clean table of some date is never rebuilt: each state stands for a span of
days, the spans that win their map cell are found for all days at once, and reports
add up what enters and leaves on each day.  So the work grows with the versions of
incidents, not with rows times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import parse_scrape_time
from roadlens.operators.cleaning import ALERTS, JAMS, CleaningSpec, normalize
from roadlens.operators.dedup import latest_per_key, newest_as_max, newest_first
from roadlens.operators.validation import valid_alerts, valid_jams
from roadlens.schemas import ALERT_RAW_COLUMNS

#: Columns that tell the rows of each report apart.
REPORT_KEYS = {
    "city_type": ("city", "type"), "hour_block": ("hour_block",), "city": ("city",), "accidents": ("city",), "street": ("street",),
    "jams": ("city",),
}
_KEY_TYPES = {"city": "string", "type": "string", "street": "string", "hour_block": "int"}


def with_scrape_date(flat: DataFrame) -> DataFrame:
    """Rows with a well-formed scrape time, and its date."""
    return flat.withColumn("scrape_date", F.to_date(parse_scrape_time("scraped_at"))).where("scrape_date is not null")


def daily_states(valid: DataFrame, spec: CleaningSpec) -> DataFrame:
    """The versions that were, at the end of their ``scrape_date``, the newest of their uuid."""
    best = latest_per_key(valid, ["uuid", "scrape_date"], newest_first(*spec.version_ties))
    numbers = [c for c in spec.version_ties if c not in spec.lowercase]
    age = newest_as_max(numbers, spec.lowercase, spec.version_ties)
    so_far = Window.partitionBy("uuid").orderBy("scrape_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return best.withColumn("_age", age).withColumn("_newest", F.max("_age").over(so_far)).where("_age = _newest").drop("_age", "_newest")


def incident_changes(valid: DataFrame) -> DataFrame:
    """Each date on which an alert appeared or its state changed in more than the scrape time.

    ``valid`` are valid alerts with their ``scrape_date``.
    """
    values = [c for c in ALERT_RAW_COLUMNS if c not in ("uuid", "scraped_at")]
    state = F.struct(*values)
    before = F.lag(state).over(Window.partitionBy("uuid").orderBy("scrape_date"))
    change = F.when(before.isNull(), "new").when(before != state, "updated")
    return daily_states(valid, ALERTS).withColumn("change", change).where("change is not null").select(
        "uuid", F.col("scrape_date").alias("change_date"), "change", *values)


def _covering(start: Column, end: Column, levels: int) -> Column:
    """The fewest blocks (level, block) of 2^level days each that make up the days from ``start`` to before ``end``."""
    blocks = []
    for level in range(levels + 1):
        first, last = -F.shiftright(-start, level), F.shiftright(end, level)
        for block, alone in ((first, first % 2 == 1), (last - 1, last % 2 == 1)):
            blocks.append(F.when((first < last) & alone, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*blocks))


def _winners(states: DataFrame, cell: tuple[str, ...], n_days: int) -> DataFrame:
    """The spans of days, ``start`` to before ``end``, in which a state is the newest of its cell.

    Each state is entered in the blocks of days that make up its span, and each block
    keeps the newest.  A cell's winner can change only when a state comes or goes; on
    such a day it is the newest of the blocks that hold the day.
    """
    levels = n_days.bit_length()
    open_end = F.when(F.col("end") < n_days, F.col("end")).otherwise(2 ** levels)
    entered = states.withColumn("_in", F.explode(_covering(F.col("start"), open_end, levels))).drop("start", "end").select("*", "_in.*").drop("_in")
    newest = latest_per_key(entered, [*cell, "level", "block"], newest_first("uuid"))
    days = states.select(*cell, F.explode(F.array("start", "end")).alias("start")).where(F.col("start") < n_days).distinct()
    holding = F.array(*(F.struct(F.lit(k).alias("level"), F.shiftright("start", k).alias("block")) for k in range(levels + 1)))
    found = days.withColumn("_in", F.explode(holding)).select(*cell, "start", "_in.*").join(newest, [*cell, "level", "block"], "left")
    end = F.lead("start", 1, n_days).over(Window.partitionBy(*cell).orderBy("start"))
    # a day after which the cell is empty ends the span before it
    return latest_per_key(found, [*cell, "start"], newest_first("uuid")).withColumn("end", end).where("uuid is not null")


def _entries(winners: DataFrame, reports: dict[str, Column], length: Column) -> DataFrame:
    """What each winner adds to the rows of ``reports`` when it comes and takes from them when it goes."""
    def row(name: str) -> Column:
        return F.struct(F.lit(name).alias("report"), *(
            (F.col(c) if c in REPORT_KEYS[name] else F.lit(None)).cast(t).alias(c) for c, t in _KEY_TYPES.items()))

    rows = F.array_compact(F.array(*(F.when(condition, row(name)) for name, condition in reports.items())))
    steps = F.array(*(F.struct(F.col(day).alias("start"), F.lit(sign).cast("bigint").alias("sign")) for day, sign in (("start", 1), ("end", -1))))
    return winners.select(F.explode(rows).alias("row"), length.cast("bigint").alias("length"), steps.alias("steps")).select(
        "row.*", "length", F.explode("steps").alias("step")).select(
        "report", *_KEY_TYPES, "step.start", F.col("step.sign").alias("n"), (F.col("length") * F.col("step.sign")).alias("total_length"))


def scrape_days(flat_alerts: DataFrame, flat_jams: DataFrame) -> DataFrame:
    """The dates on which anything was scraped, numbered by ``day`` from 0."""
    dates = with_scrape_date(flat_alerts).select("scrape_date").union(with_scrape_date(flat_jams).select("scrape_date")).distinct()
    return dates.withColumn("day", F.row_number().over(Window.orderBy("scrape_date")) - 1)  # one row a calendar date


def report_history(flat_alerts: DataFrame, flat_jams: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of the six reports at the end of each date of ``days``, as ``scrape_days`` numbers them."""
    n_days = days.count()

    def winners(valid: DataFrame, spec: CleaningSpec) -> DataFrame:
        states = normalize(daily_states(with_scrape_date(valid), spec), spec).withColumn("scrape_date", F.to_date("scraped_ts"))
        end = F.lead("day", 1, n_days).over(Window.partitionBy("uuid").orderBy("day"))
        spans = states.join(days, "scrape_date").withColumn("end", end).withColumnRenamed("day", "start").drop("scrape_date")
        return _winners(spans, spec.merge_key, n_days)

    always = F.lit(True)
    alerts = {"city_type": always, "hour_block": always, "city": always, "accidents": F.col("type") == "accident", "street": always}
    entries = _entries(winners(valid_alerts(flat_alerts), ALERTS), alerts, F.lit(None)).union(
        _entries(winners(valid_jams(flat_jams), JAMS), {"jams": always}, F.col("length")))
    key = ["report", *_KEY_TYPES]
    daily = entries.groupBy(*key, "start").agg(F.sum("n").alias("n"), F.sum("total_length").alias("total_length"))
    in_order = Window.partitionBy(*key).orderBy("start")
    shown = daily.select(*key, "start", F.lead("start", 1, n_days).over(in_order).alias("end"),
                         *(F.sum(c).over(in_order).alias(c) for c in ("n", "total_length"))).where(f"n > 0 and start < {n_days}")
    return shown.withColumn("day", F.explode(F.sequence("start", F.col("end") - 1))).join(days, "day").select(
        F.col("scrape_date").alias("as_of"), *key, "n", "total_length")
