"""Find missing weather documents and schedule the requests to backfill them.

The windows, collected list and broadcast in this module hold one row per day of the requested date
range, so their size does not depend on the number of cities or documents.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from dockcast.operators.documents import VALID


def build_expected_days(
    sites: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per site and `local_date` from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"The date range {start_date} to {end_date} ends before it starts."
        )
    return sites.withColumn(
        "local_date", explode(sequence(lit(start_date), lit(end_date)))
    )


def find_missing_days(
    sites: DataFrame, checked_documents: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the expected (date, city) pairs whose document is `absent` or `invalid`.

    A stored error response counts as missing so that the request is retried.
    """
    existing = checked_documents.select(
        col("folder_date").alias("local_date"), "city", "verdict"
    )
    reason = when(col("verdict").isNull(), "absent").when(
        col("verdict") != VALID, "invalid"
    )
    return (
        build_expected_days(sites, start_date, end_date)
        .join(
            existing.where(col("local_date").between(start_date, end_date)),
            ["local_date", "city"],
            "left",
        )
        .select("local_date", "city", "latitude", "longitude", reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def _count_requests_per_day(missing: DataFrame) -> DataFrame:
    return missing.groupBy("local_date").agg(count("*").alias("request_count"))


def plan_within_budget(missing: DataFrame, budget: int) -> DataFrame:
    """Mark whole days as `selected`, oldest first, while the cumulative request count is within budget."""
    running_total = F.sum("request_count").over(Window.orderBy("local_date"))
    daily_requests = _count_requests_per_day(missing).withColumn(
        "running_requests", running_total
    )
    return daily_requests.withColumn("selected", col("running_requests") <= budget)


def get_selected_requests(missing: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the missing documents for the days selected in `plan`."""
    return missing.join(broadcast(plan.where("selected")), "local_date", "left_semi")


def schedule_runs(missing: DataFrame, budget: int) -> DataFrame:
    """Assign all missing days to consecutive runs, each with its own budget, without splitting a day.

    Each run boundary depends on the previous one, so this needs a fold rather than a running sum.
    """

    def add_day(acc: Column, day: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        total = previous["run_requests"] + day["request_count"]
        within_budget = total <= budget
        run_no = when(within_budget, previous["run_no"]).otherwise(
            coalesce(previous["run_no"] + 1, lit(1))
        )
        run_requests = when(within_budget, total).otherwise(day["request_count"])
        return array_append(
            acc, day.withField("run_no", run_no).withField("run_requests", run_requests)
        )

    empty_schedule = array().cast(
        "array<struct<local_date:date,request_count:bigint,run_no:int,run_requests:bigint>>"
    )
    sorted_days = sort_array(collect_list(struct("local_date", "request_count")))
    collected_days = _count_requests_per_day(missing).agg(sorted_days.alias("days"))
    return collected_days.select(inline(aggregate("days", empty_schedule, add_day)))
