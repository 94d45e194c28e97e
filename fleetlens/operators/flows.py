"""Growth accounting for day-over-day changes in active installs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import MAX_PERIOD_DAYS, PERIOD_DAYS
from fleetlens.operators.checkins import filter_valid_checkins
from fleetlens.operators.usage import filter_by_product
from fleetlens.policy import UsagePolicy


def install_flows(
    checkins: DataFrame,
    installs: DataFrame,
    policy: UsagePolicy,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count ``active`` (``retained`` + ``new_users`` + ``returned``) and ``lapsed`` users per date and period.

    A visit after a gap longer than the period starts an activity interval, and a visit before such a gap ends it.
    Only these two events are counted. Active users are their running net total, which avoids a row per user and date.
    """
    visits = _count_visits_by_gap(
        filter_by_product(filter_valid_checkins(checkins), policy),
        installs,
        start_date,
        end_date,
    )
    periods = F.explode(
        F.map_from_arrays(F.lit(list(PERIOD_DAYS)), F.lit(list(PERIOD_DAYS.values())))
    )
    events = visits.select("*", periods.alias("type", "reach")).selectExpr(
        "type",
        "count",
        """stack(2,
            day, CASE WHEN is_first THEN 'new_users' WHEN since > reach + 1 THEN 'returned' END,
            date_add(day, reach + 1), CASE WHEN until > reach + 1 THEN 'lapsed' END
        ) AS (snapshot_date, flow)""",
    )
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "snapshot_date"
    )
    date_spine = (
        checkins.sparkSession.range(1)
        .select(dates)
        .select("*", periods.alias("type", "reach"))
    )
    sums = [
        F.expr(f"sum(IF(flow = '{flow}', count, 0)) AS {flow}")
        for flow in ("new_users", "returned", "lapsed")
    ]
    flows = (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("snapshot_date", "type")
        .agg(*sums)
    )
    # Window partitions are small: one row per date.
    running_total = F.sum(F.expr("new_users + returned - lapsed")).over(
        Window.partitionBy("type").orderBy("snapshot_date")
    )
    snapshots = flows.withColumn("active", running_total).filter(
        F.col("snapshot_date").between(start_date, end_date)
    )
    retained_expr = "active - new_users - returned AS retained"
    return snapshots.selectExpr(
        "snapshot_date",
        "type",
        "active",
        retained_expr,
        "new_users",
        "returned",
        "lapsed",
    )


def _count_visits_by_gap(
    checkins: DataFrame, installs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count users by ``day``, ``is_first``, days ``since`` the previous visit and days ``until`` the next.

    Dates outside every period are clamped to just beyond the covered range, so bad client clocks cannot inflate a
    user's window partition.
    """
    max_gap_days = MAX_PERIOD_DAYS + 2
    clamped_day = F.least(
        F.greatest(F.to_date("seen_at"), F.lit(start_date - timedelta(max_gap_days))),
        F.lit(end_date + timedelta(1)),
    )
    install_dates = installs.selectExpr("id AS user_id", "date(created_at) AS created")
    user_days = (
        checkins.select("user_id", clamped_day.alias("day"))
        .distinct()
        .join(install_dates, "user_id", "left")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    prev_day = F.lag("day").over(user_window)
    next_day = F.lead("day").over(user_window)
    visits = user_days.select(
        "day",
        (prev_day.isNull() & F.expr("created IS NULL OR created >= day")).alias(
            "is_first"
        ),
        F.least(F.datediff("day", prev_day), F.lit(max_gap_days)).alias("since"),
        F.least(F.datediff(next_day, "day"), F.lit(max_gap_days)).alias("until"),
    )
    return visits.groupBy(visits.columns).count()
