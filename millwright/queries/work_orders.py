"""Reports on maintenance work orders."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import maintenance, work_orders
from millwright.queries import sql
from millwright.sources.snapshot import read_table


def machines_with_open_high_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return machines with more than one work order ever reported as open with high priority."""
    return work_orders.find_machines_with_urgent_orders(
        read_table(spark, folder, "raw_events")
    )


MACHINES_WITH_OPEN_HIGH_ORDERS_SQL = f"""
    SELECT machine_id, count(DISTINCT work_order_id) AS open_high_priority_count FROM {sql.URGENT_ORDERS}
    GROUP BY ALL HAVING open_high_priority_count > 1 ORDER BY open_high_priority_count DESC, machine_id"""


def work_order_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status of each work order, so that closed orders no longer count as open."""
    return work_orders.get_latest_status(read_table(spark, folder, "raw_events"))


WORK_ORDER_LATEST_STATUS_SQL = f"""
    SELECT work_order_id, machine_id, status, priority, event_ts AS status_ts, (status = 'open') IS TRUE AS is_open,
        min(event_ts) FILTER (status = 'open') OVER whole AS opened_ts, count(*) OVER whole AS row_count
    FROM {sql.ORDERS} WINDOW whole AS (PARTITION BY work_order_id)
    QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY {sql.LATEST_FIRST}) = 1"""


def work_order_time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics on the hours from opening to closing a work order, by priority."""
    return work_orders.compute_time_to_close(read_table(spark, folder, "raw_events"))


_OPENINGS = sql.first_per_key(
    f"(SELECT * FROM {sql.ORDERS} WHERE status = 'open')",
    "work_order_id",
    "event_ts, ingestion_ts, event_id",
)
WORK_ORDER_TIME_TO_CLOSE_SQL = f"""
    SELECT priority, count(*) AS opened_orders, count(hours) AS closed_orders,
        avg(hours) AS avg_hours, median(hours) AS median_hours, max(hours) AS max_hours
    FROM (
        SELECT coalesce(priority, '(none)') AS priority, ((
            SELECT epoch_us(min(c.event_ts)) FROM {sql.ORDERS} AS c
            WHERE c.work_order_id = o.work_order_id AND c.status = 'closed' AND c.event_ts >= o.event_ts
        ) - epoch_us(event_ts)) / 3.6e9 AS hours
        FROM {_OPENINGS} AS o)
    GROUP BY ALL"""


def work_order_daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and in-progress work orders at the end of each day, by priority."""
    return work_orders.compute_daily_backlog(read_table(spark, folder, "raw_events"))


WORK_ORDER_DAILY_BACKLOG_SQL = f"""
    WITH calendar AS (SELECT DISTINCT event_ts::DATE AS day FROM {sql.ORDERS}),
    so_far AS (SELECT * FROM calendar JOIN {sql.ORDERS} ON event_ts::DATE <= day)
    SELECT day, coalesce(priority, '(none)') AS priority, count(*) AS backlog,
        count(*) FILTER (status = 'in_progress') AS in_progress
    FROM {sql.first_per_key("so_far", "day, work_order_id", sql.LATEST_FIRST)}
    WHERE status IN ('open', 'in_progress') GROUP BY ALL"""


def vibration_around_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare machine vibration in the 24 hours before each work order opened and the 24 hours after it closed."""
    return work_orders.compare_vibration_before_and_after(
        read_table(spark, folder, "raw_events")
    )


VIBRATION_AROUND_WORK_ORDERS_SQL = f"""
    WITH opened AS (
        SELECT work_order_id, machine_id, min(event_ts) AS opened_ts
        FROM {sql.ORDERS} WHERE status = 'open' GROUP BY ALL),
    repairs AS (
        SELECT work_order_id, machine_id, opened_ts,
            min(event_ts) FILTER (status = 'closed' AND event_ts >= opened_ts) AS closed_ts
        FROM opened JOIN {sql.ORDERS} USING (work_order_id, machine_id) GROUP BY ALL),
    pairs AS (
        SELECT repairs.*,
            CASE WHEN event_ts >= opened_ts - INTERVAL 24 HOUR AND event_ts < opened_ts THEN value END AS earlier,
            CASE WHEN event_ts > closed_ts AND event_ts <= closed_ts + INTERVAL 24 HOUR THEN value END AS later
        FROM repairs LEFT JOIN {sql.VIBRATION} USING (machine_id))
    SELECT work_order_id, machine_id, opened_ts, closed_ts, count(earlier) AS before_count, avg(earlier) AS before_avg,
        count(later) AS after_count, avg(later) AS after_avg
    FROM pairs GROUP BY ALL"""


def work_order_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count of each work order status transition and the hours spent in the preceding status."""
    return maintenance.summarise_status_transitions(
        read_table(spark, folder, "raw_events")
    )


WORK_ORDER_TRANSITIONS_SQL = f"""
    WITH changes AS (
        SELECT * FROM {sql.first_per_key(sql.ORDERS, "work_order_id, event_ts", sql.LATEST_FIRST)}
        QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY work_order_id ORDER BY event_ts)),
    stays AS (
        SELECT work_order_id, status, lead(status) OVER life AS next_status,
            (epoch_us(lead(event_ts) OVER life) - epoch_us(event_ts)) / 3.6e9 AS hours
        FROM changes WINDOW life AS (PARTITION BY work_order_id ORDER BY event_ts))
    SELECT coalesce(status, '(none)') AS from_status, coalesce(next_status, '(none)') AS to_status,
        count(*) AS transitions, count(DISTINCT work_order_id) AS orders,
        avg(hours) AS avg_hours, max(hours) AS max_hours
    FROM stays WHERE hours IS NOT NULL GROUP BY ALL"""


def machine_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each machine's breakdown count, mean hours between breakdowns and to repair, and total downtime."""
    return maintenance.compute_reliability_metrics(
        read_table(spark, folder, "raw_events")
    )


MACHINE_RELIABILITY_SQL = f"""
    WITH urgent AS (
        SELECT work_order_id, machine_id, event_ts, (
            SELECT min({{'moment': epoch_us(e.event_ts), 'status': e.status}}) FROM {sql.ORDERS} AS e
            WHERE e.work_order_id = o.work_order_id AND e.status IN ('closed', 'cancelled') AND e.event_ts >= o.event_ts
        ) AS ending
        FROM {sql.URGENT_ORDERS} AS o WHERE work_order_id IS NOT NULL),
    outages AS (
        SELECT work_order_id, machine_id, epoch_us(min(event_ts)) AS began, ending.moment AS ended,
            if(ending.status = 'closed', ending.moment, NULL) AS mended
        FROM urgent GROUP BY work_order_id, machine_id, ending),
    steps AS (
        SELECT machine_id, unnest([1, -1]) AS step,
            unnest([began, coalesce(ended, (SELECT epoch_us(max(event_ts)) FROM {sql.ORDERS}))]) AS moment
        FROM outages),
    stretches AS (
        SELECT machine_id, sum(step) OVER history > 0 AS is_down, lead(moment) OVER history - moment AS micros
        FROM steps WINDOW history AS (PARTITION BY machine_id ORDER BY moment)),
    downtime AS (SELECT machine_id, sum(if(is_down, micros, 0)) / 3.6e9 AS downtime_hours FROM stretches GROUP BY ALL)
    SELECT machine_id, count(*) AS breakdowns, count(mended) AS repaired,
        (max(began) - min(began)) / 3.6e9 / nullif(count(*) - 1, 0) AS mean_hours_between,
        avg(mended - began) / 3.6e9 AS mean_hours_to_repair, downtime_hours
    FROM outages JOIN downtime USING (machine_id) GROUP BY ALL"""
