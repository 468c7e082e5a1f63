"""Dead-letter monitoring: failure reasons, reject rates and recovery status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnull,
    lit,
    split,
    struct,
    to_date,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import floor_to_hour
from millwright.functions.values import null_to_label
from millwright.operators.validation import REASON_TERMINATOR


def count_rejects_by_rule(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per load date and failed rule. A row is counted once for each rule it failed."""
    load_date = to_date("created_at").alias("load_date")
    reason_counts = dead_letters.groupBy(load_date, "reason", "machine_id").count()
    rules = explode_outer(
        array_distinct(array_remove(split("reason", REASON_TERMINATOR), ""))
    )
    per_rule = (
        reason_counts.withColumn("rule", rules)
        .groupBy("load_date", null_to_label("rule").alias("rule"))
        .agg(
            F.sum("count").alias("rejected_rows"),
            count_distinct("machine_id").alias("machines"),
        )
    )
    per_day = reason_counts.groupBy("load_date").agg(F.sum("count").alias("all_rows"))
    share = col("rejected_rows") / col("all_rows")
    return per_rule.join(per_day, "load_date").select(
        *per_rule.columns, share.alias("share")
    )


def get_recovery_status(dead_letters: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each rejected event ID as 'lost', 'recovered' (by a later load) or 'already_stored'."""
    latest_reject = F.max(struct("created_at", "reason"))
    rejected = checkpoint_with_metrics(
        dead_letters.dropna(subset="event_id")
        .groupBy("event_id")
        .agg(
            count("*").alias("reject_count"),
            F.min("created_at").alias("first_rejected_at"),
            latest_reject["created_at"].alias("last_rejected_at"),
            latest_reject["reason"].alias("last_reason"),
        )
    )
    stored_events = events.join(
        rejected.lookup("event_id"), "event_id", "left_semi"
    ).select("event_id", "created_at")
    outcome = (
        when(isnull("created_at"), "lost")
        .when(col("created_at") > col("last_rejected_at"), "recovered")
        .otherwise("already_stored")
    )
    return (
        rejected.frame.join(stored_events, "event_id", "left")
        .withColumn("outcome", outcome)
        .drop("created_at")
    )


def compute_reject_rates(
    events: DataFrame, dead_letters: DataFrame, alert_threshold: float = 0.05
) -> DataFrame:
    """Count loaded and rejected rows per load hour, flagging hours whose reject rate exceeds `alert_threshold`."""

    def label_rows(df: DataFrame, is_rejected: bool) -> DataFrame:
        return df.select(
            floor_to_hour("created_at").alias("load_hour"),
            lit(is_rejected).alias("is_rejected"),
        )

    reject_rate = count_if("is_rejected") / count("*")
    return (
        label_rows(events, False)
        .unionByName(label_rows(dead_letters, True))
        .groupBy("load_hour")
        .agg(
            count_if(~col("is_rejected")).alias("loaded_rows"),
            count_if("is_rejected").alias("rejected_rows"),
            reject_rate.alias("reject_rate"),
            (reject_rate > alert_threshold).alias("alert"),
        )
    )
