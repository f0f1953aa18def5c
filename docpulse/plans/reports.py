"""Activity reports over the flattened events table.

Every report is a function from DataFrames to a DataFrame.  Counts are exact
unless the name says ``approx``.  Aggregations use map-side partial
aggregation, so a hot user or document (a large share of all rows) is
collapsed per partition before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpulse.functions.times import epoch_micros, hour_start, weekday_name, whole_seconds_between

EDIT = "document_edit"
SHARE = "document_shared"
COMMENT = "comment_added"
VIEW = "document_viewed"


def _as_date(as_of: date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def _event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date(F.col("event_ts")))


def active_user_days(events: DataFrame) -> DataFrame:
    """(event_date, user_id) for rows with a user and a parseable time."""
    return _event_date(events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())).select(
        "event_date", "user_id")


def daily_active_users(events: DataFrame, as_of: date | str | None = None, days: int = 30) -> DataFrame:
    """Distinct users per day from ``as_of - (days-1)`` on, with no upper bound."""
    active = active_user_days(events).where(F.col("event_date") >= F.date_sub(_as_date(as_of), days - 1))
    return active.groupBy("event_date").agg(F.count_distinct("user_id").alias("dau")).orderBy("event_date")


def dau_spikes(events: DataFrame, as_of: date | str | None = None, sigmas: float = 2.0,
               days: int = 30) -> DataFrame:
    """Days whose DAU is strictly above mean + ``sigmas`` population standard deviations.

    The statistics cover the report's days (one row per day with events, the
    spike itself included).
    """
    return spikes_of(daily_active_users(events, as_of, days), sigmas)


def spikes_of(dau: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Spike rows of a (event_date, dau) table.

    The mean and population standard deviation are scalar subqueries over the
    day table, so no window or join gathers the days into one task.
    """
    stats_row = dau.agg(F.struct(F.avg("dau").alias("m"), F.stddev_pop("dau").alias("s"))).scalar()
    stats = dau.select(
        "event_date", "dau", stats_row.getField("m").alias("mean_dau"), stats_row.getField("s").alias("stddev_dau"),
    ).withColumn("spike_threshold", F.col("mean_dau") + F.lit(sigmas) * F.col("stddev_dau"))
    return stats.where(F.col("dau") > F.col("spike_threshold")).orderBy("event_date")


def sessions(events: DataFrame) -> DataFrame:
    """One row per (user_id, session_id): start, end, whole-second duration, events.

    Sessions are the app's own ids, not gaps in time; the same session id used
    by two users makes two sessions.  A session whose times do not parse has
    a null duration; one event gives 0.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
                        & F.col("event_ts_raw").isNotNull())
    agg = rows.groupBy("user_id", "session_id").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count("*").alias("events"),
    )
    return agg.select("user_id", "session_id", "session_start", "session_end",
                      whole_seconds_between(F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
                      "events")


def avg_session_duration(session_rows: DataFrame) -> DataFrame:
    """Per user: mean whole-second session length and session count, longest first."""
    agg = session_rows.groupBy("user_id").agg(
        F.avg("duration_seconds").alias("avg_session_duration_seconds"),
        F.count("*").alias("session_count"),
    )
    return agg.orderBy(F.desc_nulls_last("avg_session_duration_seconds"), "user_id")


def top_documents(events: DataFrame, event_type: str, count_name: str, k: int = 10) -> DataFrame:
    """The ``k`` documents with most rows of ``event_type``; ties by document id."""
    counts = events.where((F.col("event_type") == event_type) & F.col("document_id").isNotNull()).groupBy(
        "document_id").agg(F.count("*").alias(count_name))
    return counts.orderBy(F.desc(count_name), "document_id").limit(k)


def top_edited_documents(events: DataFrame, k: int = 10) -> DataFrame:
    return top_documents(events, EDIT, "edit_events", k)


def top_commented_documents(events: DataFrame, k: int = 10) -> DataFrame:
    return top_documents(events, COMMENT, "comments", k)


def shared_documents_per_user(events: DataFrame) -> DataFrame:
    """Per sharing user: distinct documents shared and share events, most documents first."""
    shares = events.where((F.col("event_type") == SHARE) & F.col("user_id").isNotNull()
                          & F.col("document_id").isNotNull())
    agg = shares.groupBy("user_id").agg(
        F.count_distinct("document_id").alias("distinct_documents_shared"),
        F.count("*").alias("total_share_events"),
    )
    return agg.orderBy(F.desc("distinct_documents_shared"), "user_id")


def shared_never_edited(events: DataFrame) -> DataFrame:
    """Documents shared at least once and never edited by anyone."""
    docs = events.where(F.col("document_id").isNotNull())
    shared = docs.where(F.col("event_type") == SHARE).select("document_id").distinct()
    edited = docs.where(F.col("event_type") == EDIT).select("document_id").distinct()
    return shared.join(edited, "document_id", "left_anti").orderBy("document_id")


def heavy_sharers_without_edits(events: DataFrame, min_shares: int = 5) -> DataFrame:
    """Users with at least ``min_shares`` share events and no edit events, in one scan."""
    agg = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(F.col("event_type") == SHARE).alias("share_events"),
        F.count_if(F.col("event_type") == EDIT).alias("edit_events"),
    )
    return agg.where((F.col("share_events") >= min_shares) & (F.col("edit_events") == 0)).orderBy(
        F.desc("share_events"), "user_id")


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Per day with activity: distinct users that day, in the last 7 and last 30 days.

    An active day makes its user count for as many days as the window is long,
    or until the user's next active day, which then takes over.  So each user-day
    adds one where its span begins and takes one away where it ends, and the
    windows are running sums over one small row per day.
    """
    pairs = active_user_days(events).distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    spans = pairs.withColumn("next", following)

    def steps(days: int) -> Column:
        end = F.least(F.date_add("event_date", days), F.col("next"))  # least ignores a missing next day
        return F.array(F.struct(F.col("event_date").alias("day"), F.lit(1).alias("step")),
                       F.struct(end.alias("day"), F.lit(-1).alias("step")))

    windows = {"dau": 1, "wau": 7, "mau": 30}
    each = [spans.select(F.inline(steps(days))).groupBy("day").agg(F.sum("step").alias(name)) for name, days in windows.items()]
    changes = each[0].join(each[1], "day", "full").join(each[2], "day", "full").fillna(0)
    so_far = Window.orderBy("day")  # one row per day
    sums = changes.select(F.col("day").alias("event_date"), *(F.sum(n).over(so_far).alias(n) for n in windows))
    return sums.where(F.col("dau") > 0).orderBy("event_date")


def new_users_per_day(users: DataFrame) -> DataFrame:
    """Users by the UTC date of their first-seen time."""
    return users.where(F.col("first_seen_ts").isNotNull()).groupBy(
        F.to_date("first_seen_ts").alias("first_seen_date")).agg(F.count("*").alias("new_users")).orderBy(
        "first_seen_date")


def documents_created_per_day(documents: DataFrame) -> DataFrame:
    """Documents by creation date, with how many have a known title and owner."""
    return documents.where(F.col("created_ts").isNotNull()).groupBy(
        F.to_date("created_ts").alias("created_date")).agg(
        F.count("*").alias("documents"),
        F.count("title").alias("titled"),
        F.count("owner_user_id").alias("owned"),
    ).orderBy("created_date")


def daily_event_type_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and event type."""
    return _event_date(events.where(F.col("event_ts").isNotNull())).groupBy("event_date", "event_type").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")).orderBy(
        "event_date", "event_type")


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user: events, sessions, documents, edits, shares, comments, first and last seen."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("document_id").alias("documents"),
        F.count_if(F.col("event_type") == EDIT).alias("edits"),
        F.count_if(F.col("event_type") == SHARE).alias("shares"),
        F.count_if(F.col("event_type") == COMMENT).alias("comments"),
        F.min("event_ts").alias("first_seen_ts"),
        F.max("event_ts").alias("last_seen_ts"),
    )


def document_activity_summary(events: DataFrame) -> DataFrame:
    """Per document: views, edits, comments, shares, distinct editors, net characters, last event."""
    is_edit = F.col("event_type") == EDIT
    return events.where(F.col("document_id").isNotNull()).groupBy("document_id").agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(is_edit).alias("edits"),
        F.count_if(F.col("event_type") == COMMENT).alias("comments"),
        F.count_if(F.col("event_type") == SHARE).alias("shares"),
        F.count_distinct(F.when(is_edit, F.col("user_id"))).alias("editors"),
        F.try_sum(F.when(is_edit, F.col("edit_chars_delta"))).alias("chars_delta_total"),
        F.max("event_ts").alias("last_event_ts"),
    )


def weekday_activity(events: DataFrame) -> DataFrame:
    """Events and distinct users by weekday name."""
    return events.where(F.col("day_of_week").isNotNull()).groupBy("day_of_week").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))


def share_recipients_per_document(events: DataFrame) -> DataFrame:
    """Per shared document: share events and distinct recipients."""
    return events.where((F.col("event_type") == SHARE) & F.col("document_id").isNotNull()).groupBy(
        "document_id").agg(F.count("*").alias("share_events"),
                           F.count_distinct("shared_with_user_id").alias("recipients"))


def unparseable_time_events(events: DataFrame) -> DataFrame:
    """Events whose time text is present but is not a readable timestamp."""
    return events.where(F.col("event_ts_raw").isNotNull() & F.col("event_ts").isNull()).select(
        "event_id", "event_type", "event_ts_raw")


def session_length_distribution_by_weekday(session_rows: DataFrame) -> DataFrame:
    """Sessions by the weekday they started: count, mean, min and max length."""
    return session_rows.where(F.col("session_start").isNotNull()).groupBy(
        weekday_name(F.col("session_start")).alias("day_of_week")).agg(
        F.count("*").alias("sessions"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def approx_daily_active_users(events: DataFrame, as_of: date | str | None = None, days: int = 30,
                              rsd: float = 0.02) -> DataFrame:
    """Daily active users by HyperLogLog++ (relative standard deviation ``rsd``)."""
    active = active_user_days(events).where(F.col("event_date") >= F.date_sub(_as_date(as_of), days - 1))
    return active.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).alias("dau")).orderBy(
        "event_date")


def approx_distinct_documents_shared(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per sharing user: exact share events and a HyperLogLog++ distinct-document estimate."""
    shares = events.where((F.col("event_type") == SHARE) & F.col("user_id").isNotNull()
                          & F.col("document_id").isNotNull())
    return shares.groupBy("user_id").agg(
        F.count("*").alias("total_share_events"),
        F.approx_count_distinct("document_id", rsd).alias("distinct_documents_estimate"),
    )


def approx_session_duration_quantiles(session_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of session length (rank error about 1/accuracy)."""
    durations = session_rows.where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx(F.col("duration_seconds").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return durations.agg(F.count("*").alias("sessions"), q.alias("q")).select(
        "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_edited_documents(events: DataFrame, support: float = 0.005) -> DataFrame:
    """Documents holding more than ``support`` of all edit events, in one aggregation pass.

    Counts are combined map-side per partition, so only candidate documents
    cross the shuffle; the threshold comes from the same pass.
    """
    edits = events.where((F.col("event_type") == EDIT) & F.col("document_id").isNotNull())
    counts = edits.groupBy("document_id").agg(F.count("*").alias("estimated_edits"))
    total = edits.agg(F.count("*")).scalar()
    return counts.where(F.col("estimated_edits") > total * F.lit(support)).orderBy(
        F.desc("estimated_edits"), "document_id")


def sample_events_by_type(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of about ``fraction`` of each event type.

    A row is kept when a seeded hash of its event id falls below the fraction,
    so every type is sampled at the same rate and the same seed gives the same
    rows whatever the partitioning.
    """
    u = (F.xxhash64(F.col("event_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    return events.where(u < F.lit(fraction)).select("event_id", "event_type", "event_ts", "user_id",
                                                   "document_id", "session_id")


def session_gap_report(events: DataFrame) -> DataFrame:
    """App sessions cut wherever 30 minutes or more pass without an event, to check the app's session ids.

    Events of one session in the same clock half-hour are always less than 30
    minutes apart, so they are first combined into one row; only these rows, few
    even for a session with very many events, are put in order to find the gaps.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("event_ts").isNotNull())
    halves = rows.groupBy("user_id", "session_id", hour_start(F.col("event_ts")).alias("hour"),
                          (F.minute("event_ts") >= 30).alias("second_half")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count("*").alias("events"))
    in_order = Window.partitionBy("user_id", "session_id").orderBy("first")
    gap = epoch_micros(F.col("first")) - epoch_micros(F.lag("last").over(in_order))
    starts = halves.withColumn("starts", F.coalesce(gap >= 30 * 60 * 1_000_000, F.lit(True)).cast("bigint"))
    parts = starts.withColumn("part", F.sum("starts").over(in_order)).groupBy("user_id", "session_id", "part").agg(
        F.min("first").alias("part_start"), F.max("last").alias("part_end"), F.sum("events").alias("events"))
    return parts.select("user_id", "session_id", "part", "part_start", "part_end",
                        whole_seconds_between(F.col("part_start"), F.col("part_end")).alias("duration_seconds"), "events")


def share_follow_ups(events: DataFrame) -> DataFrame:
    """For every share, when its recipient was next active on the document, if ever.

    The next activity is looked up among the recipient's events on the document in
    the same hour, and else is the first one of the next hour that has any.  So a
    busy recipient's events are ordered hour by hour, never all in one task.
    """
    timed = events.where(F.col("document_id").isNotNull() & F.col("event_ts").isNotNull())
    shares = timed.where((F.col("event_type") == SHARE) & F.col("shared_with_user_id").isNotNull()).select(
        "document_id", F.col("shared_with_user_id").alias("user_id"), "event_ts", "event_id")
    met = shares.select("document_id", "user_id").distinct()
    activity = timed.select("document_id", "user_id", "event_ts").join(met, ["document_id", "user_id"], "left_semi").distinct()
    both = shares.withColumn("active_ts", F.lit(None).cast("timestamp_ntz")).unionByName(
        activity.withColumn("active_ts", F.col("event_ts")), allowMissingColumns=True).withColumn(
        "hour", hour_start(F.col("event_ts"))).withColumn("at", epoch_micros(F.col("event_ts")))
    hour = ["document_id", "user_id", "hour"]
    after = Window.partitionBy(*hour).orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    found = both.withColumn("same_hour", F.min("active_ts").over(after)).where(F.col("event_id").isNotNull())
    later_hours = Window.partitionBy("document_id", "user_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = both.groupBy(*hour).agg(F.min("active_ts").alias("active_ts")).select(
        *hour, F.min("active_ts").over(later_hours).alias("later"))
    return found.join(hours, hour).select(
        "event_id", "document_id", F.col("user_id").alias("shared_with_user_id"), F.col("event_ts").alias("shared_ts"),
        F.coalesce("same_hour", "later").alias("first_activity_ts")).withColumn(
        "delay_seconds", whole_seconds_between(F.col("shared_ts"), F.col("first_activity_ts")))


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """Per week of first activity (from Monday, UTC) and later week: how many of its users are active in that week."""
    day = F.col("event_date")
    weeks = active_user_days(events).select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))  # one row per user and week
    active = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count("*").alias("active_users"))
    in_first_week = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users")))
    return active.select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("bigint").alias("week_number"),
        in_first_week.over(Window.partitionBy("cohort_week")).alias("cohort_users"), "active_users").orderBy(
        "cohort_week", "week_number")
