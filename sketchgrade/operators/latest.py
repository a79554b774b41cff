"""Pick each student's latest work.

Raw event rows are never windowed by student: a student who owns a large
share of all rows (a shared demo account) would land in one task.
``latest_rows`` is a partial aggregate followed by a semi-join on
(key, time), which spreads such a student over many tasks;
``latest_submissions`` first reduces the log to one row per submission and
joins it with the per-user maximum the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows at their key's maximum time; ties all stay.

    Rows with a null key or a null time are ignored, and a key whose times
    are all null gives no rows.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    last = valid.groupBy(F.col(key).alias("__key")).agg(F.max(ts).alias("__last"))
    cond = (F.col(key) == F.col("__key")) & (F.col(ts) == F.col("__last"))
    return valid.join(last, cond, "left_semi")


def latest_submissions(df: DataFrame, user: str, submission: str, ts: str) -> DataFrame:
    """(user, submission, end_time, n_rows) of each user's latest submissions.

    A submission ends at the maximum of its non-null times and ``n_rows``
    counts all of its rows; a user's latest submissions are those ending
    at the user's largest end time, ties kept.  Null users, and users or
    submissions without any time, give nothing.

    A map-side aggregate reduces the log to one row per submission; the
    per-user maximum is a second partial aggregate over those rows, and the
    latest submissions are a semi-join on (user, end time).  No task holds
    all submissions of one user, so an account with a large share of all
    submissions is spread by end time; both sides of the join read the
    same per-submission exchange, so the log is scanned once.
    """
    ends = (df.where(F.col(user).isNotNull())
            .groupBy(user, submission)
            .agg(F.max(ts).alias("end_time"), F.count("*").cast("long").alias("n_rows"))
            .where(F.col("end_time").isNotNull()))
    # The maximum is taken over (end_time, n_rows) so that this side needs
    # every column of the per-submission aggregate: the plans of both sides
    # then match and Spark reuses that shuffle instead of scanning again.
    top = F.max(F.struct("end_time", "n_rows"))
    best = ends.groupBy(F.col(user).alias("__user")).agg(top.getField("end_time").alias("__best"))
    cond = (F.col(user) == F.col("__user")) & (F.col("end_time") == F.col("__best"))
    return ends.join(best, cond, "left_semi")
