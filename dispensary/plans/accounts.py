"""Request-log and account jobs, runnable over a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import global_position, materialize
from ..operators import accounts as ops
from ..sources.action_log import parse_action_log as _parse, parsed_requests
from ..sources.publish import publish
from ..sources.tables import load_tables


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest id of a table (0 when empty): one number, for continuing id sequences."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def parse_action_log(spark: SparkSession, location: str) -> DataFrame:
    """Typed commands of every distinct logged request."""
    t = load_tables(spark, location)
    return _parse(t.api_requests)


def resolve_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Signed-in account of each logged request with a string token."""
    t = load_tables(spark, location)
    return ops.resolve_sessions(parsed_requests(t.api_requests), t.user_sessions, t.users)


def classify_access(spark: SparkSession, location: str) -> DataFrame:
    """Access label of every logged request."""
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests)
    return ops.classify_access(parsed, ops.resolve_sessions(parsed, t.user_sessions, t.users))


def classify_logins(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every logged login attempt."""
    t = load_tables(spark, location)
    return ops.classify_logins(parsed_requests(t.api_requests), t.users).drop("requested_at")


def register_users(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every logged sign-up."""
    t = load_tables(spark, location)
    outcomes, _ = ops.register_users(parsed_requests(t.api_requests), t.users, max_id(t.users))
    return outcomes


def record_logins(spark: SparkSession, location: str) -> DataFrame:
    """New sessions opened by ok logins and sign-ups."""
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests)
    signups, _ = ops.register_users(parsed, t.users, max_id(t.users))
    logins = ops.classify_logins(parsed, t.users)
    return ops.record_logins(parsed, logins, signups)


def purge_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Sessions removed by logouts and by later logins after expiry."""
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests)
    return ops.purge_sessions(parsed, ops.classify_logins(parsed, t.users), t.user_sessions)


def account_log_apply(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Apply sign-ups, then logins, then logouts; publish users and sessions together.

    Logins are classified against the users table including the new
    sign-ups.  New sessions are appended with ids after the largest session
    id, then sessions are purged as ``purge_sessions`` does.
    """
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests).persist()
    signups, new_users = ops.register_users(parsed, t.users, max_id(t.users))
    users = materialize(t.users.unionByName(new_users))
    logins = materialize(ops.classify_logins(parsed, users))
    opened = ops.record_logins(parsed, logins, signups)
    opened = global_position(opened, [F.col("request_id")], "id", start=max_id(t.user_sessions) + 1)
    sessions = materialize(t.user_sessions.unionByName(opened.select(*t.user_sessions.columns)))
    removed = ops.purge_sessions(parsed, logins, sessions)
    kept_sessions = sessions.join(removed.select(F.col("session_id").alias("id")), "id", "left_anti")
    users = ops.stamp_last_login(users, logins)
    logouts = (parsed.filter(F.col("action") == "logout")
               .select("request_id", ops.json_string(F.col("v"), "$.token").alias("token"))
               .join(sessions.filter(F.col("token") != "").groupBy("token")
                     .agg(F.min("user_id").alias("user_id")), "token", "left")
               .select("request_id", F.lit("logout").alias("action"), F.lit("ok").alias("outcome"), "user_id"))
    outcomes = (signups.select("request_id", F.lit("register").alias("action"), "outcome", "user_id")
                .unionByName(logins.select("request_id", F.lit("login").alias("action"), "outcome", "user_id"))
                .unionByName(logouts))
    written = publish(spark, "account_log_apply",
                      {"users": users, "user_sessions": kept_sessions, "outcomes": outcomes}, out_dir)
    parsed.unpersist()
    return written["outcomes"]
