"""Account and session jobs over the request log: sign-ups, logins, sessions, access.

These jobs process records; they authenticate nobody.  Password checks and
issued tokens arrive as columns of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ci, trim_ws, utf8_prefix
from ..functions.json_fields import json_string
from ..functions.ordering import global_position, materialize
from ..sources.action_log import PUBLIC_ACTIONS, UNKNOWN_ACTION

SESSION_DAYS = 30
USER_AGENT_BYTES = 500
# Logins: 3 to 50 Latin or Russian letters (ё included), digits or underscores.
LOGIN_PATTERN = r"^[A-Za-zА-Яа-яЁё0-9_]{3,50}$"
MIN_PASSWORD_BYTES = 6


def resolve_sessions(parsed: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """The signed-in account of each request that carries a string token.

    A token resolves when it equals (exactly) the token of a session created
    at or before the request and expiring strictly after it, whose user exists
    and is active.  Unresolved requests keep NULL session, user and role.
    The request side of the token join may be skewed (pollers reuse a token);
    adaptive execution splits such partitions.
    """
    req = (parsed.filter(F.col("is_object"))
           .select("request_id", "requested_at", json_string(F.col("v"), "$.token").alias("token"))
           .filter(F.col("token").isNotNull()))
    live_users = users.filter(F.col("is_active")).select(F.col("id").alias("user_id"), "role")
    s = sessions.select(F.col("id").alias("session_id"), "user_id", F.col("token").alias("s_token"),
                        "created_at", "expires_at").join(live_users, "user_id")
    cond = ((F.col("token") == F.col("s_token")) & (F.col("token") != "")
            & (F.col("created_at") <= F.col("requested_at")) & (F.col("expires_at") > F.col("requested_at")))
    m = req.join(s, cond, "left")
    best = m.groupBy("request_id").agg(F.min(F.struct("session_id", "user_id", "role")).alias("m"))
    return best.select("request_id", "m.session_id", "m.user_id", "m.role")


def classify_access(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Access label of every request: unknown_action, allowed, unauthenticated or forbidden."""
    j = parsed.select("request_id", "action").join(resolved, "request_id", "left")
    access = (F.when(F.col("action") == UNKNOWN_ACTION, "unknown_action")
              .when(F.col("action").isin(*PUBLIC_ACTIONS), "allowed")
              .when(F.col("user_id").isNull(), "unauthenticated")
              .when(F.col("action").startswith("admin_") & (F.coalesce(F.col("role"), F.lit("")) != "admin"),
                    "forbidden")
              .otherwise("allowed"))
    return j.select("request_id", "action", access.alias("access"))


def _login_key(users: DataFrame) -> DataFrame:
    """Users by login under the shop collation; the lowest id wins a collision."""
    return (users.select(ci("login").alias("login_key"), F.struct("id", "is_active").alias("u"))
            .groupBy("login_key").agg(F.min("u").alias("u"))
            .select("login_key", F.col("u.id").alias("user_id"), F.col("u.is_active").alias("user_active")))


def classify_logins(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of every login attempt: missing_field, bad_credentials, blocked or ok."""
    v = F.col("v")
    att = parsed.filter(F.col("action") == "login").select(
        "request_id", "requested_at", "password_ok",
        trim_ws(json_string(v, "$.login")).alias("login"),
        json_string(v, "$.password").alias("password"))
    j = att.join(_login_key(users), ci("login") == F.col("login_key"), "left")
    missing = (F.coalesce(F.col("login"), F.lit("")) == "") | (F.coalesce(F.col("password"), F.lit("")) == "") \
        | (F.col("password") == "0")
    outcome = (F.when(missing, "missing_field")
               .when(F.col("user_id").isNull() | ~F.coalesce(F.col("password_ok"), F.lit(False)), "bad_credentials")
               .when(~F.coalesce(F.col("user_active"), F.lit(False)), "blocked")
               .otherwise("ok"))
    return j.select("request_id", "user_id", outcome.alias("outcome"), "requested_at")


def register_users(parsed: DataFrame, users: DataFrame, max_user_id: int) -> tuple[DataFrame, DataFrame]:
    """Apply sign-ups in request_id order.  Returns (outcomes, new user rows).

    Checks, in order: login format, password length, then that the login is
    free under the shop collation, also against earlier ok sign-ups.  Ok
    sign-ups get ids after ``max_user_id`` in request_id order.
    """
    v = F.col("v")
    su = parsed.filter(F.col("action") == "register").select(
        "request_id", "requested_at",
        trim_ws(json_string(v, "$.login")).alias("login"),
        F.coalesce(F.octet_length(json_string(v, "$.password")), F.lit(0)).alias("pw_bytes"),
        json_string(v, "$.full_name").alias("full_name"),
        json_string(v, "$.phone").alias("phone"))
    good_login = F.coalesce(F.col("login").rlike(LOGIN_PATTERN), F.lit(False))
    su = materialize(su.withColumn("pre", F.when(~good_login, "bad_login")
                                   .when(F.col("pw_bytes") < MIN_PASSWORD_BYTES, "short_password")))
    existing = users.select(ci("login").alias("login_key")).distinct()
    cand = su.filter(F.col("pre").isNull()).withColumn("login_key", ci("login"))
    free = cand.join(existing, "login_key", "left_anti")
    # First claim per login wins: the minimum request id per key, joined back by request id.
    winners = free.groupBy("login_key").agg(F.min("request_id").alias("request_id")) \
        .select("request_id", F.lit(True).alias("won"))
    out = materialize(su.join(winners, "request_id", "left").withColumn(
        "outcome", F.coalesce(F.col("pre"), F.when(F.col("won"), "ok").otherwise("login_taken"))))
    ok = global_position(out.filter(F.col("outcome") == "ok"), [F.col("request_id")], "user_id",
                         start=max_user_id + 1)
    outcomes = out.join(ok.select("request_id", "user_id"), "request_id", "left").select(
        "request_id", "outcome", "user_id", "login")
    new_users = ok.select(
        F.col("user_id").alias("id"), "login", F.lit(None).cast("string").alias("password_hash"),
        trim_ws("full_name").alias("full_name"), trim_ws("phone").alias("phone"),
        F.lit(None).cast("string").alias("email"), F.lit("customer").alias("role"),
        F.lit(True).alias("is_active"), F.col("requested_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_login"))
    return outcomes, new_users


def record_logins(parsed: DataFrame, login_outcomes: DataFrame, signup_outcomes: DataFrame) -> DataFrame:
    """One new 30-day session per ok login or sign-up, with the token the log says was issued."""
    src = (login_outcomes.filter(F.col("outcome") == "ok").select("request_id", "user_id", F.lit("login").alias("kind"))
           .unionByName(signup_outcomes.filter(F.col("outcome") == "ok")
                        .select("request_id", "user_id", F.lit("register").alias("kind"))))
    return src.join(parsed.select("request_id", "requested_at", "ip_address", "user_agent", "new_token"),
                    "request_id").select(
        "request_id", "user_id", F.col("new_token").alias("token"), "ip_address",
        utf8_prefix("user_agent", USER_AGENT_BYTES).alias("user_agent"),
        F.col("requested_at").alias("created_at"),
        (F.col("requested_at") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS")).alias("expires_at"), "kind")


def stamp_last_login(users: DataFrame, login_outcomes: DataFrame) -> DataFrame:
    """Users with ``last_login`` set to their latest ok login; sign-ups set none."""
    last = (login_outcomes.filter(F.col("outcome") == "ok").groupBy("user_id")
            .agg(F.max("requested_at").alias("_last")).withColumnRenamed("user_id", "id"))
    return users.join(last, "id", "left").withColumn(
        "last_login", F.coalesce(F.col("_last"), F.col("last_login"))).select(*users.columns)


def logout_tokens(parsed: DataFrame) -> DataFrame:
    """Distinct non-empty string tokens of logout requests, valid or not."""
    return (parsed.filter(F.col("action") == "logout")
            .select(json_string(F.col("v"), "$.token").alias("token"))
            .filter(F.col("token").isNotNull() & (F.col("token") != "")).distinct())


def purge_sessions(parsed: DataFrame, login_outcomes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions to remove: ended by logout, or expired before a later ok login of the same user."""
    s = sessions.select(F.col("id").alias("session_id"), "user_id", "token", "expires_at")
    by_logout = s.join(logout_tokens(parsed), "token", "left_semi").select(
        "session_id", "user_id", F.lit("logout").alias("reason"))
    latest_ok = (login_outcomes.filter(F.col("outcome") == "ok").groupBy("user_id")
                 .agg(F.max("requested_at").alias("latest_ok")))
    by_expiry = (s.join(latest_ok, "user_id").filter(F.col("latest_ok") > F.col("expires_at"))
                 .select("session_id", "user_id", F.lit("expired").alias("reason"))
                 .join(by_logout.select("session_id"), "session_id", "left_anti"))
    return by_logout.unionByName(by_expiry)
