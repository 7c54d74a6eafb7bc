"""Chat requests: visitor identities, interface language, agent codes, department
offers and the routing decision for each request to open the chat window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.browser import browser_level
from palaver.functions.columns import non_empty
from palaver.operators import queue, staffing, tracking

# Interface languages available by default, exact codes.
AVAILABLE_LOCALES = ["en", "fr", "de", "es", "ru", "pt-br", "it", "pl"]


def resolve_identities(chat_requests: DataFrame, pattern: str = "{name}") -> DataFrame:
    """Shown address, IP, name and display name of each request.

    The name cookie is base64 with '-', '_' and ',' standing for '+', '/' and '='; it
    counts when it decodes to non-empty, valid UTF-8 text.
    """
    r = chat_requests
    fwd = F.col("forwarded_for")
    address = (F.when(F.col("remote_host").isNotNull(), F.col("remote_host"))
                .when(fwd.isNotNull() & (fwd != F.col("remote_addr")),
                      F.concat(F.col("remote_addr"), F.lit(" ("), fwd, F.lit(")")))
                .otherwise(F.col("remote_addr")))
    decoded = F.try_to_binary(F.translate(F.col("name_cookie"), "-_,", "+/="), F.lit("base64")).cast("string")
    cookie_name = F.when(F.is_valid_utf8(decoded) & (decoded != ""), decoded)
    name = F.coalesce(cookie_name, F.col("name_param"), F.lit("Guest"))
    r = r.select("request_id", "user_id", address.alias("address"), name.alias("name"))
    display = F.lit(pattern)
    for token, value in (("{name}", "name"), ("{id}", "user_id"), ("{addr}", "address")):
        display = F.replace(display, F.lit(token), F.coalesce(F.col(value), F.lit("")))
    return r.select("request_id", "user_id", "address", queue.ipv4("address").alias("ip"), "name",
                    display.alias("display_name"))


def request_locale(available=None, default_locale: str = "en"):
    """Column: the first available of the request's parameter, session, cookie and
    Accept-Language entries (each cut to two characters), the default, then 'en'."""
    avail = F.array(*[F.lit(x) for x in (available or AVAILABLE_LOCALES)])
    header = F.transform(F.coalesce(F.split(F.col("accept_language"), ","), F.array().cast("array<string>")),
                         lambda x: F.when(F.char_length(x) > 2, F.substring(x, 1, 2)).otherwise(x))
    tried = F.concat(F.array("locale_param", "locale_session", "locale_cookie"), header,
                     F.array(F.lit(default_locale), F.lit("en")))
    return F.filter(tried, lambda x: x.isNotNull() & F.array_contains(avail, x))[0]


def locale_demand(chat_requests: DataFrame, available=None, default_locale: str = "en") -> DataFrame:
    """Requests per resolved interface language."""
    return (chat_requests.select(request_locale(available, default_locale).alias("locale"))
            .groupBy("locale").agg(F.count("*").alias("requests")))


def agents_by_code(chat_requests: DataFrame, agents: DataFrame) -> DataFrame:
    """Requests whose agent code exactly names an agent's non-empty code (lowest id wins)."""
    codes = (agents.filter(non_empty("code")).groupBy(F.col("code").alias("agent_code"))
             .agg(F.min("agent_id").alias("agent_id")))
    return (chat_requests.filter(non_empty("agent_code")).select("request_id", "agent_code")
            .join(codes, "agent_code").select("request_id", "agent_code", "agent_id"))


def offered_groups(chat_requests: DataFrame, groups: DataFrame, memberships: DataFrame, agents: DataFrame,
                   now: int = 1777593600, timeout: int = 30) -> DataFrame:
    """Departments offered in the pre-chat form of each request, in tree order, and the
    selected one.

    Offer lists are keyed: key 0 lists every staffed department; a requested
    department's key lists it (when staffed) and its staffed children, or nothing when
    it has no children. Requests pick their list by an equi-join on the key.
    """
    tree = staffing.group_tree(groups).select("group_id", "parent_id", F.col("position").alias("tree_pos"))
    staffed = memberships.select("group_id").distinct()
    pres = staffing.group_presence(groups, memberships, agents, now, timeout).select("group_id", "online")
    offer = tree.join(staffed, "group_id", "left_semi").join(pres, "group_id")
    with_children = groups.filter(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("list_key")).distinct()
    everyone = offer.withColumn("list_key", F.lit(0).cast("long"))
    own = offer.select(F.col("group_id").alias("list_key"), *offer.columns)
    kids = offer.filter(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("list_key"),
                                                               *offer.columns)
    per_group = own.unionByName(kids).join(with_children, "list_key", "left_semi")
    lists = everyone.unionByName(per_group)
    known = groups.select(F.col("group_id").alias("requested")).distinct()  # any other request names none
    req = (chat_requests.select("request_id", "group_id").join(known, F.col("group_id") == F.col("requested"), "left")
           .drop("group_id"))
    req = req.withColumn("list_key", F.coalesce("requested", F.lit(0).cast("long")))
    rows = req.join(lists, "list_key")
    w = Window.partitionBy("request_id").orderBy("tree_pos")
    whole = Window.partitionBy("request_id")
    rows = rows.withColumn("position", F.row_number().over(w))
    first_online = F.min(F.when(F.col("online"), F.col("tree_pos"))).over(whole)
    hit_requested = F.max((F.col("group_id") == F.col("requested")).cast("int")).over(whole) == 1
    chosen = (F.when(hit_requested, F.col("group_id") == F.col("requested"))
               .when(F.col("requested").isNull() & first_online.isNotNull(), F.col("tree_pos") == first_online)
               .otherwise(F.col("position") == 1))
    return rows.select("request_id", "group_id", F.col("position").cast("int"), chosen.alias("selected"))


DECISIONS = ("old_browser", "reopen", "leave_message", "survey", "connection_limit", "accept_invitation",
             "new_thread")


def route_requests(chat_requests: DataFrame, threads: DataFrame, agents: DataFrame, groups: DataFrame,
                   memberships: DataFrame, visitors: DataFrame, now: int = 1777593600,
                   groups_enabled: bool = True, tracking_enabled: bool = True, survey: bool = True,
                   max_connections: int = 10, lifetime: int = 600, timeout: int = 30,
                   heartbeats: DataFrame | None = None) -> DataFrame:
    """What each request to open the chat window leads to; the first rule that applies
    wins: an unsupported browser; reopening its still-live thread; leaving a message when
    nobody is available (in the requested department, or site-wide); the pre-chat survey
    (unless invited or asking for a known agent code); the per-address connection limit;
    accepting a pending invitation; otherwise a new thread, reserved for the agent named
    by the code when that agent is online.

    With keep-alives given, availability is judged at each request's own time (department
    timelines of available presence spans, and the coded agent's latest keep-alive);
    without them, from the staff table's presence at ``now``.
    """
    req = chat_requests
    live = queue.thread_liveness(threads, now, lifetime).select(F.col("thread_id").alias("tid"), "can_reopen")
    ident = resolve_identities(req).select("request_id", "address")
    by_code = agents_by_code(req, agents).select("request_id", F.col("agent_id").alias("coded_agent"))
    conns = queue.connections_by_address(threads, max_connections).select(
        F.col("address").alias("caddr"), "at_limit")
    j = (req.join(ident, "request_id")
            .join(live, F.col("thread_id") == F.col("tid"), "left")
            .join(by_code, "request_id", "left")
            .join(conns, F.col("address") == F.col("caddr"), "left"))
    if heartbeats is None:
        # Presence from the staff table at ``now``.
        avail = staffing.group_availability(groups, memberships, agents, now, timeout)
        group_avail = avail.filter(F.col("group_id").isNotNull()).select(
            F.col("group_id").alias("gid"), F.col("available").alias("group_available"))
        if groups_enabled:
            site_avail = avail.filter(F.col("group_id").isNull()).select("available").scalar()
        else:
            site_avail = (agents.filter((F.col("status") == 0) & ((F.lit(now) - F.col("last_seen_at")) < timeout))
                          .agg(F.count("*") > 0).scalar())
        presence = staffing.agent_presence(agents, now, timeout).select(
            F.col("agent_id").alias("pid"), F.col("available").alias("coded_online"))
        j = (j.join(group_avail, F.col("group_id") == F.col("gid"), "left")
              .join(presence, F.col("coded_agent") == F.col("pid"), "left"))
    if heartbeats is not None:
        asks = req.select(F.col("request_id").alias("ask_id"),
                          (F.col("group_id") if groups_enabled else F.lit(None).cast("long")).alias("group_id"),
                          F.col("requested_at").alias("at"))
        dept = staffing.department_available_at(asks, heartbeats, groups, memberships, timeout, groups_enabled)
        coded = (by_code.join(req.select("request_id", "requested_at"), "request_id")
                 .select(F.col("request_id").alias("ask_id"), F.col("coded_agent").alias("agent_id"),
                         F.col("requested_at").alias("at")))
        coded_av = staffing.agent_available_at(coded, heartbeats, timeout).select(
            F.col("ask_id").alias("cid"), F.col("available").alias("coded_online_at"))
        j = (j.join(dept.select(F.col("ask_id").alias("did"), F.col("available").alias("anyone_at")),
                    F.col("request_id") == F.col("did"), "left")
              .join(coded_av, F.col("request_id") == F.col("cid"), "left"))
    if tracking_enabled:
        invited = (tracking.invitation_status(visitors, threads).filter("invited")
                   .join(visitors.select("visitor_id", "user_id"), "visitor_id")
                   .select(F.col("user_id").alias("iuser"), F.col("thread_id").alias("invitation_thread"))
                   .groupBy("iuser").agg(F.max("invitation_thread").alias("invitation_thread")))
        j = j.join(invited, F.col("user_id") == F.col("iuser"), "left")
    else:
        j = j.withColumn("invitation_thread", F.lit(None).cast("long"))
    if heartbeats is not None:
        anyone = F.coalesce(F.col("anyone_at"), F.lit(False))
    elif groups_enabled:
        anyone = F.when(F.col("gid").isNotNull(), F.col("group_available")).otherwise(site_avail)
    else:
        anyone = site_avail
    decision = (F.when(browser_level("user_agent") == "old", F.lit("old_browser"))
                 .when(F.coalesce("can_reopen", F.lit(False)), F.lit("reopen"))
                 .when(~anyone, F.lit("leave_message"))
                 .when(F.lit(survey) & F.col("invitation_thread").isNull() & F.col("coded_agent").isNull(),
                       F.lit("survey"))
                 .when(F.coalesce("at_limit", F.lit(False)), F.lit("connection_limit"))
                 .when(F.col("invitation_thread").isNotNull(), F.lit("accept_invitation"))
                 .otherwise(F.lit("new_thread")))
    coded_online = F.col("coded_online_at") if heartbeats is not None else F.col("coded_online")
    reserved = F.when((decision == "new_thread") & F.coalesce(coded_online, F.lit(False)), F.col("coded_agent"))
    return j.select("request_id", "user_id", decision.alias("decision"),
                    F.when(decision == "reopen", F.col("thread_id")).alias("reopened_thread"),
                    F.when(decision == "accept_invitation", F.col("invitation_thread")).alias("invitation_thread"),
                    reserved.alias("reserved_agent_id"))


# Reference SQL (DuckDB), default parameters.

RESOLVE_IDENTITIES_SQL = r"""
WITH a AS (
  SELECT request_id, user_id,
         CASE WHEN remote_host IS NOT NULL THEN remote_host
              WHEN forwarded_for IS NOT NULL AND forwarded_for <> remote_addr
                THEN remote_addr || ' (' || forwarded_for || ')'
              ELSE remote_addr END AS address,
         coalesce(nullif(try(decode(from_base64(translate(name_cookie, '-_,', '+/=')))), ''), name_param, 'Guest')
           AS name
  FROM chat_requests)
SELECT request_id, user_id, address, nullif(regexp_extract(address, '(\d+\.\d+\.\d+\.\d+)', 1), '') AS ip, name,
       replace(replace(replace('{name}', '{name}', name), '{id}', coalesce(user_id, '')), '{addr}', coalesce(address, ''))
         AS display_name
FROM a
"""

LOCALE_DEMAND_SQL = """
WITH c AS (
  SELECT request_id,
         list_filter(list_concat([locale_param, locale_session, locale_cookie],
                                 list_transform(coalesce(string_split(accept_language, ','), []),
                                                lambda x: CASE WHEN length(x) > 2 THEN substr(x, 1, 2) ELSE x END),
                                 ['en', 'en']),
                     lambda x: x IS NOT NULL AND list_contains(['en', 'fr', 'de', 'es', 'ru', 'pt-br', 'it', 'pl'], x))[1]
           AS locale
  FROM chat_requests)
SELECT locale, CAST(count(*) AS BIGINT) AS requests FROM c GROUP BY locale
"""

AGENTS_BY_CODE_SQL = """
SELECT r.request_id, r.agent_code, min(a.agent_id) AS agent_id
FROM chat_requests r JOIN agents a ON a.code = r.agent_code
WHERE r.agent_code <> '' AND a.code <> ''
GROUP BY r.request_id, r.agent_code
"""
