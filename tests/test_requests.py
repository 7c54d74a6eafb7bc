"""Chat-request jobs against reference SQL, and hand-built cases."""

from __future__ import annotations

import base64

import pytest

from palaver.operators import requests as rq
from palaver.plans import requests
from tests.conftest import ODD, assert_same, duck, make

CASES = [
    (requests.resolve_identities, rq.RESOLVE_IDENTITIES_SQL),
    (requests.locale_demand, rq.LOCALE_DEMAND_SQL),
    (requests.agents_by_code, rq.AGENTS_BY_CODE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, con, job, sql):
    assert_same(job(spark, root), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, job, sql):
    assert_same(job(spark, ODD), duck(ODD), sql)


def _requests(spark, rows):
    cols = ("request_id bigint, requested_at bigint, user_id string, thread_id bigint, group_id bigint, "
            "agent_code string, user_agent string, remote_addr string, forwarded_for string, remote_host string, "
            "name_cookie string, name_param string, locale_param string, locale_session string, "
            "locale_cookie string, accept_language string")
    names = [c.split()[0] for c in cols.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], cols)


def test_identity_rules(spark):
    # Made-up visitor names, cookies and addresses for the test.
    cookie = base64.b64encode("Jürgen?>".encode()).decode().translate(str.maketrans("+/=", "-_,"))
    df = _requests(spark, [
        dict(request_id=1, user_id="u1", remote_addr="10.0.0.1", forwarded_for="10.0.0.2", name_cookie=cookie),
        dict(request_id=2, user_id="u2", remote_addr="10.0.0.1", forwarded_for="10.0.0.1", name_param="Ann"),
        dict(request_id=3, user_id="u3", remote_addr="::1", remote_host="host.example", name_cookie="!!!"),
    ])
    got = {r.request_id: r for r in rq.resolve_identities(df, "{name}/{id}/{addr}").collect()}
    assert got[1].address == "10.0.0.1 (10.0.0.2)" and got[1].name == "Jürgen?>" and got[1].ip == "10.0.0.1"
    assert got[2].address == "10.0.0.1" and got[2].display_name == "Ann/u2/10.0.0.1"
    assert got[3].name == "Guest" and got[3].ip is None


def test_locale_fallbacks(spark):
    df = _requests(spark, [
        dict(request_id=1, locale_param="xx", accept_language="fr-CA,de;q=0.8"),
        dict(request_id=2, locale_cookie="DE", accept_language=" de,ru"),
        dict(request_id=3, accept_language="*"),
        dict(request_id=4, locale_session="pt-br")])
    got = {r.locale: r.requests for r in rq.locale_demand(df).collect()}
    assert got == {"fr": 1, "ru": 1, "en": 1, "pt-br": 1}


def test_offered_groups(spark):
    groups = make(spark, "agent_groups", [
        dict(group_id=1, parent_id=None, local_name="R", common_name="", local_description="",
             common_description="", weight=0),
        dict(group_id=2, parent_id=1, local_name="C", common_name="", local_description="",
             common_description="", weight=1),
        dict(group_id=3, parent_id=1, local_name="D", common_name="", local_description="",
             common_description="", weight=0),
        dict(group_id=4, parent_id=None, local_name="Z", common_name="", local_description="",
             common_description="", weight=5)])
    now = 1777593600
    agents = make(spark, "agents", [dict(agent_id=1, login="a", local_name="", common_name="",
                                         last_seen_at=now - 5, status=0),
                                    dict(agent_id=2, login="b", local_name="", common_name="",
                                         last_seen_at=0, status=0)])
    memberships = spark.createDataFrame([(2, 1), (3, 2), (1, 2), (4, 2)], "group_id bigint, agent_id bigint")
    req = _requests(spark, [dict(request_id=1), dict(request_id=2, group_id=1), dict(request_id=3, group_id=2)])
    got = sorted((r.request_id, r.position, r.group_id, r.selected)
                 for r in rq.offered_groups(req, groups, memberships, agents, now).collect())
    assert got == [(1, 1, 1, False), (1, 2, 3, False), (1, 3, 2, True), (1, 4, 4, False),
                   (2, 1, 1, True), (2, 2, 3, False), (2, 3, 2, False)]


def test_route_requests_covers_every_row(spark, root):
    out = requests.route_requests(spark, root)
    n = spark.read.parquet(f"{root}/chat_requests.parquet").count()
    rows = out.collect()
    assert len(rows) == n and {r.decision for r in rows} <= set(rq.DECISIONS)


OLD_HEADER = "Mozilla/4.0 (compatible; MSIE 4.01; Windows 98)"
NEW_HEADER = "Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36"

# Made-up requests: what each asks, then the expected decision, reopened thread, invitation and reserved agent.
ROUTES = {
    "old browser": (dict(user_agent=OLD_HEADER), ("old_browser", None, None, None)),
    "live thread": (dict(thread_id=1), ("reopen", 1, None, None)),
    "silent thread": (dict(thread_id=2), ("survey", None, None, None)),
    "closed thread": (dict(thread_id=3), ("survey", None, None, None)),
    "department away": (dict(group_id=2), ("leave_message", None, None, None)),
    "department staffed": (dict(group_id=1), ("survey", None, None, None)),
    "unknown department": (dict(group_id=99), ("survey", None, None, None)),
    "busy address": (dict(agent_code="anna", remote_addr="10.0.0.9"), ("connection_limit", None, None, None)),
    "invited": (dict(user_id="guest"), ("accept_invitation", None, 4, None)),
    "agent online": (dict(agent_code="anna"), ("new_thread", None, None, 1)),
    "agent away": (dict(agent_code="bert"), ("new_thread", None, None, None)),
    "unknown agent": (dict(agent_code="ANNA"), ("survey", None, None, None)),
    # Where several rules apply, the first one counts.
    "old browser, live thread": (dict(user_agent=OLD_HEADER, thread_id=1), ("old_browser", None, None, None)),
    "live thread, department away": (dict(thread_id=1, group_id=2), ("reopen", 1, None, None)),
    "department away, invited": (dict(group_id=2, user_id="guest"), ("leave_message", None, None, None)),
    "busy address, no code": (dict(remote_addr="10.0.0.9"), ("survey", None, None, None)),
    "busy address, invited": (dict(user_id="guest", remote_addr="10.0.0.9"), ("connection_limit", None, None, None)),
    "invited, agent online": (dict(user_id="guest", agent_code="anna"), ("accept_invitation", None, 4, None)),
}


@pytest.fixture(scope="module")
def routing(spark):
    now = 1777593600
    named = dict(common_name="", local_description="", common_description="", weight=0)
    busy = dict(address="10.0.0.9", user_ping_at=now - 5)
    return dict(
        threads=make(spark, "threads", [
            dict(thread_id=1, state=2, user_ping_at=now - 20), dict(thread_id=2, state=2, user_ping_at=now - 9000),
            dict(thread_id=3, state=3, user_ping_at=now - 20),
            dict(thread_id=4, state=6, invitation_state=1, user_id="guest", created_at=now - 10, user_ping_at=now),
            dict(thread_id=5, state=2, **busy), dict(thread_id=6, state=0, **busy)]),
        agents=make(spark, "agents", [
            dict(agent_id=1, login="a", local_name="Anna", common_name="", last_seen_at=now - 5, status=0, code="anna"),
            dict(agent_id=2, login="b", local_name="Bert", common_name="", last_seen_at=now - 900, status=0, code="bert")]),
        groups=make(spark, "agent_groups", [dict(group_id=1, parent_id=None, local_name="Sales", **named),
                                            dict(group_id=2, parent_id=None, local_name="Repairs", **named)]),
        memberships=spark.createDataFrame([(1, 1), (2, 2)], "group_id bigint, agent_id bigint"),
        visitors=make(spark, "visitors", [dict(visitor_id=1, user_id="guest", first_seen_at=0, last_seen_at=now,
                                               thread_id=4)]))


def _routed(spark, routing, **options):
    asked = [dict(request_id=i, **{"user_id": f"u{i}", "user_agent": NEW_HEADER, "remote_addr": "10.0.0.1", **asks})
             for i, (asks, _) in enumerate(ROUTES.values())]
    rows = rq.route_requests(_requests(spark, asked), **routing, **{"max_connections": 2, **options}).collect()
    assert len(rows) == len(ROUTES)
    got = {r.request_id: (r.decision, r.reopened_thread, r.invitation_thread, r.reserved_agent_id) for r in rows}
    return {name: got[i] for i, name in enumerate(ROUTES)}


def test_each_routing_rule(spark, routing):
    got = _routed(spark, routing)
    assert got == {name: expected for name, (_, expected) in ROUTES.items()}
    assert {decision for decision, *_ in got.values()} == set(rq.DECISIONS)


def test_routing_options(spark, routing):
    got = _routed(spark, routing, survey=False, max_connections=0, tracking_enabled=False, groups_enabled=False)
    assert got["silent thread"][0] == got["invited"][0] == got["busy address"][0] == "new_thread"
    assert got["department away"][0] == "new_thread"  # departments are off, and somebody is there
    away = {**routing, "agents": routing["agents"].filter("agent_id = 2")}
    assert {_routed(spark, away, groups_enabled=on)["agent away"][0] for on in (True, False)} == {"leave_message"}
