"""The conversation state machine: applies one recorded action to a thread's state.

States: 0 queue, 1 waiting, 2 chatting, 3 closed, 4 loading, 5 left, 6 invited.
Invitation states: 0 none, 1 wait, 2 accepted, 3 rejected, 4 ignored.
An action whose guard fails changes nothing. Every change bumps the revision and
the modification time; plain pings only move the ping times.

Conversations also end by themselves: an invitation nobody answers, and a chat in which
neither side is heard of. Both take effect at the second their time runs out, before any
later action.
"""

from __future__ import annotations

QUEUE, WAITING, CHATTING, CLOSED, LOADING, LEFT, INVITED = 0, 1, 2, 3, 4, 5, 6
NOT_INVITED, WAIT, ACCEPTED, REJECTED, IGNORED = 0, 1, 2, 3, 4
PING_TIMEOUT = 30
LIFETIME = 600
INVITATION_LIFETIME = 60

# Catalogue keys of the system notices the state machine writes.
NOTICE_KEYS = ["chat.came.from", "chat.wait", "chat.requested_operator.offline", "chat.left_message.email", "chat.left_message",
               "chat.visitor.invitation.sent", "invitation.message", "chat.visitor.invitation.accepted",
               "chat.visitor.invitation.rejected", "chat.visitor.invitation.canceled",
               "chat.visitor.invitation.ignored",
               "chat.status.operator.dead", "chat.status.operator.changed", "chat.status.operator.returned",
               "chat.status.operator.joined", "chat.status.operator.redirect", "chat.status.operator.left",
               "chat.status.user.dead", "chat.status.user.changedname", "chat.status.user.reopenedthread",
               "chat.status.user.left", "message"]

# Marks a chat closed after silence. Nobody is told, so it has no message kind.
SILENCE = "silence"

THREAD_FIELDS = ("thread_id", "user_id", "user_name", "agent_id", "next_agent_id", "group_id", "state",
                 "invitation_state", "revision", "created_at", "started_at", "modified_at", "closed_at",
                 "user_ping_at", "agent_ping_at", "user_typing", "agent_typing", "shown_message_id",
                 "message_count")
NOTICE_FIELDS = ("thread_id", "action_id", "seq", "noted_at", "kind", "key", "text")


def new_thread(thread_id: int, user_id: str | None, at: int) -> dict:
    return dict(thread_id=thread_id, user_id=user_id, user_name="Guest", agent_id=0, next_agent_id=0,
                group_id=None, state=None, invitation_state=NOT_INVITED, revision=0, created_at=at,
                started_at=0, modified_at=at, closed_at=0, user_ping_at=0, agent_ping_at=0,
                user_typing=False, agent_typing=False, shown_message_id=0, message_count=0)


def _open(t: dict) -> bool:
    return t["state"] not in (CLOSED, LEFT)


def can_reopen(t: dict, now: int, lifetime: int = LIFETIME) -> bool:
    if not _open(t) or t["state"] is None:
        return False
    if lifetime and abs(now - t["user_ping_at"]) > lifetime and abs(now - t["agent_ping_at"]) > lifetime:
        return False
    return True


def ends_at(t: dict) -> int | None:
    """The last second in which the thread can go on as it is; None when it isn't under way."""
    if t["state"] is None or not _open(t):
        return None
    if t["state"] == INVITED and t["invitation_state"] == WAIT:
        return t["created_at"] + INVITATION_LIFETIME
    return max(t["created_at"], t["user_ping_at"], t["agent_ping_at"]) + LIFETIME


def expire(t: dict, now: int, notes: list) -> None:
    """Close the thread if its time ran out before ``now``."""
    end = ends_at(t)
    if end is None or end >= now:
        return
    kind, key = None, SILENCE
    if t["state"] == INVITED and t["invitation_state"] == WAIT:
        t["invitation_state"] = IGNORED
        kind, key = 3, "chat.visitor.invitation.ignored"
    t["state"], t["closed_at"], t["modified_at"] = CLOSED, end, end
    t["revision"] += 1
    notes.append(dict(thread_id=t["thread_id"], action_id=None, seq=len(notes), noted_at=end, kind=kind, key=key,
                      text=None))


def apply(t: dict, a: dict, notes: list) -> dict:
    """Apply action ``a`` to thread ``t`` (in place); notices are appended to ``notes``."""
    now, act, actor = a["acted_at"], a["action"], a["agent_id"] or 0
    before = (t["state"], t["invitation_state"], t["agent_id"], t["next_agent_id"], t["group_id"],
              t["user_name"], t["started_at"], t["closed_at"], t["shown_message_id"], t["message_count"])

    def note(kind, key, text=None):
        notes.append(dict(thread_id=t["thread_id"], action_id=a["action_id"], seq=len(notes), noted_at=now,
                          kind=kind, key=key, text=text))

    state = t["state"]
    if act == "start":
        if state != INVITED:
            t["state"] = LOADING
            t["next_agent_id"] = a["target_id"] if a.get("target_known") else 0
            note(3, "chat.came.from")
            if a.get("target_name") is None or a.get("target_known"):
                note(4, "chat.wait")
            else:
                note(4, "chat.requested_operator.offline", a["target_name"])
    elif act == "leave_message":
        if a.get("text") and "@" in a["text"]:
            t["state"], t["closed_at"] = LEFT, now
            note(3, "chat.left_message.email", a["text"])
            note(1, "chat.left_message", a["text"])
    elif act == "invite":
        if not (state == INVITED and t["invitation_state"] == WAIT):
            t["state"], t["invitation_state"], t["agent_id"] = INVITED, WAIT, actor
            note(3, "chat.visitor.invitation.sent")
            note(2, "invitation.message", a.get("text"))
    elif act in ("accept", "reject"):
        if state == INVITED and t["invitation_state"] == WAIT:
            if act == "accept":
                t["invitation_state"], t["state"], t["started_at"] = ACCEPTED, CHATTING, now
                note(3, "chat.visitor.invitation.accepted")
            else:
                t["invitation_state"], t["state"], t["closed_at"] = REJECTED, CLOSED, now
                note(3, "chat.visitor.invitation.rejected")
    elif act == "visitor_ping":
        if state == LOADING:
            t["state"] = QUEUE
        elif t["agent_ping_at"] and now - t["agent_ping_at"] > PING_TIMEOUT:
            t["agent_ping_at"] = 0
            if state == CHATTING:
                t["state"], t["next_agent_id"] = WAITING, 0
                note(5, "chat.status.operator.dead")
        t["user_ping_at"], t["user_typing"] = now, bool(a.get("typing"))
    elif act == "agent_ping":
        if state == WAITING and actor and actor in (t["next_agent_id"], t["agent_id"]):
            changed = actor == t["next_agent_id"] and actor != t["agent_id"]
            t["state"], t["agent_id"], t["next_agent_id"] = CHATTING, actor, 0
            note(6, "chat.status.operator.changed" if changed else "chat.status.operator.returned")
        if t["user_ping_at"] and now - t["user_ping_at"] > PING_TIMEOUT:
            t["user_ping_at"] = 0
            note(3, "chat.status.user.dead")
        t["agent_ping_at"], t["agent_typing"] = now, bool(a.get("typing"))
    elif act == "take":
        if state in (QUEUE, LOADING, WAITING) or (state == CHATTING and t["agent_id"] != actor):
            if state in (QUEUE, LOADING):
                key = "chat.status.operator.joined"
            elif state == WAITING and t["agent_id"] == actor:
                key = "chat.status.operator.returned"
            else:
                key = "chat.status.operator.changed"
            t["state"], t["agent_id"], t["next_agent_id"] = CHATTING, actor, 0
            if not t["started_at"]:
                t["started_at"] = now
            note(6, key)
    elif act == "redirect_group":
        if state == CHATTING:
            t["state"], t["group_id"], t["agent_id"], t["next_agent_id"] = WAITING, a["target_id"], 0, 0
            note(6, "chat.status.operator.redirect")
    elif act == "redirect_agent":
        if state == CHATTING:
            t["state"], t["next_agent_id"], t["agent_id"] = WAITING, a["target_id"], 0
            if t["group_id"] and t["group_id"] not in (a.get("target_groups") or ()):
                t["group_id"] = None
            note(6, "chat.status.operator.redirect")
    elif act == "post":
        if a["by_visitor"] or (actor and actor == t["agent_id"]):
            if a["by_visitor"]:
                t["message_count"] += 1
                if not t["shown_message_id"]:
                    t["shown_message_id"] = a["action_id"]
            note(1 if a["by_visitor"] else 2, "message", a.get("text"))
    elif act == "rename":
        if a.get("text") is not None and a["text"] != t["user_name"]:
            t["user_name"] = a["text"]
            note(6, "chat.status.user.changedname", a["text"])
    elif act == "reopen":
        if can_reopen(t, now):
            if state == WAITING:
                t["next_agent_id"] = 0
            note(6, "chat.status.user.reopenedthread")
    elif act == "close":
        if a["by_visitor"] or (actor and actor == t["agent_id"]):
            if state != CLOSED:
                t["state"], t["closed_at"] = CLOSED, now
            if not a["by_visitor"] and state == INVITED:
                note(3, "chat.visitor.invitation.canceled")
            else:
                note(6, "chat.status.user.left" if a["by_visitor"] else "chat.status.operator.left")
    after = (t["state"], t["invitation_state"], t["agent_id"], t["next_agent_id"], t["group_id"],
             t["user_name"], t["started_at"], t["closed_at"], t["shown_message_id"], t["message_count"])
    if after != before:
        t["revision"] += 1
        t["modified_at"] = now
    return t


def fold(thread_id: int, actions: list[dict], t: dict | None = None,
         until: int | None = None) -> tuple[dict | None, list[dict]]:
    """Apply ``actions`` (already in (acted_at, action_id) order) to a thread state.

    With ``until``, the thread also ends if its time runs out before that second.
    """
    notes: list[dict] = []
    for a in actions:
        if t is None:
            t = new_thread(thread_id, a.get("user_id"), a["acted_at"])
        expire(t, a["acted_at"], notes)
        apply(t, a, notes)
    if t is not None and until is not None:
        expire(t, until, notes)
    return t, notes
