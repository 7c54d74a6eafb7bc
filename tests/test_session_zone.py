"""Results do not depend on the session's time zone: times are Unix seconds in UTC."""

from __future__ import annotations


def test_transcript_zone_parameter(spark, root):
    from tests.conftest import make
    from palaver.operators import history as h
    threads = make(spark, "threads", [dict(thread_id=1)])
    msgs = make(spark, "messages", [dict(message_id=1, thread_id=1, kind=4, text="x", created_at=1767268800)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert h.export_transcripts(threads, msgs, tz="Europe/Berlin").first().transcript == "13:00:00 x\n"
        assert h.export_transcripts(threads, msgs).first().transcript == "12:00:00 x\n"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
