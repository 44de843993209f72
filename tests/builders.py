"""Small invented RSVP rows for tests (names, ids and links are made up)."""

from rsvpflow.schemas import RSVP

_UNSET = object()


def rsvp(seq, event_id="e1", response="yes", country="us", topics=(), rsvp_id=_UNSET,
         venue=True, member_name="Ann Lee", member_id="m1", photo=None, group=True,
         event_name="Jazz Night", city="Town", mtime=None, group_id="g1"):
    topic_list = None if topics is None else [
        None if t is None else {"urlkey": "shared-key", "topic_name": t} for t in topics]
    return {
        "seq": seq,
        "rsvp_id": seq + 100 if rsvp_id is _UNSET else rsvp_id,
        "mtime": 1_772_000_000_000 + seq if mtime is None else mtime,
        "response": response, "guests": 0, "visibility": "public",
        "venue": {"venue_name": "Hall", "venue_id": "7", "lon": 1.5, "lat": 2.5} if venue else None,
        "member": {"member_name": member_name, "member_id": member_id, "photo": photo},
        "event": {"event_id": event_id, "event_name": event_name, "event_url": None, "time": None},
        "group": {"group_id": group_id, "group_urlname": "g", "group_name": "Group & \"Friends\"",
                  "group_city": city, "group_lat": 10.0, "group_lon": 20.0, "group_state": None,
                  "group_country": country, "group_topics": topic_list} if group else None,
    }


def rsvps(spark, rows):
    return spark.createDataFrame(rows, RSVP)
