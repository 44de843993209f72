"""RSVP stream analytics on Spark.

A feed of RSVPs (a member answering yes or no to a group's event) is parsed,
tallied per event and per country topic, published as changelogs and history
tables, upserted into keyed current tables, ranked for serving and filtered
into a deduplicated live feed.  Every job is a DataFrame plan, so the same
operator serves a batch table and a Structured Streaming source.
"""

__all__ = ["schemas", "session"]
