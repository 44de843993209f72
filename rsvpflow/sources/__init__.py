"""Where RSVP data comes from: landed tables, raw feed frames and logs."""

from rsvpflow.sources.frames import (frame_parse_rejects, parse_rsvps, read_json_lines,
                                     text_frames)
from rsvpflow.sources.logs import (land_ordered_log, latest_mark, read_log, read_log_stream,
                                   tail_log)
from rsvpflow.sources.jdbc import read_jdbc
from rsvpflow.sources.tables import read_table

__all__ = ["frame_parse_rejects", "parse_rsvps", "read_json_lines", "text_frames",
           "land_ordered_log", "latest_mark", "read_log", "read_log_stream", "tail_log", "read_table", "read_jdbc"]
