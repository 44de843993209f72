"""Column expressions: response flags, initials, JSON encoding and checks."""

from rsvpflow.functions.flags import equals_flag, response_flags
from rsvpflow.functions.json_codec import JsonChecks, encode_json
from rsvpflow.functions.text import first_initial, name_initials, trim_white_space

__all__ = ["equals_flag", "response_flags", "encode_json", "JsonChecks",
           "first_initial", "name_initials", "trim_white_space"]
