"""DataFrame operators over RSVPs, changelogs, history and current tables."""
