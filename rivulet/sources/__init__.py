"""Reading logs, changelogs and undecoded payloads."""
