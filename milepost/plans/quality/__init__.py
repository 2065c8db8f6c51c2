"""Quality checks beyond constraints: duplicates, spelling variants, missing readings, late data."""
