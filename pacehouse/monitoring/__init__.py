"""Pipeline monitoring reports for late, missing, blocked or incorrect data."""
