"""Text predicates and normalisations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value marker written in hand-maintained sensor maps.
MISSING_MARKERS = ("NA", "")

# Exactly one "@", no white space, at least one character before it, and a
# domain holding a dot that is neither its first nor its last character.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def null_if_missing_marker(text: Column) -> Column:
    """NULL where the text is a missing marker (``NA`` or empty), else the text unchanged."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def email_is_malformed(email: Column) -> Column:
    """True for a non-NULL email that breaks the address rule; NULL stays NULL."""
    return ~email.rlike(EMAIL_PATTERN)
