"""Rule-based classification of events and of their measured price impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketshock.functions.text import nan_to_null

#: Ordered keyword rules for event classes: the first rule whose keyword is a
#: substring of the lower-cased event type wins; no match (or null) is "Other".
EVENT_CLASS_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("release",), "Release"),
    (("trailer", "screenshot", "gameplay", "reveal"), "Trailer/Reveal"),
    (("delay",), "Delay"),
    (("acquisition", "m&a", "codemasters", "zynga"), "Corporate Event"),
    (("earn",), "Earnings"),
    (("lawsuit", "scandal", "controversy"), "Controversy"),
    (("leak",), "Leak"),
    (("hype", "announce", "confirm"), "Major Announcement"),
)

#: Class given when no rule matches.
OTHER_CLASS = "Other"

#: All event classes, in rule order, "Other" last.
EVENT_CLASSES = tuple(label for _, label in EVENT_CLASS_RULES) + (OTHER_CLASS,)


def classify_event_type(c: Column | str,
                        rules: Sequence[tuple[Sequence[str], str]] = EVENT_CLASS_RULES,
                        default: str = OTHER_CLASS) -> Column:
    """Event class of a free-text event type by ordered substring rules."""
    text = F.lower(F.col(c) if isinstance(c, str) else c)
    out = None
    for keywords, label in rules:
        cond = None
        for kw in keywords:
            hit = text.contains(kw)
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return F.lit(default) if out is None else F.coalesce(out.otherwise(default), F.lit(default))


#: Impact thresholds on the absolute CAR around the event: above HIGH is
#: "High", above MEDIUM is "Medium", anything else "Low". Both are strict.
HIGH_THRESHOLD = 0.03
MEDIUM_THRESHOLD = 0.01


def impact_label(car: Column | str, high: float = HIGH_THRESHOLD,
                 medium: float = MEDIUM_THRESHOLD) -> Column:
    """High, Medium or Low by the absolute CAR; null and NaN are Low.

    NaN is mapped to null first because Spark orders NaN above every number,
    so ``abs(NaN) > 0.03`` would be true.
    """
    a = F.abs(nan_to_null(car))
    return (F.when(a > high, "High")
            .when(a > medium, "Medium")
            .otherwise("Low"))
