"""Serving store table definitions shared by multiple jobs."""

from kithnet import schemas
from kithnet.schemas import DOUBLE, LONG, TEXT, TIME, columns
from kithnet.sources.store import Table

PROFILES = Table("users", schemas.SERVING_USERS, key=("user_id",))
RECOMMENDATIONS = Table(
    "recommendations",
    schemas.SERVING_RECOMMENDATIONS,
    key=("user_id", "recommended_user_id"),
    deletable=True,
)
ENGAGEMENTS = Table("engagements", schemas.ENGAGEMENTS)
INFLUENCE_SCORES = Table("influence_scores", schemas.INFLUENCE_SCORES)

_EVENT = {field.name: field.dataType for field in schemas.EDGE_EVENTS}

# `applied_to` is the store version that the event's batch was computed against.
APPLIED_EVENTS = Table(
    "applied_events", columns(**_EVENT, share=DOUBLE, applied_to=LONG)
)
REJECTED_EVENTS = Table("rejected_events", columns(**_EVENT, status=TEXT))
STALE_KEYS = Table(
    "stale_keys", columns(cache_key=TEXT, invalidations=LONG, last_invalidated_at=TIME)
)
