"""Deployment settings."""

from dataclasses import dataclass
from datetime import timedelta

from eventloom.functions.times import to_millis


@dataclass(frozen=True)
class Settings:
    """Configuration for start event detection, correlation windows and index routing.

    Attributes:
        application_id: Deployment identifier, under which streams checkpoint their progress.
        start_name: Event name that starts a process. Case-insensitive, but whitespace-sensitive.
        window: Maximum time before or after a start event for an event to be correlated with it.
        lateness: Maximum delay from event time to arrival for a record to be paired in a stream.
        session_gap: Maximum period of inactivity within a session.
        index_prefix: Prefix before the date in daily index names.
        time_zone: Time zone used to derive the date in daily index names.
        flag_starts: Whether to set ``start_event_added`` on a start event's document.
        name_field: Payload field containing the event name, at any nesting depth.
        id_field: Payload field containing the process id, at any nesting depth.
        timestamp_field: Payload field containing the producer timestamp, at any nesting depth.
    """

    application_id: str = "correlator"
    start_name: str = "process_started"
    window: timedelta = timedelta(minutes=40)
    lateness: timedelta = timedelta(minutes=40)
    session_gap: timedelta = timedelta(minutes=40)
    index_prefix: str = "aggregated-info"
    time_zone: str = "UTC"
    flag_starts: bool = False
    name_field: str = "name"
    id_field: str = "bpiId"
    timestamp_field: str = "timestamp"

    @property
    def window_ms(self) -> int:
        return to_millis(self.window)

    @property
    def lateness_ms(self) -> int:
        return to_millis(self.lateness)

    @property
    def fields(self) -> tuple[str, str, str]:
        """The payload fields to extract: name, id and timestamp."""
        return self.name_field, self.id_field, self.timestamp_field
