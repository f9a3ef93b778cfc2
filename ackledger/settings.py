"""Settings file parsing for the reconciliation job. See ``examples/`` for commented samples."""

import tomllib
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from ackledger.schemas import LOCK_TYPE
from ackledger.sources.topic import Topic
from ackledger.storage.database import Database
from ackledger.storage.targets import Location
from ackledger.streaming.runtime import StreamRun
from ackledger.streaming.windows import ARRIVAL_CLOCK, WALL_CLOCK, Windowing


@dataclass(frozen=True)
class Rules:
    """Rules for applying accepted acks.

    ``reapply_on_expiry`` reapplies each ack when its window expires, which recovers acks that arrived
    before their log row. ``as_of_event`` hides log rows from events that precede their creation, so a
    replay sees the log as a live run would have.
    """

    lock_type: int = LOCK_TYPE
    reapply_on_expiry: bool = True
    as_of_event: bool = False


@dataclass(frozen=True)
class Resume:
    """Settings for resuming from a consumer group's offsets, stored in a `COMMITTED_OFFSETS` table."""

    commits_path: str
    group_id: str


@dataclass(frozen=True)
class JobSettings:
    """Settings for the reconciliation job. The repr omits secrets and is safe to log."""

    source: Topic
    sync_log: Location
    machines: Location
    run: StreamRun
    windows: Windowing = Windowing()
    rules: Rules = Rules()
    resume: Resume | None = None

    def __post_init__(self) -> None:
        if self.rules.as_of_event and self.sync_log.database:
            raise ValueError(
                "as_of_event is for replays into a stored copy of the log, not for a database"
            )


def load_settings(path: str | Path) -> JobSettings:
    """Read a TOML file with one section per field of `JobSettings`. Raises ValueError if it is incomplete."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    unknown_sections = sections.keys() - JobSettings.__dataclass_fields__.keys()
    if unknown_sections:
        raise ValueError(f"unknown sections: {', '.join(sorted(unknown_sections))}")
    source = _parse_section("source", Topic, sections.get("source", {}))
    default_clock = ARRIVAL_CLOCK if source.path else WALL_CLOCK
    return JobSettings(
        source=source,
        sync_log=_parse_location("sync_log", sections.get("sync_log", {})),
        machines=_parse_location("machines", sections.get("machines", {})),
        run=_parse_section("run", StreamRun, sections.get("run", {})),
        windows=_parse_section(
            "windows", Windowing, {"clock": default_clock} | sections.get("windows", {})
        ),
        rules=_parse_section("rules", Rules, sections.get("rules", {})),
        resume=(
            _parse_section("resume", Resume, sections["resume"])
            if "resume" in sections
            else None
        ),
    )


def _parse_location(name: str, values: dict[str, Any]) -> Location:
    location_args = {
        key: value for key, value in values.items() if key in ("path", "table")
    }
    connection_args = {
        key: value for key, value in values.items() if key not in location_args
    }
    if connection_args:
        location_args["database"] = _parse_section(name, Database, connection_args)
    return _parse_section(name, Location, location_args)


def _parse_section(name: str, section_cls: type, values: dict[str, Any]) -> Any:
    try:
        return section_cls(**values)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"[{name}]: {exc}") from None
