"""Small random input tables with a high rate of edge cases.

All data is synthetic, including the deliberately corrupted JSON and Parquet. Values are sampled from short
lists, so ties, nulls, duplicates and boundary values are frequent. Keys are skewed: one athlete, one id and one
file each account for about a third of the rows.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa

from tests.support import (
    add_file,
    parse_utc,
    audit_event,
    to_json_line,
    to_parquet_bytes,
)

_DAYS = (
    "2022-12-31",
    "2023-02-27",
    "2023-11-04",
    "2023-12-30",
    "2024-01-06",
    "2024-02-28",
    "2024-03-09",
)
_SECONDS = (
    0,
    0,
    0.5,
    30,
    60,
    60.000001,
    120,
    600,
    1200,
    1200.5,
    1800,
    3600,
    3660,
    86399.999999,
)
_DISTANCES = (
    0.0,
    -2675.0,
    4.9,
    2675.0,
    4850.0,
    4849.9,
    5000.0,
    5154.6,
    7005.0,
    10000.0,
    21097.5,
    42195.0,
    9.9e8,
)
_DURATIONS = (0, -600, 1, 60, 600, 600, 1800, 1800, 3725, 200_000)
_POINTS = (
    *[
        (51.5 + north / 256, -0.002 + east / 256)
        for north, east in [(0, 0), (0, 0), (0, 1), (1, 2), (2, 1), (4, 1)]
    ],
    *[
        (-33.9, 179.9995),
        (-33.9, -179.9995),
        (90.0, 180.0),
        (0.0, 5.0),
        (0.0, 0.0),
        (95.0, 10.0),
        (None, 3.0),
    ],
)
_FILES_PER_TABLE = 3


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "raw_activities": generator.with_copies(
            [generator.record() for _ in range(900)]
        ),
        "activities": generator.with_copies(
            [generator.activity(ids=200) for _ in range(500)]
        ),
        "staged_activities": generator.with_copies(
            [generator.activity(ids=400) | generator.file() for _ in range(300)]
        ),
        "sync_states": [
            generator.state(athlete_id) for athlete_id in (1, *range(4, 45))
        ],
        "webhook_events": generator.with_copies(
            [generator.call(message_id) for message_id in range(600)]
        ),
        "file_events": generator.with_copies(
            [generator.notice(event_id) for event_id in range(60)]
        ),
        "audit_events": generator.with_copies(
            [generator.audit_event(event_id) for event_id in range(80)]
        ),
        "landed_lines": [generator.line(line_id) for line_id in range(200)],
        "legacy_files": [generator.legacy_file(file_id) for file_id in range(20)],
    }
    for table_name, rows in tables.items():
        generator.shuffle(rows)
        for part in range(_FILES_PER_TABLE):
            add_file(folder, table_name, rows[part::_FILES_PER_TABLE])
    return folder


class _EdgeCaseGenerator(Random):
    def maybe(self, *choices, nulls: float = 0.1):
        return None if self.random() < nulls else self.choice(choices)

    def skewed(self, cardinality: int, hot: int = 1) -> int:
        return hot if self.random() < 1 / 3 else self.randint(1, cardinality)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 10

    def instant(self) -> datetime:
        return parse_utc(self.choice(_DAYS)) + timedelta(
            days=self.randrange(3), seconds=self.choice(_SECONDS)
        )

    def file(self) -> dict:
        return {
            "file_name": f"{self.skewed(25, hot=17)}/activity{self.choice(['', '', 'Z', 'é'])}.parquet"
        }

    def damaged(self, text: str) -> str | None:
        malformed_variants = (
            None,
            "",
            " ",
            "null",
            "7",
            f"[{text}]",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            text * 2,
        )
        return (
            self.choice(malformed_variants)
            if self.random() < 0.15
            else self.choice((text, f" {text}\n"))
        )

    def record(self) -> dict:
        athlete_id = self.skewed(40)
        # Only some athletes have incomplete records, so that the other batches pass extract validation.
        null_rate = 0.05 if athlete_id % 4 == 0 else 0
        return dict(
            id=self.maybe(self.skewed(600, hot=333), nulls=null_rate),
            athlete_id=athlete_id,
            distance=self.maybe(*_DISTANCES, nulls=null_rate),
            elapsed_time=self.maybe(
                *(_DURATIONS if athlete_id % 7 else [0]), nulls=null_rate
            ),
            elev_high=self.maybe(10.0, 30.0),
            elev_low=self.maybe(5.0, 20.0),
            total_elevation_gain=self.maybe(0.0, 0.05, 15.55, 42.0, nulls=null_rate),
            average_speed=self.maybe(0.0, 2.5, 3.0, nulls=null_rate),
            max_speed=self.maybe(2.0, 4.0, nulls=null_rate),
            start_latlng=self.maybe(dict(zip(("lat", "lon"), self.choice(_POINTS)))),
            end_latlng=self.maybe(dict(zip(("lat", "lon"), self.choice(_POINTS)))),
            average_cadence=self.maybe(80.0),
            start_date=self.maybe(self.instant(), nulls=0.02),
            name=self.maybe(
                "Run", "run", "Caf\u00e9", "Cafe\u0301", '"\n', "\uffee", "\U0001f3c3"
            ),
            sport_type=self.maybe("Run", " RUN ", "Ride", "\tWalk", "", "  "),
            fetched_at=self.instant(),
        )

    def activity(self, ids: int) -> dict:
        start = self.maybe(self.instant())
        duration = self.maybe(*_DURATIONS)
        end = start + timedelta(seconds=duration) if start and duration else None
        return dict(
            zip(("start_latitude", "start_longitude"), self.choice(_POINTS)),
            **dict(zip(("end_latitude", "end_longitude"), self.choice(_POINTS))),
            id=self.skewed(ids, hot=ids),
            athlete_id=self.skewed(38),
            distance=self.maybe(*_DISTANCES),
            time=duration,
            elevation_high=self.maybe(10.0, 30.0),
            elevation_low=self.maybe(5.0, 20.0),
            elevation_gain=self.maybe(-0.25, 0.0, 0.05, 1.15, 15.55, 42.0),
            average_speed=self.maybe(0.0, 2.5, 3.0, 3.1, 8.0),
            maximum_speed=self.maybe(2.0, 4.0),
            average_cadence=None,
            start_datetime=start,
            end_datetime=self.maybe(end, end, end, end, start),
        )

    def state(self, athlete_id: int) -> dict:
        tz = timezone(timedelta(minutes=self.choice((0, 0, 330, -480))))
        watermark = self.instant().astimezone(tz).isoformat()
        if athlete_id == 1:
            return dict(
                athlete_id=1, document='{"last_activity_dt": "2023-01-01T00:00:00Z"}'
            )
        value = (
            self.choice((None, "never", 7, watermark[:10], watermark[:19]))
            if self.random() < 0.15
            else watermark
        )
        return dict(
            athlete_id=athlete_id,
            document=self.damaged(json.dumps({"last_activity_dt": value, "other": 1})),
        )

    def call(self, message_id: int) -> dict:
        updates = (
            {},
            {"title": "a"},
            {"title": 'é "b"'},
            {"title": 5},
            {"type": "Run"},
            "title",
            [{"title": "c"}],
        )
        payload = {
            "object_type": self.maybe(*["activity"] * 6, "athlete", "Activity"),
            "aspect_type": self.maybe(
                "create",
                "create",
                "update",
                "update",
                "delete",
                "create ",
                1,
                ["create"],
            ),
            "object_id": self.maybe(
                *[self.skewed(400, hot=333)] * 6, 200, "333", 333.0, 2**70
            ),
            "event_time": self.maybe(
                *[int(self.instant().timestamp())] * 5, "5", 1.5, True
            ),
            "updates": self.maybe(
                *updates, {"authorized": "false"}, {"authorized": False}
            ),
        }
        text = json.dumps(
            {key: value for key, value in payload.items() if self.random() > 0.03}
        )
        text = self.damaged(
            text.replace("te", "t\\u0065") if self.random() < 0.1 else text
        )
        body = (
            None
            if text is None
            else text.encode().replace(b'"a"', self.choice((b'"a"', b'"\xff"')))
        )
        return dict(
            message_id=message_id,
            athlete_id=self.skewed(30),
            published_at=self.instant(),
            payload=body,
        )

    def notice(self, event_id: int) -> dict:
        file_name = self.file()["file_name"]
        notified_name = self.maybe(file_name, file_name, file_name, f"{file_name} ")
        return dict(
            event_id=event_id,
            arrived_at=self.instant(),
            bucket=self.maybe("staging"),
            name=notified_name,
        )

    def audit_event(self, event_id: int) -> dict:
        event = audit_event(
            event_id,
            (self.instant() - timedelta(days=1)).isoformat(),
            self.choice(
                ["load_job_completed"] * 4
                + ["query_job_completed", "load_job_completed "]
            ),
            jobId=self.maybe("job", 3),
            tableId=self.maybe("activities", "Activities", 3),
            error=self.choice((None, None, None, {}, "quota", False)),
        )
        return event | dict(
            body=self.damaged(event["body"]),
            method_name=self.maybe(event["method_name"]),
        )

    def line(self, line_id: int) -> dict:
        fields = self.record()
        if self.random() < 0.4:
            invalid_values = (
                None,
                "7",
                7,
                7.5,
                2**40,
                True,
                [],
                {},
                {"lat": "1"},
                "2023-02-30T10:00:00Z",
                "2023-02-03T10:00",
            )
            fields[self.choice(list(fields))] = self.choice(invalid_values)
        text = self.damaged(to_json_line(fields))
        return dict(
            line_id=line_id,
            athlete_id=self.skewed(40),
            file_name="day.jsonl",
            line=text,
        )

    def legacy_file(self, file_id: int) -> dict:
        ids = [
            self.maybe(self.skewed(400, hot=333), nulls=0.05)
            for _ in range(self.randrange(6))
        ]
        content = to_parquet_bytes(
            id=pa.array(ids, self.choice((pa.int64(), pa.float64()))),
            start_datetime=pa.array(
                [self.instant() for _ in ids],
                pa.timestamp(self.choice(("ns", "us")), "UTC"),
            ),
        )
        content = content[:-9] if self.random() < 0.1 else content
        return dict(
            file_id=file_id,
            athlete_id=self.skewed(40),
            file_name="old.parquet",
            content=content,
        )
