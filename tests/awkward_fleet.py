"""Synthetic fleet data covering the edge cases that the data model allows.

Values fall on rounding boundaries, period boundaries and clock changes. Names differ only in case
or whitespace, SQL texts are deliberately malformed, and rows are missing, duplicated or late.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from snaptally.model import STATEMENT_COUNTERS
from snaptally.plans.defaults import DETAIL_SQL_ID
from snaptally.sources.schemas import LOOKUP_TABLES, RAW_TABLES

# Name, time zone, error message, and the local time of the first snapshot.
SERVER_SPECS = [
    ("central-repo", None, None, datetime(2024, 4, 6, 9)),
    ("db", "UTC", "", datetime(2024, 4, 7, 9)),
    ("DB", "Australia/Sydney", None, datetime(2024, 4, 6, 20)),
    ("db ", "Europe/Berlin", None, datetime(2024, 3, 30, 22)),
    ("007", "America/Chicago", "", datetime(2024, 3, 9, 2)),
    ("ø/=%20'😀", "Asia/Kolkata", None, datetime(2024, 4, 7, 14)),
    ("", "Europe/Lisbon", " ", datetime(2024, 4, 7, 9)),
]
UNREGISTERED_SERVER = ("stray", datetime(2024, 4, 7, 9))

EVENTS = {
    "read": "User I/O",
    "Read": "User I/O",
    "sync": "Commit",
    "sleep": "Idle",
    "doze": "idle",
    "DB time": "CPU queue",
    "CPU": "Other",
    "unlisted": None,
}
STATISTICS = ["DB time", "CPU used by this session", "db time"]
STATEMENTS = [DETAIL_SQL_ID, "q", "Q", "q ", "", "～", "😀"]
WORDS = [
    "SELECT",
    "É",
    "t1.a2",
    "1.5e3",
    "42",
    "'",
    "''",
    "'a 1'",
    "\n",
    "\t",
    " ",
    " ",
    "-",
]
OPERATIONS = [
    "FULL SCAN",
    "full scan",
    "INDEX SCAN",
    "HASH JOIN",
    "two\nlines",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    return _FleetGenerator(seed).generate()


class _FleetGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.tables: dict[str, list[dict]] = {name: [] for name in RAW_TABLES}

    def generate(self) -> dict[str, list[dict]]:
        self.add(
            "servers",
            server="silent",
            time_zone=None,
            error_message="no route\nto host",
        )
        for server, zone, error, start in SERVER_SPECS:
            self.add("servers", server=server, time_zone=zone, error_message=error)
            self.add_server(server, start)
        self.add_server(*UNREGISTERED_SERVER)
        for name, rows in self.tables.items():
            if name not in LOOKUP_TABLES:
                rows += self.random.choices(rows, k=len(rows) // 5)
            self.random.shuffle(rows)
        return self.tables

    def add(self, table: str, **row) -> None:
        self.tables[table].append(row)

    def one_of(self, *values):
        return self.random.choice(values)

    def happens(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value):
        return None if self.happens(0.06) else value

    def add_server(self, server: str, start: datetime) -> None:
        self.add("current_instance", server=server, dbid=2**32, instance_number=1)
        self.add("command_names", server=server, command_type=1, command_name="SELECT")
        self.add("command_names", server=server, command_type=2, command_name="unknown")
        for event_id, wait_class in enumerate(EVENTS.values()):
            if wait_class:
                self.add(
                    "event_names",
                    server=server,
                    event_id=event_id,
                    wait_class=wait_class,
                )
        for number in (1, 2):
            self.add_instance(
                {"server": server, "dbid": 2**32, "instance_number": number}, start
            )
        self.add_texts(server)
        self.add_plans(server)

    def add_instance(self, instance: dict, time: datetime) -> None:
        startups = [self.add_run(instance, time - timedelta(days=200))]
        totals = defaultdict(int)
        for snap_id in range(1, 45):
            time += timedelta(minutes=self.one_of(*[60] * 9, 30, 30, 180, 0, -60))
            if self.happens(0.07):
                startup = time - timedelta(minutes=self.one_of(0, 20))
                if startup not in startups:
                    startups.append(self.add_run(instance, startup))
                    totals.clear()
            snapshot = {**instance, "snap_id": snap_id}
            if not self.happens(0.06):
                startup = self.one_of(*startups) if self.happens(0.03) else startups[-1]
                self.poll(
                    "snapshots", time, **snapshot, snap_time=time, startup_time=startup
                )
            self.add_time_samples(snapshot, time, totals)
            self.add_cursor_samples(snapshot, time, totals)

    def add_run(self, instance: dict, startup: datetime) -> datetime:
        if not self.happens(0.1):
            self.add(
                "instances",
                **instance,
                startup_time=startup,
                db_name=self.or_null("sales"),
                host_name=self.or_null(
                    self.one_of(*[instance["server"]] * 12, "h1", "H1", "h2")
                ),
                platform_name=self.one_of(
                    "linux", "linux", "linux", "v1", "unknown", None
                ),
                instance_name=self.or_null("one"),
                version=self.one_of("v1", "v1", "v1", "v1 ", None),
            )
        return startup

    def poll(self, table: str, time: datetime, **row) -> None:
        lag = timedelta(hours=self.one_of(0, 0, 0, 0, 0, 3, 30, 400))
        self.add(table, **row, collected_at=time + lag)

    def grown(self, totals: dict, series_key, increment: int) -> int | None:
        totals[series_key] = increment + (
            0 if self.happens(0.03) else totals[series_key]
        )
        return self.or_null(totals[series_key])

    def add_time_samples(self, snapshot: dict, time: datetime, totals: dict) -> None:
        """Add wait and statistic samples whose times increase in multiples of six seconds.

        Three such steps per hour give a rate of 0.005, which is a rounding boundary.
        """
        for event_id, event in enumerate(EVENTS):
            wait_time = self.grown(
                totals, event_id, 6_000_000 * self.one_of(0, 1, 3, 6, 7, 9, 171)
            )
            wait_count = self.grown(totals, (event_id, "waits"), self.one_of(0, 1, 50))
            if not self.happens(0.15):
                self.poll(
                    "wait_counters",
                    time,
                    **snapshot,
                    event_id=self.or_null(event_id),
                    event=event,
                    total_waits=wait_count,
                    time_waited_micro=wait_time,
                )
        for name in STATISTICS:
            increments = (
                (0, 600, 1200, 1203, 2400, 2403, 9000)
                if name == "DB time"
                else (0, 6, 9, 400)
            )
            value = self.grown(totals, name, 600 * self.one_of(*increments))
            if not self.happens(0.1):
                self.poll("stat_counters", time, **snapshot, name=name, value=value)

    def add_cursor_samples(self, snapshot: dict, time: datetime, totals: dict) -> None:
        burst_indices = (
            range(60)
            if snapshot["server"] == "db" and 8 < snapshot["snap_id"] < 13
            else []
        )
        ad_hoc_sql_ids = [
            f"once {snapshot['snap_id']} {number}" for number in burst_indices
        ]
        for sql_id in [*self.random.sample(STATEMENTS, 4), *ad_hoc_sql_ids]:
            address = self.one_of("x", "x", "y")
            counters = {
                name: self.grown(
                    totals, (sql_id, address, name), self.one_of(0, 1, 3, 1800, 9000)
                )
                for name in STATEMENT_COUNTERS
            }
            counters["sorts"] = 2**53 + snapshot["snap_id"]
            self.poll(
                "sql_counters",
                time,
                **snapshot,
                sql_id=sql_id,
                old_hash_value=2 if self.happens(0.05) else 1,
                address=address,
                text_subset=self.one_of(*["select"] * 8, "Select", None),
                module=self.one_of("app", "App ", "unknown", None),
                command_type=self.one_of(1, 1, 1, 2, 3, None),
                **counters,
            )
            for _ in range(self.one_of(0, 0, 1, 3)):
                plan_key = {
                    "sql_id": sql_id,
                    "plan_hash_value": self.one_of(0, 1, 1, 2, 3, 99),
                }
                last_active = self.one_of(time, time - timedelta(minutes=5), None)
                self.poll(
                    "plan_usage",
                    time,
                    **snapshot,
                    **plan_key,
                    last_active_time=last_active,
                )

    def add_texts(self, server: str) -> None:
        for sql_id in [*STATEMENTS, *[f"literal {number}" for number in range(40)]]:
            first_piece = self.one_of(*[0] * 8, 1, -1)
            for piece in range(first_piece, first_piece + self.one_of(1, 1, 1, 2, 12)):
                self.add(
                    "text_pieces",
                    server=server,
                    sql_id=sql_id,
                    piece=piece,
                    sql_text=self.or_null("".join(self.random.choices(WORDS, k=2))),
                    last_snap_id=self.or_null(self.random.randint(1, 46)),
                )

    def add_plans(self, server: str) -> None:
        for plan_hash in range(12):
            num_steps = self.one_of(1, 3, 5, 14)
            for step_id in range(num_steps):
                default_parent_id = (
                    self.random.randint(max(0, step_id - 2), step_id) - 1
                )
                self.add(
                    "plan_steps",
                    server=server,
                    plan_hash_value=plan_hash,
                    step_id=step_id,
                    parent_id=self.or_null(
                        self.random.randrange(num_steps)
                        if self.happens(0.1)
                        else default_parent_id
                    ),
                    depth=self.or_null(self.random.randint(-1, 4)),
                    operation=self.one_of(*OPERATIONS),
                    object_name=self.one_of(None, f"t{self.random.randrange(40)}"),
                    cost=self.or_null(self.one_of(0, 5, -3, 10**12)),
                )
