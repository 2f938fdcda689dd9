"""Generate small raw tables that are dense in edge cases.

Values are drawn from short lists, so keys collide, timestamps tie and fall on day boundaries, and every optional
column is often null. All data is synthetic, including the phone numbers and the deliberately malformed JSON.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from lakemart.periods import epoch_millis, epoch_seconds, hour_partition_values
from lakemart.sources.schemas import RAW_SCHEMAS
from tests.support import Source

DAYS = [date(2019, 12, day) for day in (23, 24, 25, 27, 31)] + [
    date(2020, 1, day) for day in (2, 5, 6, 6, 7, 7, 8)
]
TIMES_OF_DAY = [
    "00:00:00",
    "01:19:59",
    "01:20:00",
    "12:00:00",
    "22:59:59",
    "23:00:00",
    "23:00:01",
]
LOAN_DAYS = [
    date(2019, 1, 31),
    date(2019, 3, 10),
    date(2019, 4, 30),
    date(2019, 11, 30),
    date(2020, 1, 12),
    *DAYS,
]
COUNTRIES = ["NG", "NG", "NG", "GH", "nal", "gh", " NG ", "", "a/b=%"]
CITIES = [1001, 1001, 1002, 1002, 999001, 99901]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "0.05", "10.50", "10.50", "700.00", "-20.00")
]
TEXTS = ["en", "EN", " en", "", 'é "q" ,]\n\\']


class EdgeCaseTableGenerator:
    """Generate rows with one method per raw table. Only key and required-column constraints are respected."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def write_to(self, source: Source) -> None:
        for table_name in RAW_SCHEMAS:
            rows = getattr(self, table_name)()
            self.random.shuffle(rows)
            source.add(table_name, rows[::2])
            source.add(table_name, rows[1::2])

    def maybe(self, values):
        return None if self.random.random() < 0.12 else self.pick(values)

    def columns(self, **choices) -> dict:
        return {column: self.maybe(values) for column, values in choices.items()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def moment(self, days=DAYS) -> datetime:
        return datetime.fromisoformat(f"{self.pick(days)} {self.pick(TIMES_OF_DAY)}")

    def epoch(self) -> int | None:
        return self.maybe([0, *(epoch_seconds(self.moment()) for _ in range(5))])

    def time_text(self, timestamp: datetime | None = None) -> str | None:
        timestamp = timestamp or self.moment()
        valid_strings = [f"{timestamp}", f"{timestamp}.0", f"{timestamp.isoformat()}Z"]
        return self.maybe(
            [
                *valid_strings * 4,
                "",
                "null",
                "0000-00-00 00:00:00",
                "2019-02-30 10:00:00",
            ]
        )

    def change_log(self, row_factory, shards=("main",), keys=12) -> list[dict]:
        records = []
        for i in range(320):
            changed_at = self.moment()
            dt, hour = hour_partition_values(
                changed_at + timedelta(hours=self.pick([0, 0, 0, 0, 1, 2, 24, 72]))
            )
            envelope = {
                "__ts_ms": epoch_millis(changed_at) + self.pick([0, 0, 1, 999]),
                "__file": self.pick(["log.01", "log.02"]),
                "__pos": str(i + self.pick([0, 2**33])),
                "__deleted": self.pick(["false"] * 4 + ["true"]),
                "__table": self.pick(shards),
            }
            records.append(
                {
                    "id": self.random.randrange(keys),
                    **row_factory(changed_at),
                    **envelope,
                    "dt": dt,
                    "hour": hour,
                }
            )
        return self.with_copies(records)

    def ride_orders(self) -> list[dict]:
        def make_order(order_id: int) -> dict:
            created_at = self.moment()
            stage_times = [
                0,
                *(epoch_seconds(created_at) + offset for offset in (-5, 0, 30, 600)),
            ]
            stage_columns = (
                "take_time",
                "wait_time",
                "pickup_time",
                "arrive_time",
                "finish_time",
                "cancel_time",
            )
            local_day = str((created_at + timedelta(hours=1)).date())
            return {
                "order_id": order_id,
                "create_time": epoch_seconds(created_at),
                "dt": self.pick([local_day] * 4 + ["his", "2020-01-07"]),
                **self.columns(
                    passenger_id=range(14),
                    driver_id=range(14),
                    city_id=CITIES,
                    country_code=COUNTRIES,
                ),
                **self.columns(
                    product_id=[1, 1, 4, 5, 99],
                    driver_serv_type=[1, 2],
                    status=[0, 4, 5, 5, 5, 6, 13, 77],
                ),
                **self.columns(
                    cancel_role=range(4),
                    pay_status=[0, 1, 1],
                    pay_mode=range(5),
                    distance=[0, 900, 6000],
                ),
                **self.columns(
                    **dict.fromkeys(
                        ("price", "driver_price", "tip", "surcharge"), AMOUNTS
                    )
                ),
                **self.columns(
                    **dict.fromkeys(stage_columns, stage_times),
                    pax_insurance_price=AMOUNTS,
                ),
            }

        return [make_order(order_id) for order_id in range(300)]

    def ride_payments(self) -> list[dict]:
        def make_payment() -> dict:
            return {
                "order_id": self.random.randrange(100, 320),
                "kind": self.pick(["fare", "fare", "fare", "reward", "reward", "Fare"]),
                "create_time": self.epoch(),
                **self.columns(
                    driver_id=range(14), amount=AMOUNTS, coupon_amount=AMOUNTS[:3]
                ),
            }

        return self.with_copies([make_payment() for _ in range(800)])

    def ride_events(self) -> list[dict]:
        def make_event() -> dict:
            event_time = self.moment()
            return {
                "order_id": self.random.randrange(260, 305),
                "event_name": self.pick(
                    ["push", "show", "click", "mark", "mark", "PUSH"]
                ),
                "dt": str(event_time.date()),
                **self.columns(
                    driver_id=range(4),
                    event_time=[event_time],
                    distance=[0, 80],
                    score=range(1, 6),
                ),
            }

        return self.with_copies([make_event() for _ in range(900)])

    def driver_changes(self) -> list[dict]:
        time_column_prefixes = (
            "register",
            "login",
            "first_bind",
            "end_service",
            "last_online",
            "last_offline",
        )
        return self.change_log(
            lambda changed_at: {
                **self.columns(
                    serv_mode=[0, 1, 1, 99],
                    serv_status=[0, 1, 5, 6],
                    order_rate=[0.5, 0.25],
                ),
                **self.columns(
                    is_bind=[0, 1, 1, 1],
                    city_id=[1001],
                    country_code=COUNTRIES,
                    language=TEXTS,
                ),
                **{f"{prefix}_time": self.epoch() for prefix in time_column_prefixes},
                "updated_at": self.time_text(changed_at),
            }
        )

    def passenger(self, updated_at: datetime | None = None) -> dict:
        return {
            **self.columns(
                take_order=[1],
                avg_score=[4.5, 5.0],
                balance=AMOUNTS[2:4],
                city_id=[1001],
            ),
            **self.columns(
                country_code=COUNTRIES, inviter_id=range(15), language=TEXTS
            ),
            "register_time": self.epoch(),
            "login_time": self.epoch(),
            "updated_at": self.time_text(updated_at),
        }

    def passenger_changes(self) -> list[dict]:
        return self.change_log(self.passenger)

    def passenger_snapshots(self) -> list[dict]:
        rows = []
        for passenger_id in range(14):
            states = [self.passenger(), self.passenger()]
            days = [day for day in sorted(set(DAYS)) if self.random.random() < 0.85]
            rows += [
                {"passenger_id": passenger_id, **self.pick(states), "dt": str(day)}
                for day in days
            ]
        return self.with_copies(rows)

    def payment_order(self) -> dict:
        return {
            **self.columns(
                user_id=range(8),
                service_type=["topup", "topup", "tv"],
                country_code=COUNTRIES,
            ),
            **self.columns(
                order_status=["SUCCESS", "SUCCESS", "success", "FAIL"],
                actual_pay_amount=[500, 500, -7],
            ),
        }

    def wallet_orders(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(250):
            created_at = self.moment()
            key = {
                "order_no": f"{self.pick('Ww')}{self.random.randrange(20)}",
                "dt": str(created_at.date()),
            }
            timestamps = {
                "create_time": self.time_text(created_at),
                "update_time": self.time_text(self.pick([created_at, None])),
            }
            rows_by_key[tuple(key.values())] = {
                **key,
                **timestamps,
                **self.payment_order(),
            }
        return self.with_copies(list(rows_by_key.values()))

    def wallet_changes(self) -> list[dict]:
        def make_row(changed_at: datetime) -> dict:
            create_times = [
                0,
                *(
                    epoch_millis(changed_at) - offset_ms
                    for offset_ms in (0, 1, 1_500_000, 4_800_000)
                ),
            ]
            order_numbers = [f"W{i}" for i in range(24)]
            return {
                **self.payment_order(),
                **self.columns(order_no=order_numbers, create_time=create_times),
            }

        return self.change_log(make_row, shards=("ledger_0", "ledger_1"), keys=25)

    def loan_orders(self) -> list[dict]:
        def make_phone_number() -> str | None:
            digits = f"555{self.random.randrange(900):04d}"
            return self.maybe(
                [
                    digits,
                    f"+{digits[:3]} - {digits[3:]}",
                    "000 0000",
                    "123456",
                    "n/a",
                    "５５５０００１",
                ]
            )

        def make_order(index: int) -> dict:
            vehicle = self.columns(
                vehicle_type=[1, 2], brand_id=[3], vehicle_valuation=[0, 900]
            )
            related = {
                f"{contact}_cell_phone": make_phone_number()
                for contact in ("cln", "w1", "w2")
            }
            # 1,875,000 and 62,500 minor units produce exact rounding ties when converted to USD.
            amounts = [0, 100, 62_500, 1_875_000, 62_500_000, 900_000_001, -62_500]
            return {
                "order_id": f"L{index}",
                "business": self.pick(["phone", "phone", "phone", "vehicle", "Phone"]),
                "borrower_id": self.random.randrange(self.pick([6, 150])),
                "cell_phone": make_phone_number(),
                **self.columns(
                    order_status=[81] * 6 + [10, 11, 30, 31, 61, 99],
                    terms=[0, 1, 3, 3, 6, 8],
                ),
                **self.columns(
                    apply_amount=amounts,
                    loan_amount=amounts,
                    annual_income=amounts,
                    kyc_level=[1, 3],
                ),
                **self.columns(
                    user_id=range(40),
                    working_years=[-1, 0, 9],
                    vehicle=[vehicle],
                    related=[related],
                ),
                **{
                    f"{prefix}_time": self.maybe([self.moment(LOAN_DAYS)])
                    for prefix in ("create", "update", "pay")
                },
            }

        return [make_order(i) for i in range(300)]

    def loan_audits(self) -> list[dict]:
        def make_audit(index: int) -> dict:
            return {
                "id": index + self.pick([0, 2**40]),
                "order_id": f"L{self.random.randrange(260, 305)}",
                "create_time": self.moment(LOAN_DAYS[1:5]),
                **{
                    column: self.random.randrange(4)
                    for column in ("audit_type", "status", "audit_mon", "creator_id")
                },
                **self.columns(audit_content=TEXTS, update_time=TEXTS, remark=TEXTS),
            }

        return [make_audit(i) for i in range(400)]

    def loan_repayments(self) -> list[dict]:
        def make_instalment(index: int) -> dict:
            due_date = date(2020, 1, 7) - timedelta(
                days=self.pick([-30, 0, 1, 3, 4, 7, 15, 30, 31, 89, 90, 282])
            )
            payment_dates = [
                due_date + timedelta(days=offset) for offset in (-2, 0, 1, 3, 4, 40)
            ]
            return {
                "id": index,
                "order_id": f"L{self.random.randrange(150, 310)}",
                "current_period": self.pick([0, 1, 1, 1, 2, 3]),
                "repayment_time": due_date,
                **self.columns(
                    real_repayment_time=[*payment_dates, None], status=[0, 2, 3]
                ),
                **self.columns(due_capital_amount=[0, 100, 33, -8]),
            }

        return [make_instalment(i) for i in range(400)]

    def encoded(self, value) -> str | None:
        text = json.dumps(value, ensure_ascii=self.pick([True, False]))
        malformed = [
            None,
            "",
            "null",
            "[]",
            text[:-1],
            text[: self.random.randrange(len(text))],
            text + "}",
            text + "x",
        ]
        return text if self.random.random() < 0.85 else self.pick(malformed)

    def members(self, **choices) -> dict:
        return {
            name: value
            for name, value in self.columns(**choices).items()
            if self.random.random() < 0.95
        }

    def app_event(self) -> dict:
        access_points = json.dumps(
            [
                self.members(bssid=["aa:01", "AA:01", "aa:02"], ssid=TEXTS)
                for _ in range(2)
            ]
        )
        properties = self.members(
            list=[access_points, access_points[:-1] + ",]", access_points[:-9], "[]"],
            note=TEXTS,
        )
        event_times = [
            str(1_578_000_000_000 + step * 900_000 + self.pick([0, 1]))
            for step in range(30)
        ]
        return self.members(
            event_name=[
                "wifi_scan",
                "wifi_scan",
                " Wifi_Scan",
                "checkout_open",
                "checkout_done",
                "",
            ],
            event_time=[
                *event_times,
                "",
                "-5",
                " 7",
                "007",
                "9" * 18,
                "9" * 19,
                "１２",
            ],
            event_value=[self.encoded(properties), self.encoded(properties), "{}"],
        )

    def client_logs(self) -> list[dict]:
        def make_log_record() -> dict:
            common = self.members(
                device_id=["a", "a", "b", "A", ""],
                app_version=["5.4.0.61", "5.4.0.61", "5.4.0.6"],
                device_screen=["720x1280", "007x1", "720X1280", "123456x1", " 1x1", ""],
                **dict.fromkeys(
                    ("user_id", "platform", "device_manufacturer", "city_code"), TEXTS
                ),
            )
            events = [self.app_event() for _ in range(self.random.randrange(4))]
            payload = self.members(common=[common], events=[events])
            envelope = self.members(
                type=["wallet"] * 8 + ["Wallet"], msg=[self.encoded(payload)]
            )
            received_at = self.moment()
            dt, hour = hour_partition_values(received_at)
            log_time = f"{received_at.isoformat()}.000Z"
            return {
                "log_time": log_time,
                "message": self.encoded(envelope),
                "dt": dt,
                "hour": hour,
            }

        return self.with_copies([make_log_record() for _ in range(400)])

    def driver_tariffs(self) -> list[dict]:
        terms = {
            "daily_fee": AMOUNTS,
            "phone_price": AMOUNTS,
            "phone_start": DAYS,
            "phone_days": [0, 1, 3, 9],
        }
        return [
            {
                "id": i,
                "driver_id": self.pick(range(12)),
                "valid_from": self.pick(DAYS),
                **self.columns(**terms),
            }
            for i in range(50)
        ]

    def driver_repayments(self) -> list[dict]:
        choices = {"driver_id": range(14), "amount": AMOUNTS, "pay_date": DAYS}
        return self.with_copies(
            [
                {"id": i, "dt": str(self.pick(DAYS)), **self.columns(**choices)}
                for i in range(120)
            ]
        )

    def ride_reviews(self) -> list[dict]:
        verdicts = ["genuine", "staged", "unclear"]
        return [
            {
                "id": i,
                "order_id": self.pick(range(200)),
                **self.columns(verdict=verdicts),
            }
            for i in range(250)
        ]
