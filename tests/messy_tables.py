"""Generate small, random, adversarial tables that satisfy only the schema's guarantees.

All values, including the malformed JSON and CSV text, are synthetic test data. They are drawn from
low-cardinality pools so that ties, key collisions and boundary cases occur frequently.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from tests.builders import Rows, make_arrow_table
from wickwork.sources.tables import SCHEMAS

START = datetime(2025, 6, 27, 15, 50, tzinfo=UTC)
START_S = int(START.timestamp())
SYMBOLS = ("HOT", "HOT", "HOT", "hot", "XPT/US:D", "A.B", "Ünï 100", "")
ASSET_IDS = (1, 1, 1, 2, 3, 4, 99)
BAD_DOUBLES = (None, math.nan, math.inf, -math.inf, 0.0)
CONTRACTS = (
    *(
        f"doHOT2025062716{minute}PT5M{side}{strike}"
        for minute in ("00", "05")
        for side in "CP"
        for strike in ("SPT", "15")
    ),
    "doXPT/US:D202506271600PT1MC000123",
    "doÜnï 100202506271600PT15MPSPT",
    "doHOT202502301600PT5MCSPT",
    "doHOT202506272460PT5MCSPT",
    "do202506271600PT5MCSPT",
    "doHOT202506271600PT5MCSPT\n",
    "doHOTspt",
    "",
)


def write_table(folder: Path, name: str, rows: Rows, part: int | None = None) -> None:
    """Write rows as a Parquet input table, or as one of its part files if ``part`` is given."""
    path = folder / f"{name}.parquet"
    if part is not None:
        path.mkdir(exist_ok=True)
        path /= f"part-{part}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)


def generate_messy_tables(seed: int) -> dict[str, Rows]:
    """Generate rows for every input table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _MessyDataGenerator(random.Random):
    def one_of(self, *values: Any) -> Any:
        return self.choice(values)

    def mostly(self, default: Any, *alternatives: Any, rate: float = 0.08) -> Any:
        return self.choice(alternatives or (None,)) if self.random() < rate else default

    def amount(self, rate: float = 0.15) -> float | None:
        return self.mostly(self.randrange(1, 800) / 8, *BAD_DOUBLES, rate=rate)

    def moment(self, seconds: int = 1200, step: int = 5) -> datetime:
        return START + timedelta(
            seconds=self.randrange(0, seconds, step),
            microseconds=self.mostly(0, 1, -1, 1500, rate=0.3),
        )

    def some(self, factory: Any, max_size: int = 4) -> list | None:
        return self.mostly(
            [self.mostly(factory()) for _ in range(self.randrange(max_size + 1))]
        )

    def numbered(self, rows: Rows, copies: bool = False) -> Rows:
        self.shuffle(rows)
        rows = [{"seq": 3 * i - 20, **row} for i, row in enumerate(rows)]
        return rows + self.choices(rows, k=len(rows) // 8) if copies else rows

    def bar_values(
        self, columns: tuple[str, ...], price: float, rate: float
    ) -> dict[str, Any]:
        return {
            name: self.mostly(round(price + self.gauss(), 2), *BAD_DOUBLES, rate=rate)
            for name in columns
        }

    def assets(self) -> Rows:
        ids = {
            "HOT": 1,
            "alias": 1,
            "XPT/US:D": 2,
            "Ünï 100": 3,
            "A": 4,
            "A-LONG-SYMBOL": 5,
        }
        return [
            {"symbol": symbol, "active_id": ids[symbol], "pos": pos}
            for pos, symbol in enumerate(ids)
        ]

    def ticks(self) -> Rows:
        rows = []
        for _ in range(900):
            ts = self.moment()
            delay = timedelta(
                seconds=self.mostly(0, 600, 630, 655, 660, 7200, -5, rate=0.3)
            )
            price = self.mostly(float(self.randrange(10, 22)), *BAD_DOUBLES)
            rows.append(
                {
                    "symbol": self.choice(SYMBOLS),
                    "ts": ts,
                    "recv_ts": ts + delay,
                    "price": price,
                    "qty": self.amount(),
                }
            )
        return self.numbered(rows, copies=True)

    def candles(self) -> Rows:
        series_specs = [
            ("HOT", 300, 2100, 0.0001),
            ("XPT/US:D", 60, 420, 0),
            ("hot", 60, 291, 0),
            ("HOT", 60, 330, 0.2),
        ]
        series_specs += [
            ("", 86400, 3, 0.5),
            ("A.B", 0, 4, 0),
            ("A.B", -5, 4, 0),
            ("Ünï 100", 604800, 1, 0),
            ("A", 7, 40, 0.9),
        ]
        rows = []
        for symbol, size_s, count, rate in series_specs:
            step, price = abs(size_s) or 1, 100.0
            ts = START - timedelta(seconds=step * count // 2)
            for i in range(count):
                ts += timedelta(
                    seconds=self.mostly(step, 2 * step, step + 0.5, rate=0.02)
                )
                price += self.gauss()
                for _ in range(self.mostly(1, 2, 3)):
                    values = self.bar_values(
                        ("open", "high", "low", "close", "volume"), price, rate
                    )
                    if size_s == 300 and i in (0, 1, 700):
                        values["close" if i < 2 else "volume"] = None if i < 2 else 1e39
                    rows.append(
                        {"symbol": symbol, "size_s": size_s, "ts": ts, **values}
                    )
        return self.numbered(rows)

    def wire_candles(self) -> Rows:
        rows = []
        for _ in range(300):
            symbol, size_s = self.one_of(
                ("HOT", 300), ("HOT", 60), ("XPT/US:D", 60), ("NEW", 60), ("A.B", 0)
            )
            start = START_S + size_s * self.randrange(-5, 40)
            fetched_at = datetime.fromtimestamp(
                start + size_s + self.mostly(900, 0, -0.5, 0.5, rate=0.5), UTC
            )
            values = self.bar_values(
                ("open", "max", "min", "close", "volume"), 100, 0.1
            )
            from_s = self.mostly(start, None, -1, 2**63 - 1)
            rows.append(
                {
                    "symbol": symbol,
                    "size_s": size_s,
                    "fetched_at": fetched_at,
                    "from_s": from_s,
                    **values,
                }
            )
        return self.numbered(rows)

    def candle_csv_lines(self) -> Rows:
        def make_numeric_field() -> str:
            return self.mostly(str(self.amount()), "", " 2 ", "1e2", "5d", ".5")

        default_header = "from,abertura,maxima,minima,fechamento,volume"
        headers = {
            "HOT_M5_30d.csv": default_header,
            "HOT_M5_60d.csv": "time, volume ,timestamp,fechamento,fechamento,minima,maxima,abertura",
            "A_M1_B/C_M15_7d.csv": default_header,
            "no time_M5_30d.csv": default_header.replace("from", "From"),
            "no volume_M5_30d.csv": default_header.removesuffix(",volume"),
            "misnamed_M5_30d.csv.bak": default_header,
        }
        rows = []
        for file_name, header in headers.items():
            lines = [header]
            for _ in range(60):
                ts_text = f"{self.moment(step=60):%Y-%m-%d %H:%M:%S}" + self.one_of(
                    "", "+00:00", "-03:00", "+05:30", " "
                )
                ts_text = self.mostly(
                    ts_text,
                    "",
                    "NaT",
                    "2025-02-30 00:00:00",
                    "2025-06-27",
                    "2025-06-27T16:00:00",
                    rate=0.2,
                )
                fields = [
                    ts_text if name in ("from", "timestamp") else make_numeric_field()
                    for name in header.split(",")
                ]
                lines.append(
                    ",".join(
                        self.mostly(
                            fields, fields[:3], [], [" "], [*fields, "9"], rate=0.15
                        )
                    )
                )
            rows += [
                {"file_name": file_name, "line_no": 2 * i + 5, "line": line}
                for i, line in enumerate(lines)
            ]
        return self.sample(rows, len(rows))

    def market_listings(self) -> Rows:
        def make_session() -> dict[str, Any]:
            return {
                bound: self.mostly(START_S + self.randrange(-600, 1800, 300))
                for bound in ("open", "close")
            }

        kinds = (
            "binary",
            "turbo",
            "digital",
            "blitz",
            "cfd",
            "forex",
            "crypto",
            "marginal-forex",
            "seed",
        )
        rows = [
            {
                "recv_ts": self.moment(step=100),
                "kind": self.choice(kinds),
                "active_id": self.mostly(self.choice(ASSET_IDS)),
                "name": self.mostly(
                    self.one_of("", "front.")
                    + self.one_of(*SYMBOLS, "A-LONG-SYMBOL!", "A-LONG-SYMBOX")
                ),
                "enabled": self.one_of(True, True, False, None),
                "is_suspended": self.one_of(True, False, None),
                "commission": self.amount(),
                "schedule": self.some(make_session, 2),
                "max_leverage": self.mostly(self.randrange(1000)),
                "default_leverages": self.some(lambda: self.randrange(500)),
            }
            for _ in range(300)
        ]
        return self.numbered(rows)

    def option_quotes(self) -> Rows:
        def make_quote() -> dict[str, Any]:
            return {
                "symbols": self.some(lambda: self.choice(CONTRACTS), 3),
                "ask": self.amount(),
                "bid": self.amount(),
            }

        rows = [
            {
                "feed_id": self.randrange(3),
                "recv_ts": self.moment(step=60),
                "active_id": self.choice(ASSET_IDS),
                "period_s": self.one_of(60, 300),
                "expiry_ms": self.mostly(self.one_of(1000, 2000)),
                "quotes": self.some(make_quote, 12),
            }
            for _ in range(120)
        ]
        return self.numbered(rows, copies=True)

    def order_requests(self) -> Rows:
        rows = [
            {
                "feed_id": self.randrange(2),
                "request_id": self.one_of("1", "2"),
                "ts": self.mostly(
                    self.moment(),
                    self.moment(step=1),
                    self.moment() + timedelta(hours=8, minutes=5),
                    rate=0.3,
                ),
                "user_balance_id": self.one_of(7, 7, 8, 9),
                "active_id": self.one_of(*ASSET_IDS, 5),
                "product": self.mostly(
                    self.one_of("binary", "digital", "forex"), "Binary", "blitz"
                ),
                "direction": self.mostly(
                    self.one_of("call", "put"),
                    "CALL",
                    " put",
                    "buy",
                    "",
                    None,
                    rate=0.3,
                ),
                "stake": self.amount(),
                "duration": self.one_of(
                    1, 5, 5, 5, 7, 8, 15, 23, 60, 90, 5000, 0, -3, None
                ),
                "leverage": self.one_of(None, None, 0, 50),
                "limit_price": self.one_of(None, self.amount()),
                "stop_loss": self.one_of(None, self.amount()),
            }
            for _ in range(600)
        ]
        return self.numbered(rows)

    def position_events(self) -> Rows:
        def make_raw_event() -> dict[str, Any]:
            return {
                **{
                    name: self.amount()
                    for name in ("buy_amount", "sell_amount", "count", "currency_rate")
                },
                **{
                    name: self.mostly(self.randrange(5))
                    for name in ("strike", "lower_strike", "upper_strike")
                },
                **{
                    name: self.mostly(self.choice(CONTRACTS), None, "never quoted")
                    for name in ("lower_id", "upper_id")
                },
            }

        rows = [
            {
                "feed_id": 0,
                "recv_ts": self.moment(step=60),
                "microservice_name": self.mostly("portfolio", "history", None),
                "source": self.mostly(
                    self.one_of("binary-options", "digital-options", "trading")
                ),
                "external_id": self.randrange(500),
                "order_ids": self.some(lambda: self.randrange(60), 2),
                "user_id": self.mostly(self.randrange(40)),
                "user_balance_id": self.mostly(self.one_of(7, 7, 7, 8)),
                "active_id": self.mostly(self.choice(ASSET_IDS)),
                "instrument_type": self.mostly(
                    self.one_of(
                        "turbo-option", "turbo-option", "binary-option", "forex"
                    )
                ),
                "status": self.mostly(
                    self.one_of("open", "pending", "closed", "closed"), "Closed", None
                ),
                "close_reason": self.mostly(
                    self.one_of("expired", "default"), "stop_out", None
                ),
                "open_ts": self.mostly(self.moment(step=300)),
                "close_ts": self.mostly(
                    self.moment(step=300),
                    None,
                    datetime(2025, 6, 25, tzinfo=UTC),
                    START - timedelta(9),
                ),
                **{
                    name: self.amount()
                    for name in ("invest", "close_profit", "pnl_realized")
                },
                "raw_event": self.mostly(make_raw_event()),
            }
            for _ in range(900)
        ]
        return self.numbered(rows, copies=True)

    def user_profiles(self) -> Rows:
        def make_balance() -> dict[str, Any]:
            balance_type = self.one_of(1, 2, 4, 4, 9, None)
            return {
                "id": self.mostly(self.randrange(9)),
                "type": balance_type,
                "amount": self.amount(),
                "currency": self.mostly("USD"),
            }

        return [
            {
                "user_id": user_id,
                "user_name": self.one_of("Zoë", "x", None),
                "country": self.one_of("BR", "BR", "br", "", None),
                "balances": self.some(make_balance),
            }
            for user_id in range(35)
        ]

    def model_reports(self) -> Rows:
        def make_params() -> str:
            candidates = {
                "max_seq_len": 9,
                "seq_len": self.one_of(288, 2.5, None),
                "learning_rate": self.one_of(5e-05, 1, "x"),
            }
            return repr(
                {key: value for key, value in candidates.items() if self.random() < 0.8}
            )

        rows = [
            {
                "run_ts": self.moment(),
                "symbol": self.choice(SYMBOLS),
                "size_s": self.one_of(60, 300),
                "model_version": "lstm_seq288",
                "data_version": "20250601_000000",
                "params": self.mostly(make_params()),
                "rmse": self.mostly(float(self.randrange(3)), *BAD_DOUBLES, rate=0.3),
                "mae": self.amount(),
                "metric_scale": self.one_of(None, "scaled", "original"),
            }
            for _ in range(120)
        ]
        return self.numbered(rows)

    def feed_messages(self) -> Rows:
        message_counts = {
            "candle-generated": 900,
            "option": 300,
            "digital-option-placed": 200,
            "order-placed-temp": 200,
        }
        rows = [
            {
                "feed_id": self.randrange(2),
                "recv_ts": self.moment(),
                "name": self.mostly(name, name.title(), None, rate=0.02),
                "request_id": self.mostly(self.one_of("1", "2")),
                "status": self.mostly(2000, 4000, None, rate=0.2),
                "msg": self.message_text(factory()),
            }
            for name, factory in self.payload_makers().items()
            for _ in range(message_counts.get(name, 70))
        ]
        return self.numbered(rows, copies=True)

    def feed_frames(self) -> Rows:
        def make_request() -> dict[str, Any]:
            body = {
                "active_id": self.choice(ASSET_IDS),
                "size": self.one_of(60, 300, 7, 2**40),
                "to": self.mostly(
                    START_S + self.randrange(-9000, 9000, 30),
                    -(2**63),
                    2**63 - 1,
                    1000 * START_S,
                ),
                "count": self.mostly(self.one_of(1, 2, 50), 0, -1, 2**63 - 1),
            }
            msg = {"name": self.mostly("get-candles", "Get-Candles"), "body": body}
            return {
                "name": self.mostly("sendMessage", "candles"),
                "request_id": self.one_of("1", 2, ""),
                "msg": msg,
            }

        rows = [
            {
                "feed_id": 5,
                "recv_ts": self.moment(),
                "frame": self.message_text(make_request()),
            }
            for _ in range(200)
        ]
        return self.numbered(rows, copies=True)

    def leaderboard_requests(self) -> Rows:
        rows = [
            {
                "ts": self.moment(),
                "user_id": self.mostly(self.randrange(45)),
                **{
                    name: self.one_of(None, -1, 0, 2, 2**31 - 1)
                    for name in ("near_count", "near_country_count")
                },
                "country": self.one_of(
                    "Worldwide", "worldwide", "BR", "br", " BR", "", None
                ),
                **{
                    name: self.one_of(None, -(2**63), 1, 3, 9, 2**63 - 1)
                    for name in ("from_position", "to_position")
                },
            }
            for _ in range(200)
        ]
        return self.numbered(rows)

    def message_text(self, payload: Any) -> str | None:
        text = json.dumps(
            self.mistyped(payload), separators=self.one_of((",", ":"), (", ", ": "))
        )
        text = text.replace('"repeat of 60"', '"60"')
        return self.mostly(
            text,
            None,
            "",
            "<busy>",
            text[:-1],
            text + " x",
            text + "]",
            text + ",1",
            text.replace('"', "'"),
        )

    def mistyped(self, value: Any) -> Any:
        if self.random() < 0.03:
            return self.one_of(None, "7", 7, 7.5, True, [], [7], {}, {"id": 7})
        if isinstance(value, dict):
            return {
                key: self.mistyped(item)
                for key, item in value.items()
                if self.random() > 0.015
            }
        return (
            [self.mistyped(item) for item in value]
            if isinstance(value, list)
            else value
        )

    def payload_makers(self) -> dict[str, Any]:
        def struct_of(**factories: Any) -> Any:
            return lambda: {
                name.removesuffix("_"): factory() for name, factory in factories.items()
            }

        def choice_of(*values: Any) -> Any:
            return lambda: self.choice(values)

        def array_of(factory: Any) -> Any:
            return lambda: [factory() for _ in range(self.randrange(4))]

        def map_of(keys: tuple[str, ...], factory: Any) -> Any:
            return lambda: {
                key: factory() for key in self.sample(keys, self.randrange(4))
            }

        def make_filters() -> dict[str, Any]:
            candidates = {
                "active_id": self.one_of("1", "2", "01"),
                "asset_id": 1,
                "size": 60,
                "instrument_type": "cfd",
            }
            return {
                name: value
                for name, value in candidates.items()
                if self.random() < 0.25
            }

        asset_id = choice_of(*ASSET_IDS)
        entity_id = choice_of(*range(60))
        user_id = choice_of(*range(40))
        price = choice_of(0, 10, 12.5, 15, 18.125, 21, 53.8, 120)
        size = choice_of(60, 300)
        kind = choice_of("cfd", "forex")
        outcome = choice_of("win", "loose", "equal", "Equal", "")
        amount = choice_of(10, 18.5, 18.504, "10", "18.50", "ten", "NaN")
        start = choice_of(*range(START_S - 600, START_S + 1200, 60))
        bar = {
            "from_": start,
            "open": price,
            "max": price,
            "min": price,
            "volume": price,
        }
        deal = {
            "user_id": user_id,
            "direction": choice_of("call", "put"),
            "amount": price,
        }
        contract = struct_of(id=choice_of(*CONTRACTS[:8]))
        order_response = struct_of(
            id=lambda: self.mostly(entity_id(), rate=0.4),
            message=choice_of("no funds", "", None),
        )
        topics = choice_of(
            "candle-generated",
            "candles-generated",
            "traders-mood-changed",
            "commission-changed",
        )
        subscription = struct_of(
            name=topics, params=struct_of(routingFilters=make_filters)
        )
        bars_by_size = map_of(
            ("60", "repeat of 60", "5", "05", "0", "-1", "x", "1234567890"),
            struct_of(**bar),
        )
        bets = map_of(
            (*map(str, range(60)), "x"),
            struct_of(win=outcome, profit=amount, deposit=choice_of(10)),
        )
        return {
            "timeSync": lambda: self.mostly(
                1000 * START_S + self.randrange(0, 900_000, 14_999), -5, 0, 10**14
            ),
            "candle-generated": struct_of(
                active_id=asset_id, size=size, close=price, **bar
            ),
            "candles-generated": struct_of(
                active_id=asset_id,
                at=start,
                ask=price,
                bid=price,
                value=price,
                candles=bars_by_size,
            ),
            "candles": struct_of(
                active_id=asset_id,
                size=size,
                data=array_of(lambda: [start(), *array_of(price)(), price(), price()]),
            ),
            "client-price-generated": struct_of(
                asset_id=asset_id,
                prices=array_of(
                    struct_of(
                        strike=choice_of("SPT", "SPT", "spt", "1.5"),
                        call=struct_of(ask=price),
                    )
                ),
            ),
            "strike-list": struct_of(
                active_id=asset_id,
                period=size,
                expiration=choice_of(1000, 2000),
                strike=array_of(
                    struct_of(
                        value=choice_of(0, -5, 731_500, 2**53 + 1),
                        call=contract,
                        put=contract,
                    )
                ),
            ),
            "commission-changed": struct_of(
                instrument_type=kind,
                active_id=asset_id,
                commission=struct_of(value=choice_of(13.75, -2.5, 9)),
            ),
            "traders-mood-changed": struct_of(asset_id=asset_id, value=price),
            "top-assets-updated": struct_of(
                instrument_type=choice_of(*"abcdefghijklmnop"),
                data=array_of(struct_of(active_id=asset_id)),
            ),
            "balance-changed": struct_of(
                current_balance=struct_of(
                    id=entity_id, type=choice_of(1, 4), amount=price
                )
            ),
            **dict.fromkeys(
                ("option", "digital-option-placed", "order-placed-temp"), order_response
            ),
            "order": struct_of(
                id=entity_id, status=choice_of("filled"), position_id=entity_id
            ),
            "option-opened": struct_of(
                option_id=entity_id, active_id=asset_id, amount=price
            ),
            "option-closed": struct_of(option_id=entity_id, result=outcome),
            "socket-option-closed": struct_of(
                id=entity_id, win=outcome, sum=amount, win_amount=amount
            ),
            "listInfoData": array_of(
                struct_of(id=entity_id, win=outcome, game_state=choice_of(0, 1, 1))
            ),
            "options": struct_of(
                closed_options=array_of(
                    struct_of(
                        id=array_of(entity_id),
                        win=outcome,
                        win_amount=amount,
                        amount=choice_of(10),
                    )
                )
            ),
            "api_game_betinfo_result": struct_of(
                isSuccessful=choice_of(True, True, False), result=struct_of(data=bets)
            ),
            "live-deal": struct_of(
                instrument_active_id=asset_id,
                active_id=asset_id,
                instrument_type=kind,
                **deal,
            ),
            "live-deal-binary-option-placed": struct_of(
                active_id=asset_id, option_type=choice_of("turbo"), **deal
            ),
            "live-deal-digital-option": struct_of(
                instrument_active_id=asset_id, expiration_type=choice_of("PT1M"), **deal
            ),
            "alert": struct_of(
                id=entity_id,
                asset_id=asset_id,
                value=price,
                activations=choice_of(1, 1, 2, 5, 0, 10**12),
            ),
            "delete-alert": struct_of(id=choice_of(*range(0, 120, 2))),
            **dict.fromkeys(("subscribeMessage", "unsubscribeMessage"), subscription),
            "financial-information": struct_of(
                data=struct_of(
                    active=struct_of(id=asset_id, name=choice_of("Índice", "Cross"))
                )
            ),
            "overnight-fee": struct_of(active_id=asset_id, fee=price),
            "technical-indicators": struct_of(
                active_id=asset_id,
                indicators=array_of(struct_of(name=choice_of("trend"))),
            ),
            "users-availability": struct_of(
                statuses=array_of(
                    struct_of(user_id=user_id, status=choice_of("online", "offline"))
                )
            ),
        }
