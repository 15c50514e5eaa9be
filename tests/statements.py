"""The two change feeds run statement by statement in plain Python, to compare whole-table results with."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.conftest import duck

TIME = re.compile(r" *(\d\d)/([A-Za-z]{3})/(\d{4}) +(\d\d):(\d\d):(\d\d) +([AaPp][Mm]) *")
MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
CHARGE = "adprc_no, adprc_date_time, adprc_pat_cost, adprc_items_cost, adm_no, proc_code"


def parse_time(text):
    found = TIME.fullmatch(text or "")
    if not found or found[2].upper() not in MONTHS or not 1 <= int(found[4]) <= 12:
        return None
    day, month, year, hour, minute, second, half = found.groups()
    try:
        return datetime.datetime(int(year), MONTHS.index(month.upper()) + 1, int(day),
                                 int(hour) % 12 + 12 * (half.upper() == "PM"), int(minute), int(second))
    except ValueError:
        return None


def cents(value):
    return value if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


class Hospital:
    """The tables after each statement; ``discharges`` and ``refused`` collect the verdicts by feed number."""

    def __init__(self, location):
        con = duck(location)
        self.prices, self.charges, self.discharges, self.refused = {}, [], {}, {}
        for code, price in con.execute("SELECT proc_code, proc_std_cost FROM proc_catalog").fetchall():
            self.prices.setdefault(code, []).append(price)
        self.stays = dict(con.execute("SELECT DISTINCT adm_no, adm_date_time FROM admission").fetchall())
        self.by_number, self.by_stay, self.slots = {}, {}, set()
        for row in con.execute(f"SELECT DISTINCT {CHARGE} FROM adm_prc").fetchall():
            self.add(list(row))
        columns = "feed_seq, action, " + CHARGE
        statements = [((at, 0, row[0]), row) for at, *row in con.execute(f"SELECT DISTINCT received_at, {columns} FROM charge_feed").fetchall()]
        statements += [((at, 1, row[0]), row) for at, *row in con.execute(
            "SELECT DISTINCT received_at, feed_seq, adm_no, adm_discharge FROM discharge_feed").fetchall()]
        for (_, kind, seq), row in sorted(statements, key=lambda s: s[0]):
            if kind:
                self.discharge(*row)
            elif reason := self.charge(*row[1:]):
                self.refused[seq] = reason

    def add(self, row):
        self.charges.append(row)
        self.by_number.setdefault(row[0], []).append(row)
        self.by_stay.setdefault(row[4], []).append(row)
        self.slots.add((row[1], row[4]))

    def price_reason(self, code, cost):
        found = self.prices.get(code, [])
        if len(found) != 1:
            return "lookup_missing"
        if cost is None or found[0] is None:
            return None
        return "above_band" if cost > found[0] * Decimal("1.2") else "below_band" if cost < found[0] * Decimal("0.8") else None

    def charge(self, action, number, time_text, cost, items, stay, code):
        verb, cost, items = (action or "").strip().upper(), cents(cost), cents(items)
        if verb == "UPDATE":
            rows = self.by_number.get(number, []) if number is not None else []
            if number is not None and not rows:
                return None
            if cost is not None and abs(cost) >= 100000:
                return "overflow"
            reasons = {self.price_reason(row[5], cost) for row in rows}
            for reason in ("lookup_missing", "above_band", "below_band"):
                if reason in reasons:
                    return reason
            if number is None or cost is None:
                return "missing_value"
            for row in rows:
                row[2] = cost
            return None
        if verb != "INSERT":
            return "bad_action"
        time = parse_time(time_text)
        if time_text is not None and time is None:
            return "bad_timestamp"
        if (cost is not None and abs(cost) >= 100000) or (items is not None and abs(items) >= 10000):
            return "overflow"
        if reason := self.price_reason(code, cost):
            return reason
        if None in (number, time, cost, items, stay, code):
            return "missing_value"
        if number in self.by_number or (time, stay) in self.slots:
            return "duplicate_key"
        if stay not in self.stays:
            return "missing_admission"
        self.add([number, time, cost, items, stay, code])
        return None

    def discharge(self, seq, stay, time):
        if stay not in self.stays:
            return
        rows, reason, code = self.by_stay.get(stay, []), None, None
        total = Decimal("50.00") + sum(row[2] + row[3] for row in rows if None not in row[2:4])
        if time and time < self.stays[stay]:
            reason, code = "before_admission", -20000
        elif time and any(row[1] and time < row[1] for row in rows):
            reason, code = "before_last_procedure", -20001
        elif total > Decimal("999999.99"):
            reason = "total_overflow"
        self.discharges[seq] = (seq, stay, time, None if reason else total, code, reason)
