"""Small hand-built input rows for tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from lendlake.sources.tables import SCHEMAS

_leg_id = [0]


def leg(day: str, account: str, debit: float = 0, credit: float = 0, *, head: str = "Loan Account",
        entry_set: str = "Instalment", txn_set: str = "Monthly Instalment", sublan_id: str = "SL1",
        lan_id: str = "LN1", leg_id: int | None = None, due_date: str | None = None, subgroup: str | None = None,
        txn_set_id: str | None = None, current_meta: str | None = None, success_ref: str | None = None) -> dict:
    if leg_id is None:
        _leg_id[0] += 1
        leg_id = _leg_id[0]
    d = date.fromisoformat(day)
    return {
        "id": leg_id, "lan_id": lan_id, "sublan_id": sublan_id, "entry_date": d,
        "entry_timestamp": datetime(d.year, d.month, d.day, 12, 0, 0),
        "due_date": date.fromisoformat(due_date) if due_date else None, "txn_set": txn_set,
        "txn_set_id": txn_set_id or f"TS{leg_id}", "entry_set": entry_set, "entry_set_id": f"ES{leg_id}",
        "head": head, "account": account, "subgroup": subgroup,
        "debit": Decimal(f"{debit:.2f}"), "credit": Decimal(f"{credit:.2f}"), "reason": None, "txn_ref": None,
        "success_ref": success_ref, "user": None, "voucher_no": None, "current_meta": current_meta,
    }


def instalment(day: str, principal: float, interest: float, **kw) -> list[dict]:
    """An instalment billed on ``day``: dues up by the total, split into principal and interest."""
    total = principal + interest
    return [
        leg(day, "Loan Account Monthly Instalment", debit=total, **kw),
        leg(day, "Loan Account Principal", credit=principal, **kw),
        leg(day, "Monthly Interest(EMI)", credit=interest, head="Interest Income", **kw),
    ]


def payment(day: str, amount: float, **kw) -> list[dict]:
    return [leg(day, "Loan Account Instalment Dues", credit=amount, entry_set="Receipt", txn_set="NACH Update", **kw),
            leg(day, "Collection Bank Account", debit=amount, head="Bank", entry_set="Receipt",
                txn_set="NACH Update", **kw)]


def closed(day: str, **kw) -> list[dict]:
    return [leg(day, "closed", head="Loan Status", entry_set="Loan Status", txn_set="Closure", **kw)]


def frame(spark, rows: list[dict], table: str = "loan_entries"):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
