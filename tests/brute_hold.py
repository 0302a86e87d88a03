"""Brute-force hold-and-release: a direct day-by-day loop over Python rows.

Used only by the tests, as an independent statement of the rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict

QTY_REASON = "Qty sold is null"
VENDOR_REASON = "Vendor_ID is null"
SALE = ("Sale_ID", "Product_ID", "Quantity_Sold", "Vendor_ID", "Sale_Date", "Sale_Amount", "Sale_Currency")


def replay(lines, null_aware=False, hold=None, written=None):
    """``lines``: dicts with the seven sale columns and Batch_Date.

    Returns (valid Counter of (day, *sale), final hold Counter of
    (*sale, reason, held day), hold sizes Counter of (day, reason),
    released Counter of (Sale_ID, day)).
    """
    days = sorted({r["Batch_Date"] for r in lines})
    by_day = defaultdict(list)
    for r in lines:
        by_day[r["Batch_Date"]].append(r)
    hold = list(hold or [])
    valid, sizes, released = Counter(), Counter(), Counter()
    for d in days:
        today = by_day[d]
        today_ids = {r["Sale_ID"] for r in today if r["Sale_ID"] is not None}
        today_has_null = any(r["Sale_ID"] is None for r in today)
        held_by_id = defaultdict(list)
        for h in hold:
            if h["Sale_ID"] is not None:
                held_by_id[h["Sale_ID"]].append(h)
        new_hold = []
        for line in today:
            partners = held_by_id.get(line["Sale_ID"], []) if line["Sale_ID"] is not None else []
            for h in (partners or [None]):
                row = dict(line)
                if h is not None:
                    if row["Quantity_Sold"] is None:
                        row["Quantity_Sold"] = h["Quantity_Sold"]
                    if row["Vendor_ID"] is None:
                        row["Vendor_ID"] = h["Vendor_ID"]
                if row["Quantity_Sold"] is not None and row["Vendor_ID"] is not None:
                    valid[(d, *(row[c] for c in SALE))] += 1
                    if h is not None:
                        released[(row["Sale_ID"], d)] += 1
                else:
                    row["Hold_Reason"] = QTY_REASON if row["Quantity_Sold"] is None else VENDOR_REASON
                    row["Held_Date"] = d
                    new_hold.append(row)
                    if written is not None:
                        written.append((row["Sale_ID"], row["Hold_Reason"], d))
        for h in hold:
            if null_aware:
                keep = h["Sale_ID"] is not None and h["Sale_ID"] not in today_ids and not today_has_null
            else:
                keep = h["Sale_ID"] is None or h["Sale_ID"] not in today_ids
            if keep:
                new_hold.append(h)
        hold = new_hold
        for h in hold:
            sizes[(d, h["Hold_Reason"])] += 1
    final = Counter((*(h[c] for c in SALE), h["Hold_Reason"], h["Held_Date"]) for h in hold)
    return valid, final, sizes, released, hold
