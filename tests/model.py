"""A plain-Python model of the booking rules, used as an independent check.

It walks every queue row by row and seats every traveller one at a time, with
none of the distributed shortcuts of the library.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
DEFAULTS = ["AAAAA", "AAAAA", "AAAAA", "0", "***", "***", "0000-00-00", "economy", "99:99:99", "-1"]
FIELDS = ["first_name", "last_name", "address", "age", "origin", "dest", "travel_date",
          "requested_class", "booking_time", "npass"]


def strip(s):
    return s.strip(WHITE)


def assemble(rows):
    """rows: dicts of pnr_rows. Returns {booking_seq: dict of ten text fields}."""
    sheet = [r for r in rows if r["sheet_name"] == "Sheet1"]
    header = {}
    for r in sheet:
        k = (r["table_no"], r["row_no"])
        if r["file_name"] not in header or k < header[r["file_name"]][0]:
            header[r["file_name"]] = (k, r["row_seq"])
    drop = {v[1] for v in header.values()}
    out = {}
    for r in sheet:
        if r["row_seq"] in drop:
            continue
        placed = {}
        pos = 0
        for c in r["cells"] or []:
            pos = c["ss_index"] if c["ss_index"] is not None else pos + 1
            placed.setdefault(pos, c["value"])
        vals = {}
        for i, name in enumerate(FIELDS, start=1):
            v = placed.get(i)
            vals[name] = strip(v) if v is not None else DEFAULTS[i - 1]
        vals["file_name"] = r["file_name"]
        out[r["row_seq"]] = vals
    return out


def _real_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def status_of(v):
    if v["origin"] == "***" or v["dest"] == "***" or v["travel_date"] == "0000-00-00" or v["npass"] == "-1":
        return "incomplete"
    ok = (
        re.fullmatch(r"-?[0-9]+", v["age"]) is not None
        and -2**31 <= int(v["age"]) < 2**31
        and re.fullmatch(r"[0-9]+", v["npass"]) is not None
        and v["requested_class"] in ("first", "business", "economy")
        and _real_date(v["travel_date"]) is not None
        and re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", v["booking_time"]) is not None
    )
    if not ok:
        return "bad_value"
    if int(v["npass"]) >= 300:
        return "party_too_large"
    return "valid"


def pad(t):
    if re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", t):
        return ":".join(p.rjust(2, "0") for p in t.split(":"))
    return t


def clean(raw):
    out = {}
    for seq, v in raw.items():
        st = status_of(v)
        row = dict(v)
        row["status"] = st
        row["booking_time"] = pad(v["booking_time"])
        if st == "valid":
            row["age"] = int(v["age"])
            row["npass"] = int(v["npass"])
            row["travel_day"] = _real_date(v["travel_date"])
            row["party_size"] = row["npass"] + 1
        else:
            row["age"] = row["npass"] = row["travel_day"] = row["party_size"] = None
        out[seq] = row
    return out


def register(valid):
    ids = {}
    for n, seq in enumerate(sorted(valid), start=1):
        v = valid[seq]
        ids[(v["first_name"], v["last_name"], v["address"], v["age"])] = n
    return ids


def allocate(valid, capacity=300, threshold=150, slots=18):
    served = {v["origin"] for v in valid.values()}
    result = {}
    queues = defaultdict(list)
    for seq, v in valid.items():
        if v["origin"] == v["dest"]:
            result[seq] = dict(queue_pos=None, waiting=None, leg=None, outcome="self_route")
        elif v["dest"] not in served:
            result[seq] = dict(queue_pos=None, waiting=None, leg=None, outcome="unserved_dest")
        else:
            queues[(v["travel_day"], v["origin"], v["dest"])].append(seq)
    for key, seqs in queues.items():
        seqs.sort(key=lambda s: (valid[s]["booking_time"], s))
        sizes = [valid[s]["party_size"] for s in seqs]
        suffix = [0] * (len(seqs) + 1)
        for i in range(len(seqs) - 1, -1, -1):
            suffix[i] = suffix[i + 1] + sizes[i]
        leg, free = 0, capacity
        for i, s in enumerate(seqs):
            p, waiting = sizes[i], suffix[i]
            if p <= free:
                out, got = "confirmed", leg
                free -= p
            elif waiting < threshold:
                out, got = "low_demand", None
            elif leg == slots - 1:
                out, got = "no_slot", None
            else:
                leg += 1
                free = capacity - p
                out, got = "confirmed", leg
            result[s] = dict(queue_pos=i + 1, waiting=waiting, leg=got, outcome=out)
    return result


def flights(valid, alloc):
    served = sorted({v["origin"] for v in valid.values()})
    days = sorted({v["travel_day"] for v in valid.values()})
    legs = {(d, o, t, 0) for d in days for o in served for t in served if o != t}
    for s, a in alloc.items():
        if a["outcome"] == "confirmed" and a["leg"] > 0:
            v = valid[s]
            legs.add((v["travel_day"], v["origin"], v["dest"], a["leg"]))
    out = {}
    for n, k in enumerate(sorted(legs, key=lambda k: (k[0], k[1].encode(), k[2].encode(), k[3])), start=1):
        out[k] = n
    return out


def seat_rows():
    from aerobook.config import SeatLayout

    return SeatLayout().rows()


def seat_travellers(valid, alloc, flight_ids, passenger_ids):
    """{(flight_id, seat_number): (passenger_id, booking_seq, member, cabin)}."""
    caps = {"first": 50, "business": 100, "economy": 150}
    order = ["first", "business", "economy"]
    labels = defaultdict(dict)
    for cabin, ordinal, seat in seat_rows():
        labels[cabin][ordinal] = seat
    per_flight = defaultdict(list)
    for s, a in alloc.items():
        if a["outcome"] != "confirmed":
            continue
        v = valid[s]
        fid = flight_ids[(v["travel_day"], v["origin"], v["dest"], a["leg"])]
        for m in range(1, v["party_size"] + 1):
            per_flight[fid].append((a["queue_pos"], m, s, v))
    out = {}
    for fid, travellers in per_flight.items():
        travellers.sort(key=lambda t: (t[0], t[1]))
        used = {c: 0 for c in order}
        for qp, m, s, v in travellers:
            want = v["requested_class"]
            cabin = want if used[want] < caps[want] else next(c for c in order if used[c] < caps[c])
            used[cabin] += 1
            pid = passenger_ids[(v["first_name"], v["last_name"], v["address"], v["age"])]
            out[(fid, labels[cabin][used[cabin]])] = (pid, s, m, cabin)
    return out


def missing_fields(rows):
    """{(file_name, field): rows where the field had no cell or a cell without data}."""
    sheet = [r for r in rows if r["sheet_name"] == "Sheet1"]
    header = {}
    for r in sheet:
        k = (r["table_no"], r["row_no"])
        if r["file_name"] not in header or k < header[r["file_name"]][0]:
            header[r["file_name"]] = (k, r["row_seq"])
    drop = {v[1] for v in header.values()}
    out = defaultdict(int)
    for r in sheet:
        if r["row_seq"] in drop:
            continue
        placed, pos = {}, 0
        for c in r["cells"] or []:
            pos = c["ss_index"] if c["ss_index"] is not None else pos + 1
            placed.setdefault(pos, c["value"])
        for i, name in enumerate(FIELDS, start=1):
            if placed.get(i) is None:
                out[(r["file_name"], name)] += 1
    return dict(out)
