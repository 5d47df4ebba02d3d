"""Plain-Python reference implementations: apply change requests one by one, as the forms would.

Used only by tests, on small folders, to check the set-based Spark jobs.
"""

from __future__ import annotations

import re

from tests.oracle import duck_rows

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
DEC_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def table(root: str, name: str) -> list[dict]:
    con_rows = duck_rows(root, f"SELECT * FROM {name}")
    cols = [r[0] for r in duck_rows(root, f"DESCRIBE {name}")]
    return [dict(zip(cols, r)) for r in con_rows]


def requests(root: str, action: str, target: str, batch: str = "change_requests") -> list[dict]:
    rows = table(root, batch)
    out = [r for r in rows if r["action"] == action and r["target"] == target]
    return sorted(out, key=lambda r: r["seq"])


def supplied(v) -> bool:
    return v is not None and v.strip(" ") != ""


def first_value(pairs, field):
    for p in pairs:
        if p["field"] == field:
            return p["value"]
    return None


def read_value(field, text, kinds):
    """Typed value of a form text, or raise ValueError when it cannot be read."""
    kind = kinds.get(field, "string")
    if kind in ("long", "int"):
        t = text.strip(" ")
        if not INT_TEXT.match(t):
            raise ValueError(field)
        return int(t)
    if kind == "double":
        t = text.strip(" ")
        if not DEC_TEXT.match(t):
            raise ValueError(field)
        return float(t)
    if field == "counteragent_name":
        return text.replace("'", '"')
    return text


def parse(pairs, kinds):
    """Supplied pairs as a dict (first pair per field); None when a field has two values."""
    out = {}
    for p in pairs:
        if not supplied(p["value"]):
            continue
        if p["field"] not in kinds:
            raise ValueError(p["field"])
        v = read_value(p["field"], p["value"], kinds)
        if p["field"] in out and out[p["field"]] != v:
            out["__never__"] = True
        out.setdefault(p["field"], v)
    return out


def matches(row, conds) -> bool:
    if conds.get("__never__"):
        return False
    return all(row.get(k) is not None and row.get(k) == v for k, v in conds.items())


COUNTERAGENT_KINDS = {
    "counteragent_id": "long",
    "counteragent_name": "string",
    "contact_person": "string",
    "phone_number": "long",
    "address": "string",
}
EMPLOYEE_KINDS = {
    "employee_id": "long",
    "employee_role": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
}


def update_where(root: str, login: str | None = None) -> list[dict]:
    rows = table(root, "counteragent")
    for r in requests(root, "update", "counteragent"):
        if login is not None and r["login"] != login:
            continue
        try:
            conds = parse(r["conditions"], COUNTERAGENT_KINDS)
            sets = parse(r["assignments"], COUNTERAGENT_KINDS)
        except ValueError:
            continue
        sets.pop("__never__", None)
        if not conds or not sets:
            continue
        for row in rows:
            if matches(row, conds):
                row.update(sets)
    return rows


def delete_where(root: str, login: str | None = None) -> list[dict]:
    rows = table(root, "employee")
    assign = table(root, "invoice_employee")
    refs = {a["responsible"] for a in assign} | {a["granted_access"] for a in assign}
    for r in requests(root, "delete", "employee"):
        if login is not None and r["login"] != login:
            continue
        try:
            conds = parse(r["conditions"], EMPLOYEE_KINDS)
        except ValueError:
            continue
        if not conds:
            continue
        hit = [row for row in rows if matches(row, conds)]
        if any(row["employee_id"] in refs for row in hit):
            continue
        rows = [row for row in rows if not matches(row, conds)]
    return rows


def insert_rows(root: str) -> list[tuple]:
    staff = table(root, "employee")
    h = max(e["employee_id"] for e in staff)
    out = []
    limits = {"employee_role": 25, "last_name": 35, "first_name": 35, "patronymic": 35}
    for r in requests(root, "insert", "employee"):
        vals = {f: first_value(r["assignments"], f) for f in limits}
        if not all(supplied(v) for v in vals.values()):
            out.append((r["seq"], "rejected", "missing_required", None))
        elif any(len(vals[f]) > n for f, n in limits.items()):
            out.append((r["seq"], "rejected", "too_long", None))
        else:
            h += 1
            out.append((r["seq"], "inserted", None, h))
    return out


VIEW_KINDS = {
    "warehouse_number": "int",
    "room_number": "int",
    "rack_number": "int",
    "shelf_number": "int",
    "detail_id": "long",
    "type_detail": "string",
    "weight": "double",
}


class Stock:
    """The five location tables in memory, with the parts view computed on demand."""

    def __init__(self, root: str):
        self.t = {n: table(root, n) for n in ["warehouse", "room", "rack", "shelf", "details"]}

    def index(self, name, key):
        return {r[key]: r for r in self.t[name]}

    def view(self):
        wh, ro, ra, sh = (self.index("warehouse", "warehouse_id"), self.index("room", "room_id"),
                          self.index("rack", "rack_id"), self.index("shelf", "shelf_id"))
        out = []
        for d in self.t["details"]:
            s = sh.get(d["shelfid"])
            k = ra.get(s["rackid"]) if s else None
            r = ro.get(k["roomid"]) if k else None
            w = wh.get(r["warehouseid"]) if r else None
            if w is None:
                continue
            out.append({"warehouse_number": w["warehouse_number"], "room_number": r["room_number"],
                        "rack_number": k["rack_number"], "shelf_number": s["shelf_number"],
                        "type_detail": d["type_detail"], "weight": d["weight"], "detail_id": d["detail_id"],
                        "_row": d, "_shelf": s, "_rack": k, "_room": r, "_wh": w})
        return out


def delete_parts_prune(root: str) -> list[tuple]:
    st = Stock(root)
    used = {line["detailid"] for line in table(root, "invoice_detail")}
    out = []
    for r in requests(root, "delete", "warehouse_details_view"):
        try:
            conds = parse(r["conditions"], VIEW_KINDS)
        except ValueError:
            out.append((r["seq"], "rejected", 0, 0, 0, 0, 0))
            continue
        if not conds:
            out.append((r["seq"], "rejected", 0, 0, 0, 0, 0))
            continue
        hit = [v for v in st.view() if matches(v, conds)]
        if any(v["detail_id"] in used for v in hit):
            out.append((r["seq"], "rejected", 0, 0, 0, 0, 0))
            continue
        ids = {v["detail_id"] for v in hit}
        shelves = {d["shelfid"] for d in st.t["details"] if d["detail_id"] in ids}
        st.t["details"] = [d for d in st.t["details"] if d["detail_id"] not in ids]
        counts = [len(ids)]
        parents = shelves
        for name, key, child, link, up in [("shelf", "shelf_id", "details", "shelfid", "rackid"),
                                            ("rack", "rack_id", "shelf", "rackid", "roomid"),
                                            ("room", "room_id", "rack", "roomid", "warehouseid"),
                                            ("warehouse", "warehouse_id", "room", "warehouseid", None)]:
            full = {c[link] for c in st.t[child]}
            empty = {p for p in parents if p not in full and p in {x[key] for x in st.t[name]}}
            nxt = {x[up] for x in st.t[name] if x[key] in empty} if up else set()
            st.t[name] = [x for x in st.t[name] if x[key] not in empty]
            counts.append(len(empty))
            parents = nxt
        out.append((r["seq"], "deleted", *counts))
    return out


def delete_warehouse_cascade(root: str) -> list[tuple]:
    st = Stock(root)
    used = {line["detailid"] for line in table(root, "invoice_detail")}
    out = []
    for r in requests(root, "delete", "warehouse"):
        text = first_value(r["conditions"], "warehouse_id")
        if not supplied(text) or not INT_TEXT.match(text.strip(" ")):
            out.append((r["seq"], "rejected", 0, 0, 0, 0, 0))
            continue
        site = int(text.strip(" "))
        if site not in {w["warehouse_id"] for w in st.t["warehouse"]}:
            out.append((r["seq"], "deleted", 0, 0, 0, 0, 0))
            continue
        rooms = {x["room_id"] for x in st.t["room"] if x["warehouseid"] == site}
        racks = {x["rack_id"] for x in st.t["rack"] if x["roomid"] in rooms}
        shelves = {x["shelf_id"] for x in st.t["shelf"] if x["rackid"] in racks}
        parts = {x["detail_id"] for x in st.t["details"] if x["shelfid"] in shelves}
        if parts & used:
            out.append((r["seq"], "rejected", 0, 0, 0, 0, 0))
            continue
        st.t["warehouse"] = [x for x in st.t["warehouse"] if x["warehouse_id"] != site]
        st.t["room"] = [x for x in st.t["room"] if x["room_id"] not in rooms]
        st.t["rack"] = [x for x in st.t["rack"] if x["rack_id"] not in racks]
        st.t["shelf"] = [x for x in st.t["shelf"] if x["shelf_id"] not in shelves]
        st.t["details"] = [x for x in st.t["details"] if x["detail_id"] not in parts]
        out.append((r["seq"], "deleted", 1, len(rooms), len(racks), len(shelves), len(parts)))
    return out


def insert_parts(root: str) -> list[tuple]:
    st = Stock(root)
    tops = {n: max(x[k] for x in st.t[n]) for n, k in [("warehouse", "warehouse_id"), ("room", "room_id"),
                                                       ("rack", "rack_id"), ("shelf", "shelf_id"), ("details", "detail_id")]}
    out = []
    fields = ["warehouse_number", "room_number", "rack_number", "shelf_number", "type_detail", "weight"]
    for r in requests(root, "insert", "warehouse_details_view"):
        vals = {f: first_value(r["assignments"], f) for f in fields}
        if not all(supplied(v) for v in vals.values()):
            out.append((r["seq"], "rejected", "missing_required", None, None, None, None))
            continue
        try:
            nums = [read_value(f, vals[f], VIEW_KINDS) for f in fields[:4]]
            read_value("weight", vals["weight"], VIEW_KINDS)
        except ValueError:
            out.append((r["seq"], "rejected", "bad_value", None, None, None, None))
            continue
        if any(not (-2**31 <= n < 2**31) for n in nums):
            out.append((r["seq"], "rejected", "bad_value", None, None, None, None))
            continue
        made = []
        parent = None
        for (name, key, link), num in zip([("warehouse", "warehouse_id", None), ("room", "room_id", "warehouseid"),
                                           ("rack", "rack_id", "roomid"), ("shelf", "shelf_id", "rackid")], nums):
            numcol = f"{name}_number"
            found = [x[key] for x in st.t[name] if x[numcol] == num and (link is None or x[link] == parent)]
            if found:
                parent = min(found)
                made.append(False)
            else:
                tops[name] += 1
                row = {key: tops[name], numcol: num}
                if link:
                    row[link] = parent
                else:
                    row["address"] = "default address"
                st.t[name].append(row)
                parent = tops[name]
                made.append(True)
        tops["details"] += 1
        out.append((r["seq"], "inserted", None, *made))
    return out


def update_part_attributes(root: str) -> list[tuple]:
    st = Stock(root)
    for r in requests(root, "update", "warehouse_details_view"):
        try:
            conds = parse(r["conditions"], VIEW_KINDS)
        except ValueError:
            continue
        if not conds:
            continue
        sets = {}
        for p in r["assignments"]:
            if supplied(p["value"]) and p["field"] in ("type_detail", "weight") and p["field"] not in sets:
                try:
                    sets[p["field"]] = read_value(p["field"], p["value"], VIEW_KINDS)
                except ValueError:
                    continue
        hit = [v for v in st.view() if matches(v, conds)]
        for v in hit:
            v["_row"].update(sets)
    return [(d["detail_id"], d["shelfid"], d["weight"], d["type_detail"]) for d in st.t["details"]]


def update_parts(root: str) -> list[tuple]:
    st = Stock(root)
    levels = [("warehouse_number", "_wh"), ("room_number", "_room"), ("rack_number", "_rack"), ("shelf_number", "_shelf")]
    for r in requests(root, "update", "warehouse_details_view"):
        try:
            conds = parse(r["conditions"], VIEW_KINDS)
            sets = parse(r["assignments"], VIEW_KINDS)
        except ValueError:
            continue
        sets.pop("__never__", None)
        if not conds or not sets:
            continue
        for v in [v for v in st.view() if matches(v, conds)]:
            for field, ref in levels:
                if field in sets:
                    v[ref][field] = sets[field]
            for d in st.t["details"]:
                if d["detail_id"] == v["detail_id"]:
                    for f in ("type_detail", "weight"):
                        if f in sets:
                            d[f] = sets[f]
    cols = ["warehouse_number", "room_number", "rack_number", "shelf_number", "type_detail", "weight", "detail_id"]
    return [tuple(v[c] for c in cols) for v in st.view()]


BOOL_TRUE, BOOL_FALSE = {"t", "true", "y", "yes", "1"}, {"f", "false", "n", "no", "0"}
LOOSE_BOTH = ["true", "1", "да", "yes", "y"]
LOOSE_TYPE = LOOSE_BOTH + ["выгрузка", "выгрузить", "отправка"]
LOOSE_STATUS = LOOSE_BOTH + ["завершено", "готово", "выполнено", "done"]
NOTE_KINDS = {
    "invoice_id": "long", "counteragent_name": "string", "date_time": "text", "type_invoice_text": "string",
    "status_text": "string", "type_detail": "string", "quantity": "int", "responsible_last_name": "string",
    "responsible_first_name": "string", "responsible_patronymic": "string", "responsible_id": "long",
    "status_bool": "boolean", "type_invoice_bool": "boolean",
}


def parse_bool(text):
    if text is None:
        return None
    w = text.strip().lower()
    return True if w in BOOL_TRUE else False if w in BOOL_FALSE else None


def ts_text(v):
    """A timestamp as Spark prints it: fraction without trailing zeros."""
    s = v.strftime("%Y-%m-%d %H:%M:%S")
    if v.microsecond:
        s += ("." + f"{v.microsecond:06d}").rstrip("0")
    return s


def note_value(field, text):
    kind = NOTE_KINDS.get(field, "string")
    if kind == "boolean":
        b = parse_bool(text)
        if b is None:
            raise ValueError(field)
        return b
    return text if kind in ("text", "string") else read_value(field, text, NOTE_KINDS)


def parse_note(pairs, keep_unreadable=False):
    out = {}
    for p in pairs:
        if not supplied(p["value"]):
            continue
        if p["field"] not in NOTE_KINDS:
            raise ValueError(p["field"])
        try:
            v = note_value(p["field"], p["value"])
        except ValueError:
            if not keep_unreadable:
                raise
            v = p["value"]
        if p["field"] in out and out[p["field"]] != v:
            out["__never__"] = True
        out.setdefault(p["field"], v)
    return out


class Notes:
    def __init__(self, root):
        self.t = {n: table(root, n) for n in ["invoice", "invoice_detail", "details", "invoice_employee", "employee", "counteragent"]}

    def view(self):
        partners, parts, staff, lines, assigns = {}, {}, {}, {}, {}
        for c in self.t["counteragent"]:
            partners.setdefault(c["counteragent_id"], []).append(c)
        for d in self.t["details"]:
            parts.setdefault(d["detail_id"], []).append(d)
        for e in self.t["employee"]:
            staff.setdefault(e["employee_id"], []).append(e)
        for line in self.t["invoice_detail"]:
            lines.setdefault(line["invoiceid"], []).append(line)
        for a in self.t["invoice_employee"]:
            assigns.setdefault(a["invoiceid"], []).append(a)
        out = []
        for i in self.t["invoice"]:
            for c in partners.get(i["counteragentid"], []):
                for line in lines.get(i["invoice_id"], []):
                    for d in parts.get(line["detailid"], []):
                        for a in assigns.get(i["invoice_id"], []):
                            for e in staff.get(a["responsible"], []):
                                out.append({
                                    "invoice_id": i["invoice_id"], "counteragent_name": c["counteragent_name"],
                                    "date_time": ts_text(i["date_time"]),
                                    "type_invoice_text": "Выгрузка" if i["type_invoice"] is True else "Отгрузка",
                                    "status_text": "Завершено" if i["status"] is True else "В процессе",
                                    "type_detail": d["type_detail"], "quantity": line["quantity"],
                                    "responsible_last_name": e["last_name"], "responsible_first_name": e["first_name"],
                                    "responsible_patronymic": e["patronymic"], "responsible_id": e["employee_id"],
                                    "status_bool": i["status"], "type_invoice_bool": i["type_invoice"],
                                    "detailid": line["detailid"], "_inv": i,
                                })
        return out


def status_only(root):
    inv = {i["invoice_id"]: i for i in table(root, "invoice")}
    out = []
    for r in requests(root, "update", "invoice"):
        note_text = first_value(r["conditions"], "invoice_id")
        values = [p for p in r["assignments"] if supplied(p["value"])]
        status_text = next((p["value"] for p in values if p["field"] == "status"), None)
        if any(p["field"] != "status" for p in values):
            out.append((r["seq"], "field_not_editable", None))
        elif not INT_TEXT.match((note_text or "").strip(" ")):
            out.append((r["seq"], "bad_value", None))
        elif status_text is not None and parse_bool(status_text) is None:
            out.append((r["seq"], "bad_value", None))
        elif status_text is None:
            out.append((r["seq"], "missing_required", None))
        else:
            s, note = parse_bool(status_text), int(note_text.strip(" "))
            if note in inv and inv[note]["status"] is not s:
                inv[note]["status"] = s
                out.append((r["seq"], "changed", s))
            else:
                out.append((r["seq"], "unchanged", s))
    return out


def delete_notes(root, purge=False):
    st = Notes(root)
    out = []
    for r in requests(root, "delete", "invoice_details_view"):
        try:
            conds = parse_note(r["conditions"])
        except ValueError:
            out.append((r["seq"], "rejected", 0, 0) if purge else (r["seq"], "rejected", 0, 0, 0))
            continue
        if not conds:
            out.append((r["seq"], "rejected", 0, 0) if purge else (r["seq"], "rejected", 0, 0, 0))
            continue
        hits = [v for v in st.view() if matches(v, conds)]
        ids = {v["invoice_id"] for v in hits}
        lines = sum(1 for x in st.t["invoice_detail"] if x["invoiceid"] in ids)
        assigns = sum(1 for x in st.t["invoice_employee"] if x["invoiceid"] in ids)
        st.t["invoice"] = [x for x in st.t["invoice"] if x["invoice_id"] not in ids]
        st.t["invoice_detail"] = [x for x in st.t["invoice_detail"] if x["invoiceid"] not in ids]
        st.t["invoice_employee"] = [x for x in st.t["invoice_employee"] if x["invoiceid"] not in ids]
        if purge:
            still = {x["detailid"] for x in st.t["invoice_detail"]}
            gone = {v["detailid"] for v in hits if v["detailid"] not in still}
            st.t["details"] = [x for x in st.t["details"] if x["detail_id"] not in gone]
            out.append((r["seq"], "deleted", len(ids), len(gone)))
        else:
            out.append((r["seq"], "deleted", len(ids), lines, assigns))
    return out


def flag_edits(root, batch="change_requests"):
    """The note table after all edits, and (seq, outcome, matched, changed) per request."""
    st = Notes(root)
    outcomes = []
    for r in requests(root, "update", "invoice_details_view", batch):
        outcomes.append((r["seq"], "rejected", 0, 0))
        try:
            conds = parse_note(r["conditions"])
            sets = parse_note(r["assignments"], keep_unreadable=True)
        except ValueError:
            continue
        sets.pop("__never__", None)
        if not conds or not sets:
            continue
        hits = [v for v in st.view() if matches(v, conds)]
        refused = False
        edits = {}
        for v in hits:
            differs = {f: f in sets and sets[f] != v[f] for f in ("type_invoice_text", "status_text")}
            other = any(f not in ("type_invoice_text", "status_text", "type_invoice_bool", "status_bool", "responsible_id")
                        and v.get(f) != val for f, val in sets.items())
            if not any(differs.values()):
                refused = refused or other
                continue
            edits.setdefault(v["invoice_id"], {}).update({f: sets[f] for f, d in differs.items() if d})
        if refused:
            continue
        before = {i["invoice_id"]: (i["type_invoice"], i["status"]) for i in st.t["invoice"]}
        for i in st.t["invoice"]:
            e = edits.get(i["invoice_id"])
            if e:
                if "type_invoice_text" in e:
                    i["type_invoice"] = e["type_invoice_text"].strip(" ").lower() in LOOSE_TYPE
                if "status_text" in e:
                    i["status"] = e["status_text"].strip(" ").lower() in LOOSE_STATUS
        changed = sum(before[i["invoice_id"]] != (i["type_invoice"], i["status"]) for i in st.t["invoice"])
        outcomes[-1] = (r["seq"], "applied", len({v["invoice_id"] for v in hits}), changed)
    return outcomes, [tuple(i[c] for c in ["invoice_id", "counteragentid", "date_time", "type_invoice", "status"]) for i in st.t["invoice"]]


def judged_edits(root):
    view = Notes(root).view()
    out = []
    for r in requests(root, "update", "invoice_details_view"):
        try:
            conds = parse_note(r["conditions"])
            sets = parse_note(r["assignments"], keep_unreadable=True)
        except ValueError:
            conds = {}
        hits = [v for v in view if matches(v, conds)] if conds else []
        typed = sets.get("status_text")
        read = typed is not None and typed.strip(" ").lower() in LOOSE_STATUS
        moves = all(typed is not None and v["status_bool"] is not None and v["status_bool"] != read for v in hits)
        ok = bool(conds) and (r["login"] == "manager" or (r["login"] == "clerk" and moves))
        out.append((r["seq"], ok, len({v["invoice_id"] for v in hits}) if ok else 0))
    return out


# Typed dates and what they mean; filled by the tests, which check the reading of dates by itself.
DATES: dict = {}


def _lowest(rows, keyf, idc):
    out = {}
    for r in rows:
        k = keyf(r)
        if k is None or any(x is None for x in (k if isinstance(k, tuple) else (k,))) or r[idc] is None:
            continue
        out[k] = min(out.get(k, r[idc]), r[idc])
    return out


def _flag(label, typed, field, trimmed):
    given = label is not None and ((label.strip(" ") if trimmed else label) != "")
    if given:
        return label.strip(" ").lower() in (LOOSE_TYPE if field == "type" else LOOSE_STATUS)
    b = parse_bool(typed)
    return bool(b) if b is not None else False


def note_request(r, partners, parts, staff, trimmed):
    a = r["assignments"]
    v = {f: first_value(a, f) for f in ["invoice_id", "counteragent_name", "date_time", "type_detail", "quantity",
                                         "responsible_last_name", "responsible_first_name", "responsible_patronymic"]}
    s = {f: (x if supplied(x) else None) for f, x in v.items()}
    name = s["counteragent_name"].replace("'", '"') if s["counteragent_name"] else None
    names = (s["responsible_last_name"], s["responsible_first_name"], s["responsible_patronymic"])
    qty = int(s["quantity"].strip(" ")) if s["quantity"] and INT_TEXT.match(s["quantity"].strip(" ")) else None
    if qty is not None and not (-2**31 <= qty < 2**31):
        qty = None
    sid = int(s["invoice_id"].strip(" ")) if s["invoice_id"] and INT_TEXT.match(s["invoice_id"].strip(" ")) else None
    return {
        "seq": r["seq"], "ts": r["ts"], "s": s, "sid": sid, "qty": qty,
        "pid": partners.get(name) if name else None,
        "did": parts.get(s["type_detail"]) if s["type_detail"] else None,
        "eid": staff.get(names) if all(names) else None,
        "date": DATES[s["date_time"]] if s["date_time"] else None,
        "ty": _flag(first_value(a, "type_invoice_text"), first_value(a, "type_invoice_bool"), "type", trimmed),
        "st": _flag(first_value(a, "status_text"), first_value(a, "status_bool"), "status", trimmed),
    }


def _lookups(root):
    partners = _lowest(table(root, "counteragent"), lambda r: r["counteragent_name"], "counteragent_id")
    parts = _lowest(table(root, "details"), lambda r: r["type_detail"], "detail_id")
    staff = _lowest(table(root, "employee"), lambda r: (r["last_name"], r["first_name"], r["patronymic"]), "employee_id")
    return partners, parts, staff


def upsert_headers(root):
    partners, parts, staff = _lookups(root)
    stored = {i["invoice_id"] for i in table(root, "invoice")}
    reqs = [note_request(r, partners, parts, staff, False) for r in requests(root, "insert", "invoice_details_view")]
    kept = [q for q in reqs if q["pid"] is not None and q["date"] is not None and (q["s"]["invoice_id"] is None or q["sid"] is not None)]
    top = max([*stored, *[q["sid"] for q in kept if q["sid"] is not None]])
    seen, out = set(), []
    for q in kept:
        if q["sid"] is None:
            top += 1
            out.append((q["seq"], None, "new", q["pid"], q["date"], q["ty"], q["st"]))
            continue
        action = "overwritten" if q["sid"] in stored or q["sid"] in seen else "inserted"
        seen.add(q["sid"])
        out.append((q["seq"], q["sid"], action, q["pid"], q["date"], q["ty"], q["st"]))
    return out


def assign_responsible(root):
    partners, parts, staff = _lookups(root)
    notes_ = {i["invoice_id"] for i in table(root, "invoice")}
    present = {(a["invoiceid"], a["responsible"]) for a in table(root, "invoice_employee")}
    out = []
    for r in requests(root, "insert", "invoice_details_view"):
        q = note_request(r, partners, parts, staff, True)
        if q["sid"] in notes_ and q["eid"] is not None and (q["sid"], q["eid"]) not in present:
            present.add((q["sid"], q["eid"]))
            out.append((q["sid"], q["eid"], q["eid"], q["ts"]))
    return out


def insert_invoices(root):
    partners, parts, staff = _lookups(root)
    inv = {i["invoice_id"]: dict(i) for i in table(root, "invoice")}
    lines = table(root, "invoice_detail")
    assigns = table(root, "invoice_employee")
    reqs = [note_request(r, partners, parts, staff, True) for r in requests(root, "insert", "invoice_details_view")]
    out, accepted = [], []
    for q in reqs:
        s = q["s"]
        if any(s[f] is None for f in ["counteragent_name", "date_time", "type_detail", "quantity",
                                      "responsible_last_name", "responsible_first_name", "responsible_patronymic"]):
            reason = "missing_required"
        elif q["date"] is None or q["qty"] is None or (s["invoice_id"] is not None and q["sid"] is None):
            reason = "bad_value"
        elif q["pid"] is None or q["did"] is None or q["eid"] is None:
            reason = "unknown_reference"
        else:
            reason = None
            accepted.append(q)
        out.append((q["seq"], reason or "applied", q["pid"], q["did"], q["eid"], q["date"], q["ty"], q["st"]))
    top = max([*inv, *[q["sid"] for q in accepted if q["sid"] is not None]])
    present = {(a["invoiceid"], a["responsible"]) for a in assigns}
    for q in accepted:
        note = q["sid"]
        if note is None:
            top += 1
            note = top
        inv[note] = {"invoice_id": note, "counteragentid": q["pid"], "date_time": q["date"], "type_invoice": q["ty"], "status": q["st"]}
        same = [x for x in lines if x["invoiceid"] == note and x["detailid"] == q["did"]]
        if same:
            for x in same:
                x["quantity"] = None if x["quantity"] is None else x["quantity"] + q["qty"]
        else:
            lines.append({"invoiceid": note, "detailid": q["did"], "quantity": q["qty"]})
        if (note, q["eid"]) not in present:
            present.add((note, q["eid"]))
            assigns.append({"invoiceid": note, "responsible": q["eid"], "granted_access": q["eid"], "when_granted": q["ts"]})
    return out, list(inv.values()), lines, assigns
