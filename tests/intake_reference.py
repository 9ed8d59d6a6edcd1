"""A plain-Python, row-at-a-time statement of the intake rules, used as a test oracle."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq

from formledger.operators.pdf import page_count


def _rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def _digits(v):
    return int(v) if v is not None and re.fullmatch(r"[0-9]+", v) else None


def _yn(v):
    if v is None:
        return None
    return {"Y": True, "N": False}.get(v.upper())


def expected_intake(tables_dir: str):
    files = _rows(tables_dir, "inbound_files")
    clients = {r["idclients"] for r in _rows(tables_dir, "ledger_clients")}
    projects = _rows(tables_dir, "ledger_projects")
    orders = _rows(tables_dir, "ledger_orders")
    types = _rows(tables_dir, "ledger_types")
    parts = _rows(tables_dir, "ledger_parts")
    batches = _rows(tables_dir, "ledger_batches")

    by_drop = {}
    for f in files:
        m = re.match(r"^intake/([^/]+)/(.*)$", f["path"])
        if m:
            by_drop.setdefault(m.group(1), {})[m.group(2)] = f

    requests = {}
    for drop in sorted(by_drop):
        req = by_drop[drop].get("request.csv")
        out = dict(drop=drop, client_id=None, project_id=None, order_id=None, form_type_id=None,
                   state=None, rush=None, van=None, match=None, quad=None, method=None)
        if req is None:
            out.update(accepted=False, reject_reason="no_request")
            requests[drop] = out
            continue
        lines = [line.removesuffix("\r") for line in bytes(req["content"]).decode("utf-8").split("\n")]
        header = lines[0].split(",")
        values = lines[1].split(",") if len(lines) >= 2 else None

        def field(name):
            if values is None or name not in header:
                return None
            i = header.index(name)
            return values[i] if i < len(values) else None

        cid = _digits(field("client_id"))
        oid = _digits(field("order_id"))
        tid = _digits(field("form_type_id"))
        pid = None
        if cid in clients:
            ps = [p["idprojects"] for p in projects if p["clients_idclients"] == cid]
            pid = max(ps) if ps else None
        state = field("state").upper() if field("state") is not None else None
        flags = {k: _yn(field(k)) for k in ("rush", "van", "match", "quad")}
        method = field("method").upper() if field("method") is not None else None
        method = method if method in ("D", "P") else None
        if cid not in clients:
            reason = "unknown_client"
        elif pid is None:
            reason = "no_project"
        elif oid is None or (oid != 0 and not any(
                o["idorders"] == oid and o["projects_idprojects"] == pid for o in orders)):
            reason = "unknown_order"
        elif not any(t["idtypes"] == tid and t["projects_idprojects"] == pid for t in types):
            reason = "unknown_type"
        elif any(v is None for v in flags.values()):
            reason = "bad_answer"
        elif method is None:
            reason = "bad_method"
        else:
            reason = None
        out.update(client_id=cid, project_id=pid, order_id=oid, form_type_id=tid, state=state,
                   method=method, accepted=reason is None, reject_reason=reason, **flags)
        requests[drop] = out

    accepted = [d for d in sorted(requests) if requests[d]["accepted"]]
    next_order = max([o["idorders"] for o in orders] or [0])
    new_orders = {}
    for d in accepted:
        if requests[d]["order_id"] == 0:
            next_order += 1
            new_orders[d] = next_order
    next_part = max([p["idpieces"] for p in parts] or [0])
    new_parts = {}
    for d in accepted:
        next_part += 1
        new_parts[d] = next_part

    order_project = {o["idorders"]: o["projects_idprojects"] for o in orders}
    part_order = {p["idpieces"]: p["orders_idorders"] for p in parts}
    project_max = {}
    for b in batches:
        o = part_order.get(b["parts_idparts"])
        if o is None or o not in order_project:
            continue
        pr = order_project[o]
        project_max[pr] = max(project_max.get(pr, b["idbatches"]), b["idbatches"])

    def scans(d):
        return sorted((rel[len("scans/"):], f) for rel, f in by_drop[d].items()
                      if rel.startswith("scans/"))

    def manifest(d):
        f = by_drop[d].get("manifest.csv")
        if f is None:
            return []
        reader = csv.DictReader(io.StringIO(bytes(f["content"]).decode("utf-8"), newline=""))
        return [row.get("Batch Name") for row in reader]

    next_in_space = {}
    ranges, batches_out = {}, []
    for d in accepted:
        r = requests[d]
        items = scans(d) if r["method"] == "D" else manifest(d)
        if r["project_id"] in project_max:
            space, base = ("project", r["project_id"]), project_max[r["project_id"]] + 1
        else:
            space, base = ("client", r["client_id"]), r["client_id"] * 10_000_000 + 1
        start = next_in_space.get(space, base)
        next_in_space[space] = start + len(items)
        ranges[d] = dict(drop=d, client_id=r["client_id"], n_batches=len(items), start_id=start,
                         end_id=start + len(items) - 1)
        for i, item in enumerate(items):
            bid = start + i
            if r["method"] == "D":
                rel, f = item
                name = rel.rsplit("/", 1)[-1]
                ext = name.rsplit(".", 1)[1].lower() if "." in name else ""
                pages = 1
                if ext == "pdf":
                    c = page_count(bytes(f["content"]))
                    pages = c if c is not None else 1
                vendor = "%010d" % bid + (f".{ext}" if ext else "")
                batches_out.append(dict(drop=d, idbatches=bid, parts_idparts=new_parts[d],
                                        client_filename=rel, original_filename=rel,
                                        vendor_filename=vendor, initial_item_count=pages,
                                        source_path=f["path"]))
            else:
                batches_out.append(dict(drop=d, idbatches=bid, parts_idparts=new_parts[d],
                                        client_filename=item, original_filename=item,
                                        vendor_filename=str(bid), initial_item_count=None,
                                        source_path=None))
    existing = {b["idbatches"] for b in batches}
    collisions = sorted((b["drop"], b["idbatches"]) for b in batches_out if b["idbatches"] in existing)
    return dict(requests=requests, new_orders=new_orders, new_parts=new_parts, ranges=ranges,
                batches=batches_out, collisions=collisions)
