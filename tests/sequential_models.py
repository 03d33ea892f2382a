"""Row-by-row models of the bulk loads, applying one request at a time.

They follow the load rules literally (a loop over posts in seq order against
the tables as earlier posts left them) and serve as the brute-force reference
for the set-based Spark loads.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq

WS = re.compile(r"^\s+|\s+$", re.ASCII)
WHOLE = re.compile(r"[+-]?[0-9]+", re.ASCII)
STANDARD = [("member", "會員"), ("orders", "訂單"), ("product", "商品"), ("inquiry", "詢問"), ("permission", "權限")]


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_posts(root, form):
    seen, out = set(), []
    for r in rows(root, "shop_web_form"):
        if r["form"] != form:
            continue
        key = tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return sorted(out, key=lambda r: r["seq"])


def blank(v):
    return v is None or v == ""


def whole(v):
    if v is None:
        return None
    t = WS.sub("", v)
    if WHOLE.fullmatch(t):
        n = int(t)
        if -(2**63) <= n < 2**63:
            return n
    return None


def stored_name(pid, file_name):
    s = re.sub(r"[/\s]+", "_", f"{pid}_{file_name}", flags=re.ASCII)
    s = re.sub(r"[^A-Za-z0-9_.\-]", "", s)
    return re.sub(r"^[._]+|[._]+$", "", s)


def in32(n):
    return -2147483648 <= n <= 2147483647


def product_intake(root):
    """seq -> (outcome, product_id, name, price, category_id, images)."""
    products = max((r["id"] for r in rows(root, "shop_product")), default=0)
    images = max((r["id"] for r in rows(root, "shop_image")), default=0)
    cats = {r["id"] for r in rows(root, "shop_category")}
    out = {}
    for p in distinct_posts(root, "product_add"):
        price, cat = whole(p["price"]), whole(p["category_id"])
        slots = [(i, f) for i, f in enumerate(p["images"] or []) if f not in (None, "")]
        pid = products + 1
        if blank(p["name"]) or blank(p["price"]) or blank(p["category_id"]):
            o = "bad_form"
        elif price is None or cat is None:
            o = "bad_type"
        elif (len(p["name"]) > 100 or not in32(price) or not in32(cat)
              or any(len(stored_name(pid, f)) > 500 for _, f in slots)):
            o = "invalid"
        elif cat not in cats:
            o = "missing_category"
        else:
            o = "accepted"
        if o == "accepted":
            products = pid
            imgs = []
            for i, f in slots:
                images += 1
                imgs.append((images, stored_name(pid, f), i == 0))
            out[p["seq"]] = (o, pid, p["name"], price, cat, imgs)
        else:
            out[p["seq"]] = (o, None, p["name"], price, cat, None)
    return out


def admin_setup(root):
    """seq -> (outcome, admin_id, role_id, role_created, new_grants)."""
    admins = rows(root, "shop_admin")
    roles = rows(root, "shop_role")
    perms = rows(root, "shop_permission")
    grants = {(g["role_id"], g["permission_id"]) for g in rows(root, "shop_role_permission")}
    emails = {a["email"].lower() for a in admins if a["email"] is not None}
    max_admin = max((a["id"] for a in admins), default=0)
    out = {}
    for r in distinct_posts(root, "admin_setup"):
        if blank(r["email"]) or blank(r["role_name"]):
            out[r["seq"]] = ("bad_form", None, None, False, 0)
            continue
        if r["email"].lower() in emails:
            out[r["seq"]] = ("skipped", None, None, False, 0)
            continue
        for code, name in STANDARD:
            if not any(p["code"].lower() == code.lower() or p["name"].lower() == name.lower() for p in perms):
                perms.append({"id": max(p["id"] for p in perms) + 1 if perms else 1, "code": code, "name": name})
        match = [x["id"] for x in roles if x["name"].lower() == r["role_name"].lower()]
        created = not match
        if created:
            rid = max((x["id"] for x in roles), default=0) + 1
            roles.append({"id": rid, "name": r["role_name"]})
        else:
            rid = min(match)
        n = 0
        for p in perms:
            if (rid, p["id"]) not in grants:
                grants.add((rid, p["id"]))
                n += 1
        max_admin += 1
        emails.add(r["email"].lower())
        out[r["seq"]] = ("created", max_admin, rid, created, n)
    return out
