"""Row-by-row Python versions of the jobs' rules, used by the tests as an independent check."""

from __future__ import annotations

import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import duckdb

ACTIONS = {
    "register", "login", "logout", "cart_get", "cart_sync", "checkout", "orders_get",
    "admin_stats", "admin_products_get", "admin_product_add", "admin_product_update",
    "admin_product_delete", "admin_orders_get", "admin_order_status", "admin_users_get",
}
LEAD = re.compile(r"^[ \t\n\r\x0b\x0c]*([+-]?[0-9]+(?:\.[0-9]*)?)")
WS = " \t\n\r\x0b\x0c"


def table(location, name):
    con = duckdb.connect()
    try:
        cur = con.execute(f"SELECT * FROM read_parquet('{location}/{name}.parquet')")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, row)) for row in cur.fetchall()]
    finally:
        con.close()


def nn(v):
    """pandas NaN/NaT/None to None."""
    try:
        if v is None or v != v:
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def distinct_requests(location):
    seen = {}
    for r in table(location, "api_requests"):
        r = {k: nn(v) for k, v in r.items()}
        seen.setdefault(r["request_id"], r)
    return list(seen.values())


def body_object(body):
    try:
        v = json.loads(body)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def action_of(obj):
    a = obj.get("action") if obj is not None else None
    return a if isinstance(a, str) and a in ACTIONS else "unknown_action"


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def text_of(x):
    if isinstance(x, str):
        return x
    if is_num(x):
        return repr(x) if isinstance(x, float) else str(x)
    return None


def lead(text):
    if text is None:
        return None
    m = LEAD.match(text)
    return Decimal(m.group(1)) if m else None


def int_part(d):
    return None if d is None else int(d)


def key(s):
    """Approximation of the shop collation: case, accents and trailing spaces ignored."""
    s = unicodedata.normalize("NFD", s.lower())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return s.rstrip(" ")


def round2(d):
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def cart_totals(location):
    out = {}
    for r in distinct_requests(location):
        obj = body_object(r["body"])
        if action_of(obj) != "cart_sync" or not isinstance(obj.get("items"), list):
            continue
        items = obj["items"]
        invalid, units, total = 0, 0, Decimal(0)
        for it in items:
            it = it if isinstance(it, dict) else {}
            pt = text_of(it.get("price"))
            if pt is not None:
                pt = pt.replace(",", ".", 1)
            p = lead(pt)
            q = int_part(lead(text_of(it.get("qty"))))
            if p is None or q is None:
                invalid += 1
                continue
            units += q
            total += p * q
        n10, n100 = abs(units) % 10, abs(units) % 100
        label = ("товар" if n10 == 1 and n100 != 11 else
                 "товара" if 2 <= n10 <= 4 and not 12 <= n100 <= 14 else "товаров")
        out[r["request_id"]] = (len(items), invalid, units, round2(total), label)
    return out


def resolve(location):
    users = {u["id"]: {k: nn(v) for k, v in u.items()} for u in table(location, "users")}
    by_token = {}
    for s in table(location, "user_sessions"):
        s = {k: nn(v) for k, v in s.items()}
        by_token.setdefault(s["token"], []).append(s)
    res = {}
    for r in distinct_requests(location):
        obj = body_object(r["body"])
        tok = obj.get("token") if obj is not None else None
        if not isinstance(tok, str):
            continue
        best = None
        for s in by_token.get(tok, []) if tok != "" else []:
            u = users.get(s["user_id"])
            if u is None or u["is_active"] is not True:
                continue
            if s["created_at"] is None or s["expires_at"] is None:
                continue
            if s["created_at"] <= r["requested_at"] < s["expires_at"]:
                if best is None or s["id"] < best["id"]:
                    best = s
        res[r["request_id"]] = (best["id"], best["user_id"], users[best["user_id"]]["role"]) if best else None
    return res


def cart_sync(location, requests=None, by_time=False):
    """Server carts after each signed-in user's applied upload.

    The applied upload is the highest request id, or with ``by_time`` the
    latest (requested_at, request_id); ``requests`` restricts the log rows.
    """
    products = [{k: nn(v) for k, v in p.items()} for p in table(location, "products")]
    slug_id = {}
    for p in sorted(products, key=lambda p: p["id"]):
        slug_id.setdefault(key(p["slug"]), p["id"])
    res = resolve(location)
    last = {}
    for r in (requests if requests is not None else distinct_requests(location)):
        obj = body_object(r["body"])
        if action_of(obj) != "cart_sync" or res.get(r["request_id"]) is None:
            continue
        uid = res[r["request_id"]][1]
        rank = (r["requested_at"], r["request_id"]) if by_time else r["request_id"]
        if uid not in last or rank > last[uid][2]:
            last[uid] = (r["request_id"], obj.get("items"), rank)
    cart = {}
    for c in table(location, "user_cart"):
        c = {k: nn(v) for k, v in c.items()}
        if c["user_id"] not in last:
            cart[(c["user_id"], c["product_id"])] = (c["quantity"], c["price"], None)
    for uid, (rid, items, _) in last.items():
        if not isinstance(items, list):
            continue
        for it in items:
            it = it if isinstance(it, dict) else {}
            slug = it.get("slug")
            slug = slug.strip(WS) if isinstance(slug, str) else ""
            if "qty" not in it:
                q = 1
            else:
                q = max(1, int_part(lead(text_of(it.get("qty")))) or 0)
            pt = text_of(it.get("price"))
            p = lead(pt.replace(",", ".") if pt is not None else None)
            p = round2(p) if p is not None else Decimal(0)
            if slug == "" or p <= 0 or key(slug) not in slug_id:
                continue
            cart[(uid, slug_id[key(slug)])] = (q, p, rid)
    return cart


STATUSES = {"new", "confirmed", "ready", "completed", "cancelled", "expired"}


def rows(location, name):
    return [{k: nn(v) for k, v in r.items()} for r in table(location, name)]


def requests_with(location, action):
    out = []
    for r in sorted(distinct_requests(location), key=lambda r: r["request_id"]):
        obj = body_object(r["body"])
        if action_of(obj) == action:
            out.append((r, obj))
    return out


def sval(obj, k):
    v = obj.get(k)
    return v if isinstance(v, str) else None


def checkout(location):
    res = resolve(location)
    pharm = rows(location, "pharmacies")
    default = next((p["slug"] for p in pharm if p["id"] == 1), None)
    active = {}
    for p in sorted(pharm, key=lambda p: p["id"]):
        if p["is_active"] is True:
            active.setdefault(key(p["slug"]), p["id"])
    prods = {p["id"] for p in rows(location, "products")}
    cart = {}
    for c in rows(location, "user_cart"):
        cart.setdefault(c["user_id"], []).append(c)
    next_id = max([o["id"] for o in rows(location, "user_orders")] or [0]) + 1
    out = {}
    for r, obj in requests_with(location, "checkout"):
        if res.get(r["request_id"]) is None:
            continue
        uid = res[r["request_id"]][1]
        slug = sval(obj, "pharmacy_slug")
        slug = default if slug is None else slug
        if slug is None or key(slug) not in active:
            out[r["request_id"]] = (uid, "pharmacy_not_found", None, None, None, None)
            continue
        lines = cart.get(uid, [])
        if not lines:
            out[r["request_id"]] = (uid, "empty_cart", None, None, None, None)
        elif any(c["product_id"] not in prods for c in lines):
            out[r["request_id"]] = (uid, "checkout_failed", None, None, None, None)
        else:
            total = sum(c["quantity"] * c["price"] for c in lines)
            number = f"ORD-{r['requested_at'].year}-{next_id:05d}"
            out[r["request_id"]] = (uid, "ok", next_id, number, total, len(lines))
            next_id += 1
            cart[uid] = []
    return out


def order_status(location):
    res = resolve(location)
    cmds = []
    for r, obj in requests_with(location, "admin_order_status"):
        who = res.get(r["request_id"])
        oid = int_part(lead(text_of(obj.get("id")))) or 0
        st = sval(obj, "status")
        if who is None:
            outcome = "unauthorized"
        elif who[2] != "admin":
            outcome = "forbidden"
        elif oid == 0:
            outcome = "missing_id"
        elif st not in STATUSES:
            outcome = "bad_status"
        else:
            outcome = "ok"
        cmds.append([r["request_id"], oid if oid != 0 else None, outcome, st])
    last = {}
    for c in cmds:
        if c[2] == "ok":
            last[c[1]] = max(last.get(c[1], 0), c[0])
    for c in cmds:
        if c[2] == "ok" and c[0] < last[c[1]]:
            c[2] = "superseded"
    return {c[0]: (c[1], c[2]) for c in cmds}, {c[1]: (c[3], c[0]) for c in cmds if c[2] == "ok"}


LOGIN_RE = re.compile(r"^[A-Za-zА-Яа-яЁё0-9_]{3,50}$")


def register(location, users=None):
    users = users if users is not None else rows(location, "users")
    taken = {key(u["login"]) for u in users}
    next_id = max([u["id"] for u in users] or [0]) + 1
    out = {}
    for r, obj in requests_with(location, "register"):
        login = sval(obj, "login")
        login = login.strip(WS) if login is not None else None
        pw = sval(obj, "password")
        nbytes = len(pw.encode()) if pw is not None else 0
        if login is None or not LOGIN_RE.match(login):
            out[r["request_id"]] = ("bad_login", None, login)
        elif nbytes < 6:
            out[r["request_id"]] = ("short_password", None, login)
        elif key(login) in taken:
            out[r["request_id"]] = ("login_taken", None, login)
        else:
            taken.add(key(login))
            out[r["request_id"]] = ("ok", next_id, login)
            next_id += 1
    return out


def logins(location):
    by_key = {}
    for u in sorted(rows(location, "users"), key=lambda u: u["id"]):
        by_key.setdefault(key(u["login"]), u)
    out = {}
    for r, obj in requests_with(location, "login"):
        login = sval(obj, "login")
        login = login.strip(WS) if login is not None else None
        pw = sval(obj, "password")
        u = by_key.get(key(login)) if login else None
        if not login or not pw or pw == "0":
            outcome = "missing_field"
        elif u is None or r["password_ok"] is not True:
            outcome = "bad_credentials"
        elif u["is_active"] is not True:
            outcome = "blocked"
        else:
            outcome = "ok"
        out[r["request_id"]] = (u["id"] if u else None, outcome, r["requested_at"])
    return out


def purge(location):
    tokens = set()
    for r, obj in requests_with(location, "logout"):
        t = sval(obj, "token")
        if t:
            tokens.add(t)
    ok_times = {}
    for rid, (uid, outcome, at) in logins(location).items():
        if outcome == "ok":
            ok_times.setdefault(uid, []).append(at)
    out = {}
    for s in rows(location, "user_sessions"):
        if s["token"] in tokens:
            out[s["id"]] = (s["user_id"], "logout")
        elif s["expires_at"] is not None and any(t > s["expires_at"] for t in ok_times.get(s["user_id"], [])):
            out[s["id"]] = (s["user_id"], "expired")
    return out


def contacts(location):
    res = resolve(location)
    users = {u["id"]: u for u in rows(location, "users")}
    out = {}
    for r, obj in requests_with(location, "checkout"):
        if "name" not in obj and "phone" not in obj:
            continue
        who = res.get(r["request_id"])
        uid = who[1] if who else None
        vals = []
        for field, prof in (("name", "full_name"), ("phone", "phone")):
            v = sval(obj, field) or ""
            pv = users[uid][prof] if uid is not None else None
            if v == "" and uid is not None and pv not in (None, ""):
                v = pv
            vals.append(v.strip(WS))
        out[r["request_id"]] = (uid, vals[0], vals[1], vals[0] != "" and vals[1] != "")
    return out


def pharmacy_choice(location):
    pharm = sorted(rows(location, "pharmacies"), key=lambda p: p["id"])
    slug = {p["id"]: p["slug"] for p in pharm}
    out = {}
    for r, obj in requests_with(location, "checkout"):
        text = sval(obj, "pharmacy")
        if text is None:
            continue
        hit = next((p["id"] for p in pharm if p["name"] and p["name"] in text), None)
        out[r["request_id"]] = (hit or 1, slug.get(hit or 1), hit is not None)
    return out


HOUR = __import__("datetime").timedelta(hours=1)


def file_order(location, name):
    con = duckdb.connect()
    try:
        cur = con.execute(f"SELECT * EXCLUDE (file_row_number) FROM read_parquet('{location}/{name}.parquet', "
                          f"file_row_number=true) ORDER BY file_row_number")
        names = [d[0] for d in cur.description]
        return [{k: nn(v) for k, v in zip(names, row)} for row in cur.fetchall()]
    finally:
        con.close()


def admitted(rows, event, keyfn):
    """Rows that are not late (more than an hour before the largest earlier event) and not repeats."""
    top, seen, kept = None, set(), []
    for r in rows:
        e = r[event]
        late = e is not None and top is not None and e < top - HOUR
        if e is not None and (top is None or e > top):
            top = e
        k = keyfn(r)
        if late or k in seen:
            continue
        seen.add(k)
        kept.append(r)
    return kept, top


def access_hours(location, rows):
    res = resolve(location)
    kept, _ = admitted(rows, "requested_at", lambda r: r["request_id"])
    counts = {}
    for r in kept:
        obj = body_object(r["body"])
        a = action_of(obj)
        who = res.get(r["request_id"])
        if a == "unknown_action":
            label = "unknown_action"
        elif a in ("register", "login", "logout"):
            label = "allowed"
        elif who is None:
            label = "unauthenticated"
        elif a.startswith("admin_") and who[2] != "admin":
            label = "forbidden"
        else:
            label = "allowed"
        hour = r["requested_at"].replace(minute=0, second=0, microsecond=0)
        counts[(hour, label)] = counts.get((hour, label), 0) + 1
    return counts


def status_log(rows):
    kept, _ = admitted(rows, "updated_at", lambda r: tuple(r.values()))
    by = {}
    for r in kept:
        by.setdefault(r["booking_id"], []).append(r)
    out = set()
    for b, vs in by.items():
        vs.sort(key=lambda r: (r["updated_at"], r["captured_at"], r["reserved_until"] or 0, r["status"] or "",
                               r["note"] or ""))
        for prev, cur in zip(vs, vs[1:]):
            if prev["status"] is not None and cur["status"] is not None and prev["status"] != cur["status"]:
                out.add((b, cur["updated_at"], prev["status"], cur["status"]))
    return out


def expiries(rows):
    import datetime as dt
    kept, top = admitted(rows, "updated_at", lambda r: tuple(r.values()))
    limit = top - HOUR
    by = {}
    for r in kept:
        by.setdefault(r["booking_id"], []).append(r)
    epoch = dt.datetime(1970, 1, 1)
    step = dt.timedelta(seconds=900)
    out = {}
    for b, vs in by.items():
        vs.sort(key=lambda r: (r["updated_at"], r["captured_at"], r["reserved_until"] or epoch, r["status"] or "",
                               r["note"] or ""))
        first = vs[0]["updated_at"]
        t = epoch + ((first - epoch) // step) * step
        if t < first:
            t += step
        i = 0
        while t <= limit:
            while i + 1 < len(vs) and vs[i + 1]["updated_at"] <= t:
                i += 1
            v = vs[i]
            if v["updated_at"] <= t and v["status"] in ("new", "confirmed") and v["reserved_until"] is not None \
                    and v["reserved_until"] < t:
                out[b] = (t, v["reserved_until"])
                break
            nxt = vs[i + 1]["updated_at"] if i + 1 < len(vs) else None
            if v["status"] in ("new", "confirmed") and v["reserved_until"] is not None:
                cand = epoch + ((v["reserved_until"] - epoch) // step + 1) * step
                t = max(t + step, cand if nxt is None or cand < nxt else nxt)
            else:
                t = max(t + step, nxt) if nxt is not None else limit + step
            t = epoch + ((t - epoch + step - dt.timedelta(microseconds=1)) // step) * step
    return out


BADGES = {"rx", "otc", "sale", "generic"}


def admin_cmds(location, action):
    res = resolve(location)
    return [(r, obj) for r, obj in requests_with(location, action)
            if res.get(r["request_id"]) is not None and res[r["request_id"]][2] == "admin"]


def present(obj, k):
    return k in obj and obj[k] is not None


def int_field(obj, k, default):
    if not present(obj, k):
        return default
    return int_part(lead(text_of(obj[k]))) or 0


def _fields(obj):
    name = (sval(obj, "name") or "").strip(WS)
    slug = (sval(obj, "slug") or "").strip(WS)
    price = lead(text_of(obj.get("price"))) or 0
    bad_badge = present(obj, "badge_type") and text_of(obj["badge_type"]) not in BADGES
    return name, slug, price, bad_badge


def add_products(location):
    products = rows(location, "products")
    taken = {key(p["slug"]) for p in products}
    cats = {c["id"] for c in rows(location, "categories")}
    phs = {p["id"] for p in rows(location, "pharmacies")}
    next_id = max([p["id"] for p in products] or [0]) + 1
    out = {}
    for r, obj in admin_cmds(location, "admin_product_add"):
        name, slug, price, bad_badge = _fields(obj)
        if name == "":
            o = "missing_name"
        elif slug == "":
            o = "missing_slug"
        elif price <= 0:
            o = "missing_price"
        elif key(slug) in taken:
            o = "slug_taken"
        elif bad_badge:
            o = "bad_badge"
        elif int_field(obj, "category_id", 1) not in cats:
            o = "bad_category"
        elif int_field(obj, "qty", 0) > 0 and int_field(obj, "pharmacy_id", 1) not in phs:
            o = "bad_pharmacy"
        else:
            o = "ok"
        pid = None
        if o == "ok":
            taken.add(key(slug))
            pid, next_id = next_id, next_id + 1
        out[r["request_id"]] = (o, pid, slug)
    return out


def update_products(location):
    products = rows(location, "products")
    ids = {p["id"] for p in products}
    owners = {}
    for p in products:
        owners.setdefault(key(p["slug"]), set()).add(p["id"])
    cats = {c["id"] for c in rows(location, "categories")}
    phs = {p["id"] for p in rows(location, "pharmacies")}
    claims, out, wins = {}, {}, {}
    for r, obj in admin_cmds(location, "admin_product_update"):
        pid = int_part(lead(text_of(obj.get("id")))) or 0
        name, slug, price, bad_badge = _fields(obj)
        if pid == 0:
            o = "missing_id"
        elif name == "":
            o = "missing_name"
        elif slug == "":
            o = "missing_slug"
        elif price <= 0:
            o = "missing_price"
        elif pid not in ids:
            o = "product_not_found"
        elif owners.get(key(slug), set()) - {pid}:
            o = "slug_taken"
        elif key(slug) in claims and claims[key(slug)] != pid:
            o = "slug_taken"
        elif bad_badge:
            o = "bad_badge"
        elif int_field(obj, "category_id", 1) not in cats:
            o = "bad_category"
        elif int_field(obj, "pharmacy_id", 1) not in phs:
            o = "bad_pharmacy"
        else:
            o = "ok"
            claims.setdefault(key(slug), pid)
            wins[pid] = (r, obj)
        out[r["request_id"]] = (pid if pid != 0 else None, o)
    return out, wins


def _round_money(obj, k):
    v = lead(text_of(obj.get(k)))
    return round2(v) if v is not None else Decimal(0)


def upsert_prices(location):
    _, wins = update_products(location)
    table = {p["id"]: [p["product_id"], p["price"], p["old_price"], False] for p in rows(location, "product_prices")}
    has = {v[0] for v in table.values()}
    next_id = max(table or [0]) + 1
    for pid in sorted(wins):
        _, obj = wins[pid]
        price = _round_money(obj, "price")
        old = _round_money(obj, "old_price")
        old = None if old == 0 else old
        if pid in has:
            for v in table.values():
                if v[0] == pid:
                    v[1:] = [price, old, True]
        else:
            table[next_id] = [pid, price, old, True]
            next_id += 1
    return {k: tuple(v) for k, v in table.items()}


def upsert_stocks(location):
    _, wins = update_products(location)
    table = {(s["product_id"], s["pharmacy_id"]): (s["quantity"], s["price"], False)
             for s in rows(location, "pharmacy_stocks")}
    for pid, (_, obj) in wins.items():
        table[(pid, int_field(obj, "pharmacy_id", 1))] = (int_field(obj, "qty", 0), _round_money(obj, "price"), True)
    return table


def delete_products(location):
    gone = set()
    for r, obj in admin_cmds(location, "admin_product_delete"):
        pid = int_part(lead(text_of(obj.get("id")))) or 0
        if pid != 0:
            gone.add(pid)
    out = {}
    for name, col in (("products", "id"), ("product_prices", "product_id"), ("pharmacy_stocks", "product_id"),
                      ("user_cart", "product_id"), ("user_order_items", "product_id")):
        t = rows(location, name)
        out[name] = (len(t), sum(1 for x in t if x[col] not in gone))
    return out


def cart_merge(location):
    res = resolve(location)
    last = {}
    for r, obj in requests_with(location, "cart_sync"):
        who = res.get(r["request_id"])
        if who is None:
            continue
        if who[1] not in last or r["request_id"] > last[who[1]][0]:
            last[who[1]] = (r["request_id"], obj.get("items"))
    prods = {p["id"]: p for p in rows(location, "products")}
    server = {}
    for c in sorted(rows(location, "user_cart"), key=lambda c: (c["added_at"] is not None, c["added_at"] or 0, c["id"])):
        if c["product_id"] in prods:
            server.setdefault(c["user_id"], []).append(
                [prods[c["product_id"]]["slug"], float(c["quantity"]), f"{c['price']:.2f}".replace(".", ","), "server"])

    def num(x):
        if is_num(x):
            return float(x)
        if isinstance(x, str):
            try:
                return float(x.strip(WS))
            except ValueError:
                return None
        return None

    out = {}
    for uid, (_, items) in last.items():
        items = items if isinstance(items, list) else []
        local = []
        for it in items:
            it = it if isinstance(it, dict) else {}
            local.append([sval(it, "slug"), num(it.get("qty")), text_of(it.get("price")), "local"])
        if uid not in server:
            lines = local
        else:
            lines = [list(x) for x in server[uid]]
            for item in local:
                hit = next((ln for ln in lines if ln[0] == item[0]), None)
                if hit is None:
                    lines.append(list(item))
                else:
                    vals = [v for v in (hit[1], item[1]) if v is not None]
                    hit[1] = max(vals) if vals else None
        for i, ln in enumerate(lines):
            out[(uid, i + 1)] = tuple(ln)
    return out
