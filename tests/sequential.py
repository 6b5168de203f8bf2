"""A plain-Python, one-request-at-a-time application of the request log.

It restates the rules as a loop over requests in order, to check the set-based Spark
job against an independent brute-force version.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb

INT_MAX = 2**31 - 1
MAX_AMOUNT = Decimal("9999.99")


def norm(s):
    return None if s is None else s.rstrip(" ").upper()


def missing(s):
    return s is None or s.rstrip(" ") == ""


def person_status(name, city, zip_):
    if missing(name) or missing(city) or zip_ is None or zip_.strip(" ") == "":
        return "NOT_NULL"
    z = zip_.strip(" ")
    if len(name.rstrip(" ")) > 50 or len(city.rstrip(" ")) > 50 or not re.fullmatch(r"[0-9]+", z) or int(z) > INT_MAX:
        return "DOMAIN"
    return "OK"


def amount_of(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1e10") else None


def load(folder):
    con = duckdb.connect()
    q = lambda s: con.execute(s).fetchall()
    p = lambda t: f"read_parquet('{folder}/{t}.parquet')"
    agents = q(f"SELECT a_id, a_city FROM {p('agents')}")
    clients = q(f"SELECT c_id FROM {p('policyholders')}")
    policy = q(f"SELECT policy_id, type FROM {p('policy_catalog')}")
    sales = q(f"SELECT DISTINCT purchase_id FROM {p('policies_sold')}")
    reqs = con.execute(
        f"SELECT DISTINCT request_id, kind, name, city, zip, type, agent_id, policy_id, amount, purchase_id, "
        f"epoch_us(received_at) AS received FROM {p('requests')} WHERE kind IN ('add_agent', 'onboard', 'cancel')"
    ).fetchall()
    return agents, clients, policy, sales, reqs


def apply_log(folder, order="request_id"):
    agents, clients, policy, sales, reqs = load(folder)
    agent_city = {a: norm(c) for a, c in agents}
    next_a = max([250] + [a + 1 for a, _ in agents])
    next_c = max([150] + [c + 1 for (c,) in clients])
    live = {s for (s,) in sales}
    next_s = max([450] + [s + 1 for s in live])
    product_type = {pid: norm(t) for pid, t in policy}
    offered = set(product_type.values())
    key = (lambda r: r[0]) if order == "request_id" else (lambda r: (r[10], r[0]))
    out = {}
    for r in sorted(reqs, key=key):
        rid, kind, name, city, zip_, type_, agent_id, policy_id, amount, purchase_id, _ = r
        if kind == "add_agent":
            st = person_status(name, city, zip_)
            new_a = None
            if st == "OK":
                new_a = next_a
                next_a += 1
                agent_city[new_a] = norm(city)
            out[rid] = (rid, kind, st, None, new_a, None)
        elif kind == "onboard":
            st = person_status(name, city, zip_)
            new_c = new_s = None
            if st == "OK":
                new_c = next_c
                next_c += 1
                ckey, tkey = norm(city), norm(type_)
                amt = amount_of(amount)
                if tkey not in offered:
                    st = "TYPE_NOT_OFFERED"
                elif ckey not in set(agent_city.values()):
                    st = "NO_AGENT_IN_CITY"
                elif agent_id not in agent_city or agent_city[agent_id] != ckey:
                    st = "AGENT_NOT_IN_CITY"
                elif policy_id not in product_type or product_type[policy_id] != tkey:
                    st = "POLICY_NOT_OF_TYPE"
                elif amt is None or abs(amt) > MAX_AMOUNT:
                    st = "BAD_AMOUNT"
                else:
                    new_s = next_s
                    next_s += 1
                    live.add(new_s)
            out[rid] = (rid, kind, st, new_c, None, new_s)
        else:
            if purchase_id is not None and purchase_id in live:
                live.discard(purchase_id)
                out[rid] = (rid, kind, "OK", None, None, None)
            else:
                out[rid] = (rid, kind, "NOT_FOUND", None, None, None)
    return list(out.values()), {"agents": next_a, "policyholders": next_c, "policies_sold": next_s}, live
