"""Linked-card clusters equal a brute-force union-find over the same links."""

from __future__ import annotations

from cardledger import schemas
from cardledger.plans import cards
from cardledger.sources import tables as src


def brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_iban, by_user = {}, {}
    for card, iban, user in rows:
        if iban is not None:
            by_iban.setdefault(iban, []).append(card)
        if user is not None:
            by_user.setdefault(user, []).append(card)
    for members in list(by_iban.values()) + list(by_user.values()):
        for other in members[1:]:
            union(members[0], other)
    groups = {}
    for card in parent:
        groups.setdefault(find(card), set()).add(card)
    return {card: (min(g), len(g)) for g in groups.values() for card in g}


def test_chain_through_iban_and_owner(spark):
    rows = [("k1", "A", 1), ("k2", "A", 2), ("k3", "B", 2), ("k4", "C", 3), ("k5", None, None), ("k6", "C", None)]
    full = [tuple({"id": c, "iban": i, "user_id": u}.get(f.name) for f in schemas.CREDIT_CARDS.fields) for c, i, u in rows]
    table = spark.createDataFrame(full, schemas.plain(schemas.CREDIT_CARDS))
    got = {r.card_id: (r.group_id, r.group_size) for r in cards.card_iban_groups(table).collect()}
    assert got == brute_force_groups(rows)
    assert got["k3"] == ("k1", 3) and got["k5"] == ("k5", 1) and got["k6"] == ("k4", 2)


def test_sample_cards_match_brute_force(spark, odd):
    table = src.credit_cards(spark, odd)
    rows = [(r.id, r.iban, r.user_id) for r in table.select("id", "iban", "user_id").collect()]
    got = {r.card_id: (r.group_id, r.group_size) for r in cards.card_iban_groups(table).collect()}
    assert got == brute_force_groups(rows)


def test_long_chain_settles(spark):
    # A chain of 1000 cards: neighbours alternately share an IBAN and an owner; ids are scrambled
    # so the smallest id sits in the middle of the chain.
    n = 1000
    names = [f"c{(i * 7919) % n:04d}" for i in range(n)]
    rows = []
    for i, card in enumerate(names):
        iban = f"IB{(i + 1) // 2}"
        owner = i // 2
        rows.append((card, iban, owner))
    full = [tuple({"id": c, "iban": i, "user_id": u}.get(f.name) for f in schemas.CREDIT_CARDS.fields) for c, i, u in rows]
    table = spark.createDataFrame(full, schemas.plain(schemas.CREDIT_CARDS))
    got = {r.card_id: (r.group_id, r.group_size) for r in cards.card_iban_groups(table).collect()}
    assert got == brute_force_groups(rows)
    assert set(got.values()) == {("c0000", n)}
