"""Analytics without independent SQL, against direct pandas computations on the same tables."""

import os
import unicodedata
import re
from decimal import Decimal, ROUND_HALF_UP

import pandas as pd
import pytest

from quire.functions.text import PYTHON_WHITESPACE
from quire.plans import jobs


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _price(text):
    if text is None:
        return None
    s = text.strip(PYTHON_WHITESPACE)
    return Decimal(s).quantize(Decimal("0.01")) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", s) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicate_titles(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    raw = _table(root, "book_snapshots").drop_duplicates(["snapshot_file", "pos"])
    raw = raw[raw["titre"].notna()]
    norm = {t: re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t)).strip().casefold() for t in raw["titre"].unique()}
    groups = {}
    for t, n in norm.items():
        groups.setdefault(n, set()).add(t)
    want = {n: (sorted(v), int(raw["titre"].isin(v).sum())) for n, v in groups.items() if len(v) >= 2}
    got = {r.normal_form: (r.variants, r.records) for r in jobs.near_duplicate_titles(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_change_summary(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    raw = (_table(root, "book_snapshots").drop_duplicates(["snapshot_file", "pos"])
           .sort_values(["snapshot_file", "pos"]))
    raw = raw[raw["titre"].notna()]
    last_cat = raw.groupby("titre", dropna=False)["categorie"].agg(lambda s: s.iloc[-1]).to_dict()
    stats = {}
    for titre, g in raw.groupby("titre"):
        prices = [p for p in (_price(x) for x in g["prix"]) if p is not None]
        if not prices:
            continue
        changes = [(b, a) for a, b in zip(prices, prices[1:]) if b != a]
        cat = last_cat[titre]
        s = stats.setdefault(cat, {"titles": 0, "changed": 0, "changes": 0, "pct": [], "zero": False})
        s["titles"] += 1
        s["changed"] += 1 if changes else 0
        s["changes"] += len(changes)
        for new, old in changes:
            if old == 0:
                s["zero"] = True
            else:
                s["pct"].append(float((new - old) * 100 / old))
    got = {r.categorie: r for r in jobs.price_change_summary(spark, root).collect()}
    assert set(got) == set(stats)
    for cat, s in stats.items():
        r = got[cat]
        assert (r.titles, r.changed_titles, r.changes) == (s["titles"], s["changed"], s["changes"])
        if s["changes"] == 0 or s["zero"]:
            assert r.mean_change_pct is None
        else:
            assert abs(r.mean_change_pct - sum(s["pct"]) / len(s["pct"])) < 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partner_record_changes(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows = _table(root, "partner_rows").sort_values(["imported_at", "source_file", "row_no"])
    tracked = ["ville", "specialite", "date_partenariat", "contact_nom", "contact_email", "contact_telephone",
               "ca_annuel"]
    prev = {}
    want = {}
    for rec in rows.to_dict("records"):
        name = rec["nom_librairie"].strip(PYTHON_WHITESPACE) if isinstance(rec["nom_librairie"], str) else None
        key = (name, rec["adresse"], rec["code_postal"])
        if key in prev:
            before = prev[key]
            changed = [c for c in tracked if not (pd.isna(before[c]) and pd.isna(rec[c]))
                       and (pd.isna(before[c]) or pd.isna(rec[c]) or before[c] != rec[c])]
            if changed:
                want[(rec["source_file"], rec["row_no"])] = (before["source_file"], changed)
        prev[key] = rec
    got = {(r.source_file, r.row_no): (r.previous_source_file, r.changed)
           for r in jobs.partner_record_changes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_geocode_outcome_summary(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    geo = pd.DataFrame([r.asDict() for r in jobs.geocode_partner_addresses(spark, root).collect()])
    partners = _table(root, "partner_rows")[["source_file", "row_no", "ville"]]
    merged = geo.merge(partners, on=["source_file", "row_no"])
    want = {}
    for (ville, outcome), g in merged.groupby(["ville", "outcome"], dropna=False):
        mean = (sum(g["geocodage_score"]) / len(g)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want[(None if pd.isna(ville) else ville, outcome)] = (len(g), mean)
    got = {(r.ville, r.outcome): (r.rows, r.mean_score) for r in jobs.geocode_outcome_summary(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_title_category_conflicts(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    raw = _table(root, "book_snapshots").drop_duplicates(["snapshot_file", "pos"])
    raw = raw[raw["titre"].notna()]
    want = {}
    for titre, g in raw.groupby("titre"):
        counts = g["categorie"].dropna().value_counts()
        if len(counts) < 2:
            continue
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        want[titre] = ([c for c, _ in ordered], [int(n) for _, n in ordered],
                       float((Decimal(int(ordered[0][1])) / Decimal(int(counts.sum())))
                             .quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)),
                       int(g["categorie"].isna().sum()))
    got = {r.titre: (r.categories, r.records, r.top_share, r.uncategorised)
           for r in jobs.title_category_conflicts(spark, root).collect()}
    assert got.keys() == want.keys()
    for t in want:
        assert got[t][:2] == want[t][:2] and got[t][3] == want[t][3]
        assert abs(got[t][2] - want[t][2]) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_outliers(spark, data_root, scale):
    import math

    root = os.path.join(data_root, scale)
    raw = _table(root, "book_snapshots").drop_duplicates(["snapshot_file", "pos"])
    raw = raw.assign(p=[_price(x) for x in raw["prix"]])
    raw = raw[raw["p"].notna()]
    want = set()
    for (_, _), g in raw.groupby(["snapshot_file", "categorie"], dropna=False):
        vals = sorted(float(v) for v in g["p"])
        q1, q3 = vals[math.ceil(0.25 * len(vals)) - 1], vals[math.ceil(0.75 * len(vals)) - 1]
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want |= {(f, int(pos)) for f, pos, v in zip(g["snapshot_file"], g["pos"], g["p"])
                 if float(v) < lo or float(v) > hi}
    got = {(r.snapshot_file, r.pos) for r in jobs.price_outliers(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_author_new_tags_per_run(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    raw = _table(root, "quote_snapshots")
    first = {}
    for f, a, tags in zip(raw["snapshot_file"], raw["auteur"], raw["tags"]):
        if a is None or tags is None:
            continue
        a = a.strip(PYTHON_WHITESPACE)
        for t in set(x for x in tags if x is not None):
            if (a, t) not in first or f < first[(a, t)]:
                first[(a, t)] = f
    want = {}
    for (a, t), f in first.items():
        want.setdefault((a, f), []).append(t)
    want = {k: sorted(v) for k, v in want.items()}
    got = {(r.auteur, r.snapshot_file): r.new_tags for r in jobs.author_new_tags_per_run(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quote_text_variants(spark, data_root, scale):
    import regex

    root = os.path.join(data_root, scale)
    raw = _table(root, "quote_snapshots").drop_duplicates(["snapshot_file", "pos"])
    texts = [t.strip(PYTHON_WHITESPACE) if t is not None else None for t in raw["texte"]]
    raw = raw.assign(t=texts)
    raw = raw[raw["t"].notna()]

    def key(t):
        return regex.sub(r"[\s\p{Z}]+", " ", regex.sub(r"\p{P}+", "", t)).strip(" \t\n\x0b\x0c\r").lower()

    groups = {}
    for t in raw["t"].unique():
        groups.setdefault(key(t), set()).add(t)
    want = {k: (sorted(v), int(raw["t"].isin(v).sum())) for k, v in groups.items() if len(v) >= 2}
    got = {r.variant_key: (r.variants, r.records) for r in jobs.quote_text_variants(spark, root).collect()}
    assert got == want


def test_quote_text_variants_on_made_up_rows(spark):
    from quire.operators.history import quote_text_variants
    from quire.schemas import QUOTE_SNAPSHOT

    # Made-up quotes: three spellings of one saying, one unrelated text, an exact copy of a record.
    rows = [("quotes_20260101_000000.json", 0, "“Time heals, they say.”", "A", ["t"], None),
            ("quotes_20260101_000000.json", 1, '"Time heals they say"', "B", [], None),
            ("quotes_20260101_000000.json", 1, '"Time heals they say"', "B", [], None),
            ("quotes_20260102_000000.json", 0, "time  heals — they say ", "C", None, None),
            ("quotes_20260102_000000.json", 1, "Another saying.", "D", [], None)]
    got = quote_text_variants(spark.createDataFrame(rows, QUOTE_SNAPSHOT)).collect()
    assert len(got) == 1
    assert got[0].variant_key == "time heals they say"
    assert got[0].variants == sorted(['"Time heals they say"', "time  heals — they say", "“Time heals, they say.”"])
    assert got[0].records == 3
